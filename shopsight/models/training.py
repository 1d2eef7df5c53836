"""Training and scoring the two risk classifiers with Spark MLlib.

* Boosted trees: ``GBTClassifier`` with 100 trees of depth 5, step 0.1, seed 42.
  Node ids are not cached: at depth 5 routing a row through the current tree
  is cheaper than keeping and checkpointing a node-id table per level.
  MLlib's gradient boosting uses first-order logistic-loss boosting, not
  XGBoost's regularized second-order objective, so scores differ from an
  XGBoost model trained on the same rows while the capability is the same.
* Neural network: ``MultilayerPerceptronClassifier`` with hidden layers of
  24, 16 and 8 units and a two-unit softmax output (equivalent to one
  positive-class output), trained with L-BFGS for up to 150 passes. MLlib's
  hidden units are sigmoid rather than ReLU. When validation rows are given,
  training proceeds in warm-started segments and keeps the weights with the
  best validation accuracy, so no pass is repeated.

Every model is a ``PipelineModel`` that binds features by name and carries
its own standardization, so a saved model is served exactly the inputs it was
trained on. Training data is cached once per fit and released afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.models import features as fe
from shopsight.session import checkpoint_root
from shopsight.sources.schemas import FEATURES, LABEL

VECTOR = "features_vector"
LABEL_COL = "label"

# Boosted-tree settings and the metadata reported with them.
TREES = 100
TREE_DEPTH = 5
LEARNING_RATE = 0.1
SEED = 42

# Network shape: 13 inputs, hidden 24-16-8, two output units.
HIDDEN_LAYERS = (24, 16, 8)
MAX_PASSES = 150
# Cumulative pass counts at which the validation accuracy is checked.
PASS_CHECKPOINTS = (10, 20, 40, 80, 150)
# Rows stacked into one matrix per forward/backward pass; the full-batch
# gradient is the same for any block size, larger blocks just use BLAS better.
BLOCK_ROWS = 1024


@dataclass(frozen=True)
class ModelSpec:
    model: str
    model_type: str
    n_estimators: int | None
    max_depth: int | None


BOOSTED_TREES = ModelSpec("XGB", "XGBoost", TREES, TREE_DEPTH)
NEURAL_NETWORK = ModelSpec("MLP", "MLP", None, None)


def _labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.withColumn(LABEL_COL, F.col(label).cast("double"))


def _preprocessing(train: DataFrame, scale: bool, features: Sequence[str]) -> list:
    if not scale:
        return [VectorAssembler(inputCols=list(features), outputCol=VECTOR)]
    stats = fe.feature_statistics(train, features)
    return [
        fe.standardizer(stats, suffix="_z"),
        VectorAssembler(inputCols=[f"{c}_z" for c in features], outputCol=VECTOR),
    ]


def fit_boosted_trees(
    train: DataFrame,
    scale: bool = False,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    trees: int = TREES,
    depth: int = TREE_DEPTH,
    rate: float = LEARNING_RATE,
    seed: int = SEED,
) -> PipelineModel:
    # Boosting checkpoints its running predictions every 10 trees, which keeps
    # the lineage short if an executor is lost late in the fit; it only does so
    # when the context has a checkpoint folder.
    checkpoint_root(train.sparkSession)
    data = _labelled(fe.complete_records(train, features, label), label).cache()
    try:
        stages = _preprocessing(data, scale, features)
        gbt = GBTClassifier(
            featuresCol=VECTOR, labelCol=LABEL_COL, maxIter=trees, maxDepth=depth,
            stepSize=rate, seed=seed, cacheNodeIds=False, checkpointInterval=10,
        )
        return Pipeline(stages=[*stages, gbt]).fit(data)
    finally:
        data.unpersist()


def _mlp(layers: list[int], passes: int, seed: int, initial=None) -> MultilayerPerceptronClassifier:
    mlp = MultilayerPerceptronClassifier(
        featuresCol=VECTOR, labelCol=LABEL_COL, layers=layers, maxIter=passes, seed=seed,
        blockSize=BLOCK_ROWS,
    )
    if initial is not None:
        mlp.setInitialWeights(initial)
    return mlp


def spread(df: DataFrame) -> DataFrame:
    """``df`` with at least one partition per core.

    The optimizer makes one pass over the cached rows per iteration, so every
    core should hold a share of them. Inputs that already have that many
    partitions are left alone; smaller ones are shuffled once, before the
    passes start.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def fit_mlp(
    train: DataFrame,
    validation: DataFrame | None = None,
    scale: bool = True,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    hidden: Sequence[int] = HIDDEN_LAYERS,
    max_passes: int = MAX_PASSES,
    seed: int = SEED,
) -> PipelineModel:
    """Fit the network; with ``validation`` rows, keep the best checkpoint by validation accuracy.

    The validation rows are withheld from the network but are training rows all
    the same, so the features are scaled by the statistics of both.
    """
    data = _labelled(fe.complete_records(train, features, label), label)
    every = data
    if validation is not None:
        every = data.unionByName(_labelled(fe.complete_records(validation, features, label), label))
    stages = _preprocessing(every, scale, features)
    prep = Pipeline(stages=stages).fit(every)
    vectors = spread(prep.transform(data).select(VECTOR, LABEL_COL)).cache()
    layers = [len(features), *hidden, 2]
    try:
        if validation is None:
            net = _mlp(layers, max_passes, seed).fit(vectors)
            return PipelineModel(stages=[*prep.stages, net])
        held = prep.transform(
            _labelled(fe.complete_records(validation, features, label), label)
        ).select(VECTOR, LABEL_COL).cache()
        best, best_acc, done, weights = None, -1.0, 0, None
        for target in [p for p in PASS_CHECKPOINTS if p < max_passes] + [max_passes]:
            net = _mlp(layers, target - done, seed, weights).fit(vectors)
            done, weights = target, net.weights
            acc = _accuracy_of(net.transform(held))
            if acc > best_acc:
                best, best_acc = net, acc
        held.unpersist()
        return PipelineModel(stages=[*prep.stages, best])
    finally:
        vectors.unpersist()


def _accuracy_of(scored: DataFrame) -> float:
    hit = (F.col("prediction") == F.col(LABEL_COL)).cast("double")
    return scored.agg(F.avg(hit)).first()[0] or 0.0


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("patient_id",),
          threshold: float = 0.5) -> DataFrame:
    """Positive-class probability and 0/1 class for every row; features bind by name."""
    scored = model.transform(df)
    probability = vector_to_array("probability")[1]
    return scored.select(
        *keep,
        probability.alias("probability"),
        (probability > threshold).cast("int").alias("prediction"),
    )
