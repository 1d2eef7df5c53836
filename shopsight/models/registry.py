"""The model registry: a history table with one row per published model version.

The newest row (highest ``version_id``) is the production model. Publishing
is two writes in a fixed order: the fitted ``PipelineModel`` goes to a new,
never-reused folder first, and only after it is fully saved is the metrics
row that points to it appended. A crash in between leaves an unreferenced
model folder and an unchanged production row. One writer at a time is
assumed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.models.metrics import KEEP_CURRENT
from shopsight.sources.schemas import MODEL_REGISTRY


@dataclass(frozen=True)
class Publication:
    decision: str
    published: bool
    version_id: int | None
    model_path: str | None = None


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_REGISTRY).parquet(path)


def seed_registry(history: DataFrame, path: str) -> None:
    """Start a registry at ``path`` from an existing history table."""
    history.select(*MODEL_REGISTRY.fieldNames()).write.mode("errorifexists").parquet(path)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


@dataclass(frozen=True)
class Production:
    """The registry's newest version and the folder of its saved model."""

    version_id: int
    model: str
    location: str


def production_version(spark: SparkSession, registry_path: str, model_root: str) -> Production:
    """The production version; a relative ``model_path`` lies under ``model_root``."""
    newest = read_registry(spark, registry_path).orderBy(F.desc("version_id")).first()
    if newest is None:
        raise LookupError(f"no published model in {registry_path}")
    path = newest["model_path"]
    is_absolute = path.startswith("/") or "://" in path or path.startswith("file:")
    return Production(newest["version_id"], newest["model"], path if is_absolute else f"{model_root.rstrip('/')}/{path}")


def publish_model(
    spark: SparkSession,
    decision: str,
    models: dict[str, PipelineModel],
    metrics: DataFrame,
    registry_path: str,
    model_root: str,
) -> Publication:
    """Publish the winning model and its metrics, or nothing on ``KEEP_CURRENT``.

    ``metrics`` holds one row per model in the fixed metrics schema.
    """
    registry = read_registry(spark, registry_path)
    current = registry.agg(F.max("version_id").alias("v")).first()["v"]
    if decision == KEEP_CURRENT:
        return Publication(decision, False, current)
    version = (current or 0) + 1
    model_path = f"{model_root.rstrip('/')}/v{version:06d}-{uuid.uuid4().hex[:8]}/{decision.lower()}"
    save_model(models[decision], model_path)
    row = metrics.where(F.col("model") == decision).select(
        F.lit(version).cast("bigint").alias("version_id"),
        "model", "accuracy", "loss", "precision", "recall", "f1_score",
        "model_type", "n_estimators", "max_depth",
        F.localtimestamp().cast("timestamp_ntz").alias("published_at"),
        F.lit(model_path).alias("model_path"),
    )
    row.write.mode("append").parquet(registry_path)
    return Publication(decision, True, version, model_path)
