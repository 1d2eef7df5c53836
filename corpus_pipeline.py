"""Prepares a text corpus for training, stage by stage.

``STAGES`` lists the stages in order. Each is a function of (spark, docs,
data_dir) and works on the documents that the stage before it kept; all but the
last return documents with the columns they came with. ``run`` applies them to
the ``documents`` table and writes each stage's result to the session's shared
folder, so a failure costs no more than the stage that was running.

    python corpus_pipeline.py DATA_DIR
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from shopsight.llm.byte_bpe import encode_documents
from shopsight.llm.decontamination import without_benchmark
from shopsight.llm.near_duplicates import one_of_each
from shopsight.llm.quality import kept_documents
from shopsight.llm.secrets import labelled_findings, redact, train
from shopsight.session import build_session, run_folder

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    return kept_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group that shares 80% of its five-word shingles."""
    return one_of_each(docs, shingle_words=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that repeat a passage of the ``benchmark`` table."""
    return without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces every secret in the texts."""
    return redact(docs, train(labelled_findings(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every text, by the rank file in the folder TOKENIZER_DIR names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the prepared corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        written = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus"), sys.argv[1]).selectExpr("count(*) AS documents", "sum(size(ids)) AS tokens").show()
