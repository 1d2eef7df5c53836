"""Leaving documents out by the results of an operator.

An operator names documents by ``doc_id``, which may be missing or shared by
different texts. ``identified`` gives every document a 64-bit hash of its id and text
as ``doc_id``, so that each is judged by itself; only rows equal in both are one.

Only these hashes are sent about while they fit a broadcast. With more than
``MOST_KEYS`` of them the documents are joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.stored import stored
from shopsight.operators.facts import broadcast_if_small

MOST_KEYS = 4_000_000


def document_key() -> Column:
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.col("text"))


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with each document's own key as its ``doc_id``."""
    return docs.withColumn("doc_id", document_key())


def _joined(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(stored(keys.select(F.col("doc_id").alias("_key")).distinct()), max_rows=MOST_KEYS)
    return docs.join(keys, document_key() == F.col("_key"), how)


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` but for those whose key is a ``doc_id`` of ``keys``, unchanged."""
    return _joined(docs, keys, "left_anti")


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``docs`` whose key is a ``doc_id`` of ``keys``, unchanged."""
    return _joined(docs, keys, "left_semi")
