"""Readers for the raw sources.

``load_table`` is the one entry point the jobs use: it reads a Parquet (or
other file-based) source and checks that its columns carry exactly the declared
names and types before any work is planned. Only the file footer is read for
the check, so it costs nothing at scale; the scan itself stays lazy and keeps
predicate pushdown and column pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shopsight.sources.schemas import ALL_SOURCES


class SchemaMismatch(ValueError):
    """A source does not carry the columns and types it is declared with."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: StructType, declared: StructType, source: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(
            f"{source}: columns do not match the declared schema; "
            f"missing or retyped {missing}, unexpected {extra}"
        )


def load_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    name: str | None = None,
) -> DataFrame:
    """Read a file-based source and fail unless it matches ``schema`` exactly."""
    df = spark.read.format(fmt).load(path)
    check_schema(df.schema, schema, name or path)
    return df


def load_source(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the known sources from a folder of ``<name>.parquet`` or, with
    ``fmt="csv"``, of headered ``<name>.csv`` tables."""
    if fmt == "csv":
        return read_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", ALL_SOURCES[name])
    return load_table(spark, table_path(data_dir, name), ALL_SOURCES[name], name=name)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, **options
) -> DataFrame:
    """Read headered CSV. With a schema, the header must name the same columns,
    and a value that is not of its column's type fails the query that reads it.

    Values keep their outer spaces: a category with a stray space is a
    different value, not a cleaned one. Without a schema the types are
    inferred, which costs an extra pass over the files; pass a schema for
    anything large.
    """
    reader = (
        spark.read.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .options(**options)
    )
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.option("enforceSchema", "false").option("mode", "FAILFAST").schema(schema).csv(path)


def read_json_records(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read files that each hold a JSON array of flat records, one row per record.

    Fields bind by name, so key order inside the objects does not matter. A file
    that is cut off, holds anything beside its array or has a value of another type
    fails the query. One task reads a whole file, so split large inputs into files.
    """
    raw = spark.read.option("wholetext", "true").text(path)
    # Inside an outer array, text before or after the file's own array is an error or a second element.
    wrapped = F.concat(F.lit("["), "value", F.lit("]"))
    arrays = F.from_json(wrapped, ArrayType(ArrayType(schema)), {"mode": "FAILFAST"})
    only = F.when(F.size("arrays") == 1, F.col("arrays")[0]).otherwise(F.raise_error(F.lit("a file must hold one JSON array")))
    return raw.select(arrays.alias("arrays")).select(F.inline(only)).select(*[f.name for f in schema.fields])
