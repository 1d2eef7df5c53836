"""CSV extracts of item lines, one whole file in each row, loaded line by line.

Line 1 must name exactly the columns of the item table, in any order. A line is
loaded when it is complete and every field is empty or a value of its column's type;
any other line is set aside whole, with what is wrong with it. Blank lines count in
the line numbers and are otherwise skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.csv_text import csv_fields, csv_value, typed
from shopsight.functions.records import named_list
from shopsight.sources.schemas import ORDER_ITEMS

ITEM_COLUMNS = ORDER_ITEMS.fieldNames()


def _with_header(extracts: DataFrame) -> DataFrame:
    """``lines`` of each extract, what follows the last line end included, and its ``header`` names."""
    lines = extracts.withColumn("lines", F.split("content", "\n"))
    first = F.when(F.size("lines") > 1, F.regexp_replace(F.col("lines")[0], r"\r\z", ""))
    return lines.withColumn("header", F.transform(csv_fields(first), csv_value))


def _has_item_columns():
    named = F.sort_array("header") == F.array(*map(F.lit, sorted(ITEM_COLUMNS)))
    return F.coalesce(named, F.lit(False))


def parse_item_extracts(extracts: DataFrame) -> DataFrame:
    """One row for each line of the extracts with a right header.

    ``problem`` says why a line cannot be loaded and is null for a good one;
    ``malformed`` names the columns whose value is to blame. The item columns
    hold the typed values.
    """
    numbered = (
        _with_header(extracts)
        .where(_has_item_columns())
        .select("extract_id", "header", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("place", "line"))
        .where(F.col("place") > 0)
    )
    is_complete = F.col("place") < F.col("n_lines") - 1
    lines = numbered.select(
        "extract_id",
        "header",
        (F.col("place") + 1).alias("line_number"),
        is_complete.alias("is_complete"),
        F.when(is_complete, F.regexp_replace("line", r"\r\z", "")).otherwise(F.col("line")).alias("line"),
    ).where(F.col("line") != "")
    fields = lines.withColumn("fields", csv_fields(F.col("line")))
    texts = fields.select(
        "*", *(csv_value(F.get("fields", (F.array_position("header", c) - 1).cast("int"))).alias(f"{c}_text") for c in ITEM_COLUMNS)
    )
    values = texts.select("*", *(typed(F.col(f"{f.name}_text"), f.dataType).alias(f.name) for f in ORDER_ITEMS))
    malformed = named_list((c, F.col(f"{c}_text").isNotNull() & F.col(c).isNull()) for c in ITEM_COLUMNS)
    problem = (
        F.when(~F.col("is_complete"), "cut off")
        .when(F.col("fields").isNull(), "misplaced quotes")
        .when(F.size("fields") != len(ITEM_COLUMNS), "wrong number of fields")
        .when(F.size("malformed") > 0, "malformed values")
    )
    return (
        values.withColumn("malformed", malformed)
        .withColumn("problem", problem)
        .select("extract_id", "line_number", "line", "problem", "malformed", *ITEM_COLUMNS)
    )


def item_lines(parsed: DataFrame) -> DataFrame:
    """The typed lines that can be loaded."""
    return parsed.where(F.col("problem").isNull()).select("extract_id", "line_number", *ITEM_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine: lines that cannot be loaded, as written."""
    return parsed.where(F.col("problem").isNotNull()).select("extract_id", "line_number", "line", "problem", "malformed")


def rejected_extracts(extracts: DataFrame) -> DataFrame:
    """Quarantine: extracts whose first line does not name the item columns."""
    return _with_header(extracts).where(~_has_item_columns()).select(
        "extract_id", "received_at", F.get("lines", F.lit(0)).alias("first_line"), "content"
    )
