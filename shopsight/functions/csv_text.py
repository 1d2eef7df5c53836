"""Column expressions for CSV held in strings: fields of a line and strictly typed values.

Commas part the fields. A field may stand in double quotes, with inner quotes
doubled; text beside the quotes, or a quote in a bare field, makes the line malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, StringType, TimestampNTZType

# Every repetition is possessive, which Java matches in a loop whatever a field's length.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
# Types that values are read as, with the texts that each accepts. \z is the very end of the text.
_WHOLE_NUMBER = r"^-?[0-9]++\z"
_AMOUNT = r"^-?[0-9]++(\.[0-9]{1,2})?\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def csv_fields(line: Column) -> Column:
    """The fields of a line as written, quotes included; null for a malformed line."""
    led = F.concat(F.lit(","), line)
    well_formed = F.regexp_replace(led, f",({_FIELD})(?=,|\\z)", "") == ""
    return F.when(well_formed, F.regexp_extract_all(led, F.lit(f",({_FIELD})"), F.lit(1)))


def csv_value(field: Column) -> Column:
    """The text of a field without its quotes; null if empty."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def typed(text: Column, kind: DataType) -> Column:
    """``text`` as a value of ``kind``, or null where it is not written as one or does not fit."""
    if isinstance(kind, StringType):
        return text
    pattern = {IntegerType: _WHOLE_NUMBER, DecimalType: _AMOUNT, TimestampNTZType: _TIME}[type(kind)]
    return F.when(text.rlike(pattern), text.try_cast(kind))
