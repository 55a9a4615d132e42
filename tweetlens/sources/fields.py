"""Cast string fields from the exports and the feed to their target types.

Spark's readers are both too strict and too lenient for this: they reject high-precision fractional seconds, but
accept non-ASCII digits in numbers and parse a bare number as a year.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tweetlens.schema import RAW_SCHEMA

_INTEGER_PATTERN = r"\A[-+]?+[0-9]++\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?+"
)
_UTC_OFFSET_PATTERN = r"(?:Z|[-+][0-9]{2}:[0-9]{2})"


def raw_schema_with_strings(*data_types: type[DataType]) -> StructType:
    """Return the raw schema with fields of the given types changed to ``StringType``."""
    fields = (
        StructField(f.name, StringType()) if isinstance(f.dataType, data_types) else f
        for f in RAW_SCHEMA
    )
    return StructType(list(fields))


def safe_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if invalid. Timestamps without an offset are treated as UTC."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampType):
        utc_text = when(text.rlike(rf"{_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z")))
        return utc_text.when(
            text.rlike(rf"{_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
        ).try_cast(data_type)
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast(data_type)
