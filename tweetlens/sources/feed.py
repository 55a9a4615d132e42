"""Parse live feed messages, whose ``payload`` is a JSON object with the fields of a raw tweet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    json_array_length,
    lit,
    rtrim,
    when,
)
from pyspark.sql.types import TimestampType

from tweetlens.schema import RAW_SCHEMA
from tweetlens.sources.fields import raw_schema_with_strings, safe_cast

_PAYLOAD_SCHEMA = raw_schema_with_strings(TimestampType)


def _is_single_json_object(payload: Column) -> Column:
    """Check for exactly one valid JSON object, since ``from_json`` tolerates malformed input and trailing content."""
    has_braces = payload.rlike(r"\A\s*+\{") & rtrim(payload, lit(" \t\r\n")).endswith(
        "}"
    )
    return has_braces & (json_array_length(concat(lit("["), payload, lit("]"))) == 1)


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Add ``tweet``, a struct in the raw schema, and a rejection ``reason``, which is null for valid messages.

    A field that is missing or has the wrong type becomes null without affecting the other fields.
    """
    tweet = col("tweet")
    for field in RAW_SCHEMA:
        if isinstance(field.dataType, TimestampType):
            tweet = tweet.withField(
                field.name, safe_cast(col("tweet")[field.name], field.dataType)
            )
    parsed_df = messages_df.withColumn(
        "tweet", from_json("payload", _PAYLOAD_SCHEMA, {"allowSingleQuotes": "false"})
    )
    parsed_df = parsed_df.withColumn("tweet", tweet)
    timestamp_error = when(
        col("tweet.tweetcreatedts").isNull(), "no readable posting time"
    )
    return parsed_df.withColumn(
        "reason",
        when(_is_single_json_object(col("payload")), timestamp_error).otherwise(
            "not a JSON object"
        ),
    )
