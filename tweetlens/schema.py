"""Schemas and sentiment labels shared across the library."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

NEGATIVE, NEUTRAL, POSITIVE = LABELS = ("NEGATIVE", "NEUTRAL", "POSITIVE")
ENGLISH = "en"

# The fields of a tweet export, in file order.
_RAW_FIELDS = {
    "index": IntegerType(),
    "userid": LongType(),
    "username": StringType(),
    "acctdesc": StringType(),
    "location": StringType(),
    "following": IntegerType(),
    "followers": IntegerType(),
    "totaltweets": IntegerType(),
    "usercreatedts": TimestampType(),
    "tweetid": LongType(),
    "tweetcreatedts": TimestampType(),
    "retweetcount": IntegerType(),
    "text": StringType(),
    "hashtags": StringType(),
    "language": StringType(),
    "coordinates": StringType(),
    "favorite_count": IntegerType(),
    "extractedts": TimestampType(),
}
RAW_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type in _RAW_FIELDS.items()]
)

# The raw columns retained in the lake. The others identify the author or hold crawl metadata.
RETAINED_COLUMNS = (
    "location",
    "following",
    "followers",
    "totaltweets",
    "retweetcount",
    "text",
    "hashtags",
    "language",
)

LAKE_SCHEMA = (
    StructType([RAW_SCHEMA[name] for name in RETAINED_COLUMNS])
    .add("sentiment", StringType())
    .add("date", DateType())
)
LAKE_COLUMNS = tuple(LAKE_SCHEMA.names)
