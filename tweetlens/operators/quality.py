"""Data quality checks for raw tweets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    posexplode,
    unix_micros,
    when,
)
from pyspark.sql.types import IntegralType, StructField, TimestampType

from tweetlens.functions.dates import DAY, HOUR, WEEK, seconds_between
from tweetlens.functions.expressions import record
from tweetlens.operators.prepare import with_valid_date


def _profiled_value(position: int, field: StructField) -> Column:
    """Encode a field in a struct type common to all columns: its position, and its value as a number or a string."""
    value = col(field.name)
    number = lit(None)
    string = lit(None)
    if isinstance(field.dataType, TimestampType):
        number = unix_micros(value)
    elif isinstance(field.dataType, IntegralType):
        number = value
    else:
        string = value
    return record(
        position=lit(position), number=number.cast("long"), string=string.cast("string")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Count the rows, nulls, blank strings and exact distinct values of every column in a single scan."""
    unpivoted = df.select(
        inline(
            array(
                *(
                    _profiled_value(index, field)
                    for index, field in enumerate(df.schema)
                )
            )
        )
    )
    value_counts = unpivoted.groupBy("position", "number", "string").count()
    is_null = col("number").isNull() & col("string").isNull()
    metrics = value_counts.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count"))).alias("nulls"),
        F.sum(when(col("string").rlike(r"\A[ \t\r\n]*+\z"), col("count"))).alias(
            "blanks"
        ),
        count_if(~is_null).alias("distinct_values"),
    )
    column_names = df.sparkSession.range(1).select(
        posexplode(lit(df.columns)).alias("position", "column_name")
    )
    return column_names.join(metrics, "position", "left").drop("position").fillna(0)


def duplicate_impact(raw: DataFrame) -> DataFrame:
    """Compute the daily number of exact duplicate rows and the factor by which refetches inflate the tweet count."""
    df = with_valid_date(raw)
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    daily = distinct_rows.groupBy("date").agg(
        F.sum("copies").alias("records"),
        F.sum(col("copies") - 1).alias("exact_copies"),
        (count_distinct("tweetid") + count_if(col("tweetid").isNull())).alias("tweets"),
    )
    return daily.withColumn("inflation", col("records") / col("tweets"))


def crawl_delays(raw: DataFrame) -> DataFrame:
    """Compute the share of rows extracted within an hour, a day and a week, and the maximum delay, per creation date.

    This shows how long to wait for late-arriving data before treating a day as final. Rows whose extraction timestamp
    is null or precedes their creation timestamp are counted as ``untimed`` and excluded from the shares.
    """
    elapsed = seconds_between(col("tweetcreatedts"), col("extractedts"))
    delays = with_valid_date(raw).select(
        "date", when(elapsed >= 0, elapsed).alias("delay")
    )
    limits = {"within_hour": HOUR, "within_day": DAY, "within_week": WEEK}
    return delays.groupBy("date").agg(
        count("*").alias("records"),
        count_if(col("delay").isNull()).alias("untimed"),
        *(
            avg((col("delay") <= limit).cast("int")).alias(name)
            for name, limit in limits.items()
        ),
        (F.max("delay") / HOUR).alias("longest_hours"),
    )
