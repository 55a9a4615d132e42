"""Top-k reports. Each task keeps only its local top rows, which avoids sorting a whole table in one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_overall(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, with ``rank`` as the first column."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order_by``, with ``rank`` after the grouping columns."""
    rank = (
        row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .alias("rank")
    )
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, rank, *other_cols).filter(col("rank") <= k)
