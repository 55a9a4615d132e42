"""Table lookups for words, entities and letters inside column expressions.

A tweet needs dozens of lookups. Exploding, joining and regrouping would shuffle every tweet, so a table within
the size limits is inlined in the query plan and resolved map-side. Larger tables fall back to a join, with the
same result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    map_from_entries,
    pmod,
    sha2,
    struct,
    to_json,
)

from tweetlens.functions.expressions import ColumnFunction
from tweetlens.support.distribution import join_aggregate

MAX_INLINE_ROWS = 50_000
MAX_INLINE_BYTES = 2 << 20

# Spark map lookups are linear scans, so entries are hash-bucketed into maps of about this size.
_ENTRIES_PER_MAP = 2

# Caches functions that build an expression from resolvers. Building one takes thousands of JVM calls, which a
# stream would repeat for every micro-batch. Resolvers compare by value, so a changed table never gets a stale result.
memoize = lru_cache(maxsize=8)


@dataclass(frozen=True)
class _InlineResolver:
    """Resolves a key against a literal array of small maps, which Spark parses once during query planning."""

    maps_json: str
    map_count: int
    value_type: str

    def __call__(self, key: Column) -> Column:
        buckets = from_json(
            lit(self.maps_json), f"array<map<string,{self.value_type}>>"
        )
        return buckets[pmod(F.hash(key), self.map_count)][key]


@dataclass(frozen=True)
class _JoinedResolver:
    """Resolves a key against a map column added by a join."""

    column: str

    def __call__(self, key: Column) -> Column:
        return col(self.column)[key]


class Lookup:
    """Wraps a table with unique string keys, or a function that loads one, for :func:`with_lookup_column`."""

    def __init__(
        self,
        table: DataFrame | Callable[[], DataFrame],
        key: str,
        value: str,
        max_inline_rows: int = MAX_INLINE_ROWS,
    ):
        self._table = table
        self._key = key
        self._value = value
        self._max_inline_rows = max_inline_rows

    @cached_property
    def table(self) -> DataFrame:
        """The full lookup table, loaded on first access."""
        return self._table() if callable(self._table) else self._table

    @cached_property
    def _inline_finder(self) -> _InlineResolver | None:
        """The inline resolver, or ``None`` if the table is too large to inline in the query plan."""
        entries = self.table.select(F.hash(self._key), self._key, self._value).take(
            self._max_inline_rows + 1
        )
        if len(entries) > self._max_inline_rows:
            return None
        buckets = [{} for _ in range(len(entries) // _ENTRIES_PER_MAP + 1)]
        for key_hash, key, value in entries:
            buckets[key_hash % len(buckets)][key] = (
                value.asDict() if isinstance(value, Row) else value
            )
        encoded = json.dumps(buckets, separators=(",", ":"), sort_keys=True)
        if len(encoded) > MAX_INLINE_BYTES:
            return None
        return _InlineResolver(
            encoded,
            len(buckets),
            self.table.schema[self._value].dataType.simpleString(),
        )

    def attach(
        self, df: DataFrame, keys: Column, column: str
    ) -> tuple[DataFrame, ColumnFunction]:
        """Return ``df`` prepared for looking up ``keys``, and its resolver. The join fallback adds ``column``."""
        if self._inline_finder is not None:
            return df, self._inline_finder
        return self._join_entries(df, keys, column), _JoinedResolver(column)

    def _join_entries(self, df: DataFrame, keys: Column, column: str) -> DataFrame:
        """Add a map of the entries matching each row's ``keys``. Identical key arrays are looked up only once."""
        if df.isStreaming:
            raise ValueError(
                f"The {self._key} lookup is too large to apply to a stream; apply it in foreachBatch."
            )
        join_key = sha2(to_json(keys), 256).alias("_request")
        key_arrays = df.select(join_key, keys.alias("_keys")).dropDuplicates(
            ["_request"]
        )
        matches = (
            key_arrays.select(
                "_request", explode(array_distinct("_keys")).alias(self._key)
            )
            .join(self.table, self._key)
            .groupBy("_request")
            .agg(
                map_from_entries(collect_list(struct(self._key, self._value))).alias(
                    column
                )
            )
        )
        return join_aggregate(
            df.select("*", join_key), matches, ["_request"], "left"
        ).drop("_request")


@dataclass(frozen=True)
class Lookups:
    """The lookup tables for cleaning, scoring and hashtag normalization. Each is loaded lazily."""

    entities: Lookup
    lexicon: Lookup
    modifiers: Lookup
    letters: Lookup


def with_lookup_column(
    df: DataFrame,
    name: str,
    build_expr: Callable[..., Column],
    *,
    keys: Column,
    tables: Sequence[Lookup],
) -> DataFrame:
    """Set column ``name`` to ``build_expr(*resolvers)``, where each resolver looks up a key in one of ``tables``.

    ``keys`` is an array of every key the expression may look up for a row. A resolver returns null for a key that
    is missing from its table.
    """
    attached, resolvers = df, []
    temp_cols = [f"_entries_{index}" for index in range(len(tables))]
    for table, temp_col in zip(tables, temp_cols):
        attached, resolver = table.attach(attached, keys, temp_col)
        resolvers.append(resolver)
    result = attached.withColumn(name, build_expr(*resolvers))
    return result if attached is df else result.drop(*temp_cols)
