"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), estimated in Spark and stored as sorted hash arrays.

The models are not pruned. Frequent contexts are broadcast, up to a fixed size, so nearly every character is scored
without a shuffle. A context is never more frequent than its suffix, so rare contexts only extend the interpolation
computed from the frequent ones. They stay in a DataFrame and are joined with the n-grams that may need them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    first,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    right,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tweetlens.llm import corpus
from tweetlens.llm.arrays import Batches, to_list_array, offsets, slice_batches
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import release
from tweetlens.support.session import create_small_df

# Sorted 64-bit hash keys and their corresponding values.
HashArray = tuple[np.ndarray, np.ndarray]

# The discounted probability of each n-gram and the backoff weight of each context.
Model = tuple[HashArray, HashArray]

# Unigrams back off to a uniform distribution over the approximate number of Unicode letters.
ALPHABET_SIZE = 150_000

_DISCOUNT_RANGE = (0.1, 0.9)
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_NGRAM_BATCH_SIZE = 1 << 20
_MIN_BACKOFF_WEIGHT = float(np.finfo(float).eps)
_MODEL_ARRAYS_SCHEMA = (
    "lang string, grams binary, discounted binary, contexts binary, left_over binary"
)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. The hash also depends on the row width."""
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= _HASH_BASE
        hashes += column
    return hashes


def _code_points(texts: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def decode_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Decode each row of code points into a string."""
    return np.ascontiguousarray(ngrams).view(f"<U{ngrams.shape[1]}").ravel()


def iter_ngram_batches(
    texts: Sequence[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the distinct n-grams and each occurrence's n-gram and text indices, in batches of about a million."""
    code_points = _code_points(texts)
    text_offsets = offsets([len(text) for text in texts])
    for start in range(0, len(code_points) - order + 1, _NGRAM_BATCH_SIZE):
        stop = start + _NGRAM_BATCH_SIZE + order - 1
        ngrams = sliding_window_view(code_points[start:stop], order)
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32),
            np.diff(text_offsets.clip(start, stop)),
        )
        in_same_text = text_ids[: len(ngrams)] == text_ids[order - 1 :]
        ngram_ids, unique_hashes = pd.factorize(hash_ngrams(ngrams), size_hint=1 << 16)
        unique_indices = np.empty(len(unique_hashes), np.intp)
        unique_indices[ngram_ids] = np.arange(len(ngrams))
        yield ngrams[unique_indices], ngram_ids[in_same_text], text_ids[: len(ngrams)][
            in_same_text
        ]


def _compute_discounted_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Compute the discounted ``probability``, ``context`` and context ``frequency`` of n-grams of every order.

    The highest order uses raw counts. Lower orders use continuation counts (distinct preceding characters). Frequency
    is the context's maximum relative frequency across languages, so low-resource languages are not ranked lower.
    """
    size = col("size")
    suffixes = counts.withColumn("size", explode(sequence(lit(1), lit(order))))
    continuation_count = count_distinct(substring("gram", -size - 1, lit(1)))
    count = (
        when(size == order, F.sum("occurrences"))
        .otherwise(continuation_count)
        .alias("count")
    )
    by_suffix = suffixes.groupBy("lang", "size", right("gram", size).alias("suffix"))
    ngrams = by_suffix.agg(
        F.sum("occurrences").alias("occurrences"), count
    ).withColumnRenamed("suffix", "gram")

    n1, n2 = (count_if(col("count") == k) for k in (1, 2))
    min_discount, max_discount = (lit(bound) for bound in _DISCOUNT_RANGE)
    discount = least(
        greatest(try_divide(n1, n1 + 2 * n2), min_discount), max_discount
    ).alias("discount")
    order_stats = ngrams.groupBy("lang", "size").agg(
        discount, F.sum("occurrences").alias("total")
    )
    context_window = Window.partitionBy("context")
    context_lang_window = Window.partitionBy("context", "lang")
    estimates = ngrams.join(order_stats, ["lang", "size"]).withColumn(
        "context", left("gram", size - 1)
    )
    estimates = estimates.withColumns(
        {
            "probability": (col("count") - col("discount"))
            / F.sum("count").over(context_lang_window),
            "share": F.sum("occurrences").over(context_lang_window) / col("total"),
        }
    )
    frequency = F.max("share").over(context_window).alias("frequency")
    return estimates.select("lang", "size", "gram", "context", "probability", frequency)


def _to_model_arrays(ngrams: pd.DataFrame) -> Model:
    """Build a model's sorted hash arrays. A context's backoff weight is 1 minus its n-grams' total probability."""
    keys, contexts = np.empty((2, len(ngrams)), np.uint64)
    for size, indices in ngrams.groupby("size").indices.items():
        code_points = _code_points(ngrams["gram"].iloc[indices].tolist()).reshape(
            -1, size
        )
        keys[indices], contexts[indices] = hash_ngrams(code_points), hash_ngrams(
            code_points[:, :-1]
        )
    sort_order = np.argsort(keys)
    discounted = ngrams["probability"].to_numpy()
    context_keys, context_ids = np.unique(contexts[sort_order], return_inverse=True)
    backoff = (1 - np.bincount(context_ids, discounted[sort_order])).clip(
        min=_MIN_BACKOFF_WEIGHT
    )
    return (keys[sort_order], discounted[sort_order]), (context_keys, backoff)


def _to_context_table(ngrams: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Aggregate next-character probabilities (``followers``) and the backoff weight per context and language."""
    next_char_probs = map_from_entries(
        collect_list(struct(substring("gram", -1, 1), "probability"))
    )
    backoff = greatest(1 - F.sum("probability"), lit(_MIN_BACKOFF_WEIGHT))
    by_context = ngrams.groupBy(
        "context", language_index(languages, col("lang")).alias("language")
    )
    return by_context.agg(
        next_char_probs.alias("followers"), backoff.alias("left_over")
    )


def language_index(languages: Sequence[str], name: Column) -> Column:
    """Return the zero-based index of ``name`` in ``languages``, or -1 if it is not found."""
    return (array_position(lit(list(languages)).cast("array<string>"), name) - 1).cast(
        "int"
    )


def _lookup_ngrams(table: HashArray, ngrams: np.ndarray, default: float) -> np.ndarray:
    (keys, values), lookup_keys = table, hash_ngrams(ngrams)
    if not len(keys):
        return np.full(len(ngrams), default)
    indices = keys.searchsorted(lookup_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == lookup_keys, values[indices], default)


def ngram_probabilities(model: Model, ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of the last character in each row of code points, given the preceding characters."""
    discounted, backoff = model
    probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
    for size in range(1, ngrams.shape[1] + 1):
        probs = (
            _lookup_ngrams(discounted, ngrams[:, -size:], 0)
            + _lookup_ngrams(backoff, ngrams[:, -size:-1], 1) * probs
        )
    return probs


def _may_have_rare_context(
    models: Sequence[Model], rare_suffixes: np.ndarray, ngrams: np.ndarray
) -> np.ndarray:
    """Flag n-grams whose context is not frequent and has the same last character as a rare context.

    In ``rare_suffixes``, 0 represents the empty context.
    """
    is_candidate = np.isin(ngrams[:, -2:-1], rare_suffixes).any(axis=1) | (
        0 in rare_suffixes
    )
    for _, backoff in models:
        is_candidate[is_candidate] = (
            _lookup_ngrams(backoff, ngrams[is_candidate, :-1], 0) == 0
        )
    return is_candidate


def _columns_to_list_array(columns: np.ndarray) -> pa.ListArray:
    return to_list_array(
        np.arange(columns.shape[1] + 1) * len(columns), columns.T.ravel()
    )


def _score_texts(frequent: Broadcast, order: int, batches: Batches) -> Batches:
    """Compute each text's ``bits`` per language using only the frequent contexts.

    The ``doubtful`` column lists the n-grams that may need a rare-context correction.
    """
    models, rare_suffixes = frequent.value
    for batch in slice_batches(batches):
        bits, candidate_counts, candidates = (
            np.zeros((len(models), len(batch))),
            np.zeros(len(batch), np.int64),
            [],
        )
        for ngrams, ngram_ids, text_ids in iter_ngram_batches(
            batch["text"].to_pylist(), order
        ):
            for model_bits, model in zip(bits, models):
                model_bits -= np.bincount(
                    text_ids,
                    np.log2(ngram_probabilities(model, ngrams))[ngram_ids],
                    len(batch),
                )
            mask = _may_have_rare_context(models, rare_suffixes, ngrams)[ngram_ids]
            pair_keys, counts = np.unique(
                text_ids[mask].astype(np.int64) * len(ngrams) + ngram_ids[mask],
                return_counts=True,
            )
            candidate_counts += np.bincount(
                pair_keys // len(ngrams), minlength=len(batch)
            )
            candidates.append(
                pa.record_batch(
                    {
                        "gram": decode_ngrams(ngrams[pair_keys % len(ngrams)]),
                        "occurrences": counts,
                    }
                )
            )
        candidate_lists = to_list_array(
            offsets(candidate_counts),
            pa.concat_arrays([part.to_struct_array() for part in candidates]),
        )
        yield batch.drop_columns("text").append_column(
            "bits", _columns_to_list_array(bits)
        ).append_column("doubtful", candidate_lists)


def _score_ngrams(frequent: Broadcast, order: int, batches: Batches) -> Batches:
    """Append each n-gram's approximate probability per language (``rough``), using only the frequent contexts."""
    models, _ = frequent.value
    for batch in batches:
        ngrams = _code_points(batch["gram"].to_pylist()).reshape(-1, order)
        yield batch.append_column(
            "rough",
            _columns_to_list_array(
                np.stack([ngram_probabilities(model, ngrams) for model in models])
            ),
        )


@dataclass(frozen=True)
class CharacterModels:
    """Per-language models, with ``frequent`` contexts in broadcast hash arrays and ``rare`` ones in a DataFrame."""

    languages: list[str]
    order: int
    frequent: Broadcast
    rare: DataFrame

    @classmethod
    def estimate(
        cls, counts: DataFrame, order: int, broadcast_grams: int
    ) -> "CharacterModels":
        """Estimate one model per ``lang`` from the ``occurrences`` of each ``gram`` of ``order`` characters.

        At most ``broadcast_grams`` n-grams are broadcast for the frequent contexts. This limit does not affect results.
        """
        ngrams = corpus.store(_compute_discounted_probabilities(counts, order))
        languages = sorted(
            language for (language,) in ngrams.select("lang").distinct().collect()
        )
        frequent_pdf = (
            corpus.select_frequent_within_budget(
                ngrams.drop("context"), "frequency", lit(1), broadcast_grams
            )
            .toArrow()
            .to_pandas()
        )
        rare_ngrams = ngrams.where(
            col("frequency")
            < float(frequent_pdf["frequency"].to_numpy().min(initial=np.inf))
        )
        rare = corpus.store(_to_context_table(rare_ngrams, languages))
        release(ngrams)

        indices_by_lang = frequent_pdf.groupby("lang").indices
        models = [
            _to_model_arrays(frequent_pdf.iloc[indices_by_lang.get(language, [])])
            for language in languages
        ]
        return cls._assembled(languages, order, models, rare)

    @classmethod
    def _assembled(
        cls, languages: list[str], order: int, models: list[Model], rare: DataFrame
    ) -> "CharacterModels":
        rare_suffixes = (
            rare.select(F.ascii(substring("context", -1, 1)))
            .distinct()
            .toArrow()[0]
            .to_numpy()
        )
        return cls(
            languages,
            order,
            rare.sparkSession.sparkContext.broadcast((models, rare_suffixes)),
            rare,
        )

    def save(self, path: str) -> None:
        """Write the models as Parquet under ``path``, which must not already contain saved models."""
        models, _ = self.frequent.value
        serialized = (
            [array.tobytes() for table in model for array in table] for model in models
        )
        rows = [
            (language, *arrays) for language, arrays in zip(self.languages, serialized)
        ]
        create_small_df(
            self.rare.sparkSession, rows, _MODEL_ARRAYS_SCHEMA
        ).write.parquet(f"{path}/frequent")
        self.rare.write.parquet(f"{path}/rare")

    @classmethod
    def load(cls, spark: SparkSession, path: str, order: int) -> "CharacterModels":
        """Load the models written by :meth:`save`. ``order`` must match the saved models."""

        def deserialize(keys: bytes, values: bytes) -> HashArray:
            return np.frombuffer(keys, np.uint64), np.frombuffer(values)

        rows = sorted(
            spark.read.schema(_MODEL_ARRAYS_SCHEMA)
            .parquet(f"{path}/frequent")
            .collect()
        )
        models = [
            (
                deserialize(row.grams, row.discounted),
                deserialize(row.contexts, row.left_over),
            )
            for row in rows
        ]
        return cls._assembled(
            [row.lang for row in rows],
            order,
            models,
            spark.read.parquet(f"{path}/rare"),
        )

    def _corrections(self, ngrams: DataFrame) -> DataFrame:
        """Compute the correction in ``bits`` for each ``gram`` and ``language`` pair that has rare contexts."""
        scored = ngrams.mapInArrow(
            partial(_score_ngrams, self.frequent, self.order),
            "gram string, rough array<double>",
        )
        contexts = F.array(
            *(substring("gram", self.order - size, size) for size in range(self.order))
        )
        matched = scored.select(
            "*", posexplode(contexts).alias("size", "context")
        ).join(self.rare, "context")
        discounted = zeroifnull(
            try_element_at("followers", substring("gram", -1, 1))
        ).alias("own")
        steps = sort_array(collect_list(struct("size", discounted, "left_over"))).alias(
            "steps"
        )
        backoff_chains = matched.groupBy("gram", "language").agg(
            first(get("rough", "language")).alias("rough"), steps
        )
        exact_prob = aggregate(
            "steps", "rough", lambda acc, step: step["own"] + step["left_over"] * acc
        )
        return backoff_chains.select(
            "gram", "language", log2(col("rough") / exact_prob).alias("bits")
        )

    def cross_entropies(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``length`` in n-grams and its per-language ``entropies`` in bits per n-gram.

        Each text must contain at least one n-gram.
        """
        with_length = texts.withColumn("length", length("text") - self.order + 1)
        base_schema = with_length.drop("text").schema.toNullable()
        schema = f"{base_schema.toDDL()}, bits array<double>, doubtful array<struct<gram: string, occurrences: bigint>>"
        scored = with_length.mapInArrow(
            partial(_score_texts, self.frequent, self.order), schema
        )
        # Materialize so the generated row IDs are stable across both uses below.
        scored = corpus.store(scored.withColumn("row", monotonically_increasing_id()))

        candidates = scored.select("row", inline("doubtful"))
        corrected = join_aggregate(
            candidates,
            self._corrections(candidates.select("gram").distinct()),
            ["gram"],
        )
        totals = corrected.groupBy("row", "language").agg(
            F.sum(col("occurrences") * col("bits")).alias("bits")
        )
        corrections = totals.groupBy("row").agg(
            map_from_entries(collect_list(struct("language", "bits"))).alias("added")
        )

        def compute_entropy(bits: Column, lang_index: Column) -> Column:
            return (bits + zeroifnull(try_element_at("added", lang_index))) / col(
                "length"
            )

        return scored.join(corrections, "row", "left").select(
            *base_schema.names, transform("bits", compute_entropy).alias("entropies")
        )
