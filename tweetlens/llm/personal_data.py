"""Detect personal data (PII) without labelled examples, using weak supervision (Ratner et al., NeurIPS 2016).

High-recall patterns extract candidate spans, and regex, gazetteer and context labelers vote on each or abstain.
Expectation-maximisation estimates each labeler's accuracy from their agreement. The resulting soft labels train a
naive Bayes classifier on word and shape features, which makes the final prediction and can detect spans on which all
labelers abstained.

Documents and spans are processed entirely with DataFrame expressions. Labeler accuracies are fitted on a table of vote
patterns with at most 81 rows per PII type.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    exists,
    exp,
    explode,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from tweetlens.functions.expressions import let, matches, record
from tweetlens.llm import corpus
from tweetlens.llm.personal_kinds import (
    PII_TYPES,
    TECHNICAL_CUES,
    PiiType,
    any_word_pattern,
)
from tweetlens.support.distribution import join_aggregate

LABELERS = ("form", "boundary", "gazetteer", "context")
MIN_PROBABILITY = 0.7

# Prior labeler accuracy, the prior's weight in pseudo-votes, and the range that estimates are clipped to.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20
_ACCURACY_RANGE = (0.55, 0.99)

# Log-odds assigned to a candidate when all labelers abstain.
_ABSTAIN_LOG_ODDS = -2.0

_CONTEXT_CHARACTERS = 40
_FEATURES, _FEATURE_BUCKETS = 4, 1 << 14
_SMOOTHING = 20.0


def _extract_candidates(kind: PiiType, rank: int) -> Column:
    """Extract one PII type's candidates from ``text``. ``advance`` is the end offset relative to the previous end."""

    def build_candidates(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: record(
                rank=lit(rank),
                number=index,
                value=value,
                advance=length(gaps[index]) + length(value),
                before=right(gaps[index], lit(_CONTEXT_CHARACTERS)),
                after=left(gaps[index + 1], lit(1)),
            ),
        )

    def add_context(values: Column) -> Column:
        gaps = when(size(values) > 0, split("text", kind.pattern))
        return let(gaps, lambda bound_gaps: build_candidates(values, bound_gaps))

    return let(matches(col("text"), kind.pattern), add_context)


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _labeler_votes(kind: PiiType) -> Column:
    """Return a candidate's votes in ``LABELERS`` order: 1 for PII, -1 for non-PII, 0 to abstain."""
    value = col("value")
    before = col("before")
    always_false = lit(False)

    def value_matches(pattern: str | None) -> Column:
        return value.rlike(pattern) if pattern else always_false

    def preceded_by(cues: Sequence[str]) -> Column:
        return (
            before.rlike(
                rf"(?iu){any_word_pattern(cues)}\P{{L}}*+(?:\p{{L}}++\P{{L}}*+){{0,2}}\z"
            )
            if cues
            else always_false
        )

    has_adjacent_alnum = before.rlike(r"[\p{L}0-9]\z") | col("after").rlike(
        r"[\p{L}0-9]"
    )
    return array(
        (
            let(kind.check(value), lambda is_valid: _vote(is_valid, ~is_valid))
            if kind.check
            else lit(0)
        ),
        _vote(always_false, has_adjacent_alnum),
        _vote(value_matches(kind.listed), value_matches(kind.excluded)),
        when(preceded_by(kind.cues), 1)
        .when(preceded_by(TECHNICAL_CUES), -1)
        .otherwise(0),
    )


def _select_by_pii_type(
    pii_types: Sequence[PiiType], build_expr: Callable[[PiiType], Column]
) -> Column:
    return coalesce(
        *(
            when(col("rank") == rank, build_expr(kind))
            for rank, kind in enumerate(pii_types)
        )
    )


def _hashed_features() -> Column:
    """Hash a candidate's classifier features: the preceding word, its first and last words, and its word shape."""
    shape = col("value")
    for pattern, symbol in ((r"\p{Ll}++", "a"), (r"\p{Lu}++", "A"), ("[0-9]", "9")):
        shape = regexp_replace(shape, pattern, symbol)
    previous_word = lower(regexp_extract("before", r"(\p{L}++)\P{L}*+\z", 1))
    features = [
        previous_word,
        substring_index("value", " ", 1),
        substring_index("value", " ", -1),
        shape,
    ]
    buckets = (pmod(F.hash(feature), _FEATURE_BUCKETS) for feature in features)
    return array(
        *(index * _FEATURE_BUCKETS + bucket for index, bucket in enumerate(buckets))
    )


def label_candidates(
    documents: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Return each candidate's ``key``, ``kind``, PII type ``rank``, ``start``, ``end``, ``votes`` and ``features``."""
    candidate_array = concat(
        *(_extract_candidates(kind, rank) for rank, kind in enumerate(pii_types))
    )
    candidates = (
        documents.select(corpus.document_key(), corpus.text())
        .select("key", inline(candidate_array))
        .distinct()
    )
    end = F.sum("advance").over(Window.partitionBy("key", "rank").orderBy("number"))
    return candidates.withColumn("end", end).select(
        "key",
        _select_by_pii_type(pii_types, lambda kind: lit(kind.name)).alias("kind"),
        "rank",
        (col("end") - length("value")).alias("start"),
        "end",
        _select_by_pii_type(pii_types, _labeler_votes).alias("votes"),
        _hashed_features().alias("features"),
    )


def fit_accuracies(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """Estimate labeler accuracies by expectation-maximisation over vote patterns (Dawid and Skene, 1979)."""
    # Patterns with fewer than two votes carry no information about agreement.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(iterations):
        pii_probability = (
            1 / (1 + np.exp(-votes @ np.log(accuracies / (1 - accuracies))))[:, None]
        )
        expected_correct = counts @ (
            (votes > 0) * pii_probability + (votes < 0) * (1 - pii_probability)
        )
        accuracies = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        accuracies = accuracies.clip(*_ACCURACY_RANGE)
    return accuracies


def estimate_reliabilities(candidates: DataFrame) -> dict[str, np.ndarray]:
    """Estimate labeler accuracies, in ``LABELERS`` order, for each PII type that has candidates."""
    pattern_counts = candidates.groupBy("kind", "votes").count()
    counts_by_type = (
        pattern_counts.groupBy("kind")
        .agg(sort_array(collect_list(struct("votes", "count"))))
        .collect()
    )
    return {
        kind: fit_accuracies(*map(np.array, zip(*rows)))
        for kind, rows in counts_by_type
    }


def _vote_log_odds(accuracies: np.ndarray) -> Column:
    weighted_votes = (
        col("votes")[i] * float(weight)
        for i, weight in enumerate(np.log(accuracies / (1 - accuracies)))
    )
    return when(exists("votes", lambda vote: vote != 0), sum(weighted_votes)).otherwise(
        _ABSTAIN_LOG_ODDS
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit_feature_weights(labelled: DataFrame) -> DataFrame:
    """Fit naive Bayes on soft labels and return each ``feature``'s log-odds relative to its PII type's base rate.

    Smoothing shrinks the weights of rare features towards zero.
    """
    expected_pii_count = F.sum(_sigmoid(col("log_odds"))).alias("personal")
    feature_counts = (
        labelled.withColumn("feature", explode("features"))
        .groupBy("rank", "feature")
        .agg(expected_pii_count, count("*"))
    )
    feature_counts = feature_counts.toDF("rank", "feature", "personal", "spans")
    type_window = Window.partitionBy("rank")
    base_rate = F.sum("personal").over(type_window) / F.sum("spans").over(type_window)
    feature_rate = (col("personal") + _SMOOTHING * base_rate) / (
        col("spans") + _SMOOTHING
    )
    return feature_counts.select(
        "rank",
        "feature",
        (
            log(feature_rate / (1 - feature_rate)) - log(base_rate / (1 - base_rate))
        ).alias("weight"),
    )


def classify_candidates(
    documents: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Return all candidates with their PII ``probability`` and a ``certain`` flag for conclusive format matches."""
    candidates = corpus.store(label_candidates(documents, pii_types))
    accuracies = estimate_reliabilities(candidates)
    prior_accuracies = np.full(len(LABELERS), _PRIOR_ACCURACY)
    log_odds = _select_by_pii_type(
        pii_types,
        lambda kind: _vote_log_odds(accuracies.get(kind.name, prior_accuracies)),
    )
    scored = candidates.withColumn("log_odds", log_odds)

    weights = corpus.store(_fit_feature_weights(scored))
    for index in range(_FEATURES):
        # Feature hashing caps the broadcast at 65,536 weights per PII type. Features overlap, so weights are averaged.
        scored = scored.withColumn("feature", col("features")[index]).join(
            broadcast(weights), ["rank", "feature"]
        )
        updated_log_odds = col("log_odds") + col("weight") / _FEATURES
        scored = scored.withColumn("log_odds", updated_log_odds).drop(
            "feature", "weight"
        )
    is_certain = _select_by_pii_type(pii_types, lambda kind: lit(kind.certain)) & (
        col("votes")[LABELERS.index("form")] == 1
    )
    probability = _sigmoid(col("log_odds")).alias("probability")
    return scored.select(
        "key",
        "rank",
        "kind",
        "start",
        "end",
        "votes",
        probability,
        is_certain.alias("certain"),
    )


def find_personal_data(
    documents: DataFrame,
    pii_types: Sequence[PiiType] = PII_TYPES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and PII ``spans`` per document, with spans ordered by ``pii_types``, then by start.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``probability`` and a ``certain``
    flag. Spans flagged ``certain`` are always included; the classifier selects the rest. Spans of different types may
    overlap.

    Null or empty text has no spans, and long text is not truncated. Null ids are treated like any other id. Duplicate
    rows each get a result but count once in training. ``min_probability`` is inclusive. Extra columns are ignored, and
    empty input returns no rows.
    """
    accepted = classify_candidates(documents, pii_types).filter(
        col("certain") | (col("probability") >= min_probability)
    )
    sorted_spans = sort_array(
        collect_list(struct("rank", "kind", "start", "end", "probability", "certain"))
    )
    spans = accepted.groupBy("key").agg(
        transform(sorted_spans, lambda span: span.dropFields("rank")).alias("spans")
    )
    texts = documents.select(corpus.document_key(), col("text").cast("string"))
    joined = join_aggregate(texts, spans, ["key"], "left")
    return joined.select(
        "key.doc_id", "text", coalesce("spans", array()).alias("spans")
    )


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping ``spans`` in ``text`` with ``mask``."""

    def extract_unmasked_segments(utf32_bytes: Column) -> Column:
        # With starts and ends sorted independently, an end precedes the next start only where no span covers the text.
        starts = array_append(sort_array(spans["start"]), length(text).cast("long"))
        ends = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))

        def extract_segment(prev_end: Column, next_start: Column) -> Column:
            segment = substr(
                utf32_bytes,
                (4 * prev_end + 1).cast("int"),
                (4 * (next_start - prev_end)).cast("int"),
            )
            return when(
                prev_end <= next_start,
                decode(concat(unhex(lit("0000FEFF")), segment), "UTF-32"),
            )

        return zip_with(ends, starts, extract_segment)

    # UTF-32 uses four bytes per code point, so offsets can be located without scanning the text.
    return when(
        text.isNotNull(),
        array_join(let(encode(text, "UTF-32"), extract_unmasked_segments), mask),
    )
