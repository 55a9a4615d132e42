"""Filter documents with heuristic quality rules, and block hosts whose documents fail them too often.

Raw failure rates are noisy for small hosts, so each rate is shrunk towards a beta prior fitted across all hosts. A host
is blocked only if the lower credible bound of its rate is too high. All logic uses DataFrame expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tweetlens.functions.expressions import let, record
from tweetlens.llm import corpus
from tweetlens.support.distribution import join_aggregate

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_RULES = ("too_short", "repetitive")

# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document quality rules and for blocking hosts."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    """Relative to the number of characters in words."""
    max_dup_line_percent: int = 30
    """Relative to the number of lines containing a word. A single duplicate line is always allowed."""
    mean_word_length: tuple[float, float] = (2, 20)
    max_host_failure_rate: float = 0.5
    host_margin: float = 2.0
    """Posterior standard deviations above both ``max_host_failure_rate`` and the corpus rate needed to block a host."""

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a condition that is true for the rows of :func:`measure` that fail it."""
        n_words = col("n_words")
        word_chars = col("word_chars")
        n_dup_lines = col("n_dup_lines")
        min_length, max_length = self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbol_heavy": 100 * col("n_symbols")
            > self.max_symbol_percent * word_chars,
            "repeated_lines": (n_dup_lines > 1)
            & (100 * n_dup_lines > self.max_dup_line_percent * col("n_lines")),
            "odd_word_length": ~word_chars.between(
                min_length * n_words, max_length * n_words
            ),
        }


def _repeated_window_starts(windows: Column) -> Column:
    """Return the ascending ``start`` positions of windows with duplicate ``words``. ``windows`` must be sorted."""

    def is_repeated(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            get(windows, index + offset)["words"] for offset in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the given ascending start positions. Overlaps are counted once."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, increment: acc + increment)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. A hash check rules out most texts; the rest are compared exactly."""
    starts = sequence(lit(0), F.size(words) - WINDOW_WORDS)

    def get_window_words(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

    hashes = transform(starts, lambda start: xxhash64(*get_window_words(start)))
    windows = transform(
        starts,
        lambda start: record(
            words=concat_ws(" ", *get_window_words(start)), start=start
        ),
    )
    return (
        when(F.size(words) <= WINDOW_WORDS, 0)
        .when(F.size(array_distinct(hashes)) > F.size(words) - WINDOW_WORDS, 0)
        .otherwise(
            let(let(sort_array(windows), _repeated_window_starts), _count_covered_words)
        )
    )


def measure(documents: DataFrame, host: Column) -> DataFrame:
    """Return each row's ``key``, ``host``, ``METRIC_COLUMNS`` and ``n_lines`` (lines containing a word)."""
    text = corpus.text()
    words = col("words")
    lines = col("lines")
    parsed = documents.select(
        corpus.document_key(host),
        host.alias("host"),
        corpus.words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(corpus.WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
    }
    return parsed.select(
        "key",
        "host",
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to per-host ``failed`` / ``documents`` by the method of moments. Return (mean, strength)."""
    size = col("documents").cast("double")
    failed = col("failed").cast("double")
    n_hosts, n_documents, n_failed, sum_squared_sizes, weighted_squared_rates = (
        host_stats.agg(
            count("*"),
            F.sum(size),
            F.sum(failed),
            F.sum(size * size),
            F.sum(failed * failed / size),
        ).first()
    )
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    mean = n_failed / n_documents if n_hosts else 0.0
    if n_hosts < 2 or n_documents == n_hosts or mean in (0, 1):
        return mean, max_strength
    # Estimate the intra-host correlation from the between-host variance in excess of binomial noise.
    overdispersion = (weighted_squared_rates - n_documents * mean**2) / (
        mean * (1 - mean)
    ) - (n_hosts - 1)
    correlation = overdispersion / (
        n_documents - sum_squared_sizes / n_documents - (n_hosts - 1)
    )
    return mean, (
        max_strength
        if correlation <= 0
        else min(max(1 / correlation - 1, min_strength), max_strength)
    )


def evaluate_hosts(
    metrics: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return per-host document counts, failure counts by rule, smoothed ``host_failure_rate`` and ``host_blocked``."""
    failures = thresholds.failures()
    host_stats = corpus.store(
        metrics.groupBy("host").agg(
            count("*").alias("documents"),
            count_if(greatest(*failures.values())).alias("failed"),
            *(count_if(condition).alias(name) for name, condition in failures.items()),
        )
    )
    prior_mean, prior_strength = fit_beta_prior(host_stats)
    posterior_strength = col("documents") + prior_strength
    rate = (col("failed") + prior_mean * prior_strength) / posterior_strength
    lower_bound = rate - thresholds.host_margin * sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_blocked = lower_bound > max(thresholds.max_host_failure_rate, prior_mean)
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_blocked": is_blocked}
    )


def _host_column(host: Column | str) -> Column:
    return (col(host) if isinstance(host, str) else host).cast("string")


def evaluate_documents(
    documents: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``METRIC_COLUMNS``, ``base_failed``, ``kept``, ``failed_rules`` and host-level results.

    A row is kept if it passes every rule and its host is not blocked. ``host`` is a column name or an expression such
    as ``try_parse_url(url, 'HOST')``. Null or empty text has no words and fails as too short; long text is not
    truncated. Rows with a null host are grouped as one host. Null ids and duplicate rows are evaluated and counted like
    any others. A value exactly at a threshold passes, extra columns are ignored, and empty input returns no rows.
    """
    metrics = corpus.store(measure(documents, _host_column(host)))
    # Wrap the host in a struct to make the join null-safe.
    join_key = struct("host").alias("site")
    host_results = evaluate_hosts(metrics, thresholds).select(
        join_key, "host_failure_rate", "host_blocked"
    )
    failures = thresholds.failures()
    return join_aggregate(metrics.select("*", join_key), host_results, ["site"]).select(
        "key.doc_id",
        *METRIC_COLUMNS,
        greatest(*(failures[name] for name in BASE_RULES)).alias("base_failed"),
        (~greatest(*failures.values(), "host_blocked")).alias("kept"),
        concat_ws(
            ",", *(when(condition, name) for name, condition in failures.items())
        ).alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_blocked",
        "key",
    )


def drop_rejected(
    documents: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` keeps, preserving all columns and duplicate rows."""
    rejected_keys = (
        evaluate_documents(documents, host, thresholds)
        .filter(~col("kept"))
        .select("key")
        .distinct()
    )
    return corpus.join_decisions(
        documents, corpus.document_key(_host_column(host)), rejected_keys, "left_anti"
    ).select("row.*")
