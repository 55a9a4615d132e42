"""Identify a text's language by selecting the character model with the lowest cross-entropy.

A tenth of the labelled texts is held out from an initial set of models and used to calibrate the score and the
rejection threshold for texts that fit their best language poorly. The final models are trained on all labelled texts.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    exp,
    get,
    lit,
    log,
    lower,
    percentile_approx,
    pmod,
    regexp_replace,
    sqrt,
    trim,
    when,
    xxhash64,
)

from tweetlens.llm import corpus
from tweetlens.llm.arrays import Batches, slice_batches
from tweetlens.llm.kneser_ney import (
    CharacterModels,
    language_index,
    decode_ngrams,
    iter_ngram_batches,
)
from tweetlens.support.filesystem import FileSystemClient
from tweetlens.support.scratch import release

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_SHARPNESS_GRID = (0.05, 0.1, 0.2, 0.35, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0)

# Above roughly this many characters, cross-entropy varies more with topic than with sampling noise.
_SATURATION_LENGTH = 300


def _normalize_and_pad(order: int) -> Column:
    """Normalize the text to lowercase, single-spaced words, padded so that its first letter and its end are scored."""
    words = trim(
        regexp_replace(lower(corpus.text()), r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]", " ")
    )
    return concat(lit(" " * (order - 1)), words, lit(" ")).alias("text")


def _count_ngrams(order: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, 16 << 20):
        for (language, is_holdout), rows in batch.to_pandas().groupby(
            ["lang", "spared"]
        ):
            for ngrams, ngram_ids, _ in iter_ngram_batches(
                rows["text"].tolist(), order
            ):
                counts = np.bincount(ngram_ids, minlength=len(ngrams))
                observed_ids = np.flatnonzero(counts)
                labels = [
                    pa.repeat(value, len(observed_ids))
                    for value in (language, bool(is_holdout))
                ]
                columns = [
                    *labels,
                    decode_ngrams(ngrams[observed_ids]),
                    counts[observed_ids],
                ]
                yield pa.record_batch(
                    columns, ["lang", "spared", "gram", "occurrences"]
                )


def _log_posterior(entropy: Column, sharpness: float) -> Column:
    """Compute the log posterior. Evidence scales with sqrt(length) because characters are not independent."""
    scale = sharpness * sqrt("length")
    min_entropy = array_min("entropies")
    normalizer = aggregate(
        "entropies", lit(0.0), lambda acc, x: acc + exp(scale * (min_entropy - x))
    )
    return scale * (min_entropy - entropy) - log(normalizer)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier consisting of per-language character models and their calibration parameters."""

    models: CharacterModels
    typical_entropies: list[float | None]
    sharpness: float = 1.0
    max_deviation: float | None = None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        order: int = 4,
        broadcast_grams: int = 1_000_000,
        rejection_rate: float = 0.01,
    ) -> "LanguageIdentifier":
        """Train on the full ``text`` of every row that has a non-null ``lang`` and at least one letter.

        ``broadcast_grams`` limits the number of broadcast n-grams, at 32 bytes each; the rest are looked up by a join.
        ``rejection_rate`` is the fraction of texts in a known language that will be rejected. Without calibration
        data, no rejection threshold is set.
        """
        labelled = examples.where(
            col("lang").isNotNull() & corpus.text().rlike(r"\p{L}")
        )
        is_holdout = (pmod(xxhash64(corpus.text()), _CALIBRATION_FOLDS) == 0).alias(
            "spared"
        )
        labelled = labelled.select(
            col("lang").cast("string"), is_holdout, corpus.text()
        )

        schema = "lang string, spared boolean, gram string, occurrences long"
        counts = labelled.withColumn("text", _normalize_and_pad(order)).mapInArrow(
            partial(_count_ngrams, order), schema
        )
        counts = corpus.store(
            counts.groupBy("lang", "spared", "gram").agg(
                F.sum("occurrences").alias("occurrences")
            )
        )
        # Fall back to the holdout texts for languages with no other training data.
        train_counts = counts.join(
            counts.groupBy("lang").agg(F.min("spared").alias("spared")),
            ["lang", "spared"],
        )
        initial_models, final_models = (
            CharacterModels.estimate(df, order, broadcast_grams)
            for df in (train_counts, counts)
        )
        identifier = cls(
            initial_models, [None] * len(initial_models.languages)
        )._calibrated(labelled.where("spared"), rejection_rate)
        release(counts, initial_models.rare)
        return replace(identifier, models=final_models)

    def save(self, path: str) -> None:
        """Save the identifier to a new directory. The calibration metadata is written last as a completion marker."""
        self.models.save(path)
        calibration = {
            name: value for name, value in vars(self).items() if name != "models"
        }
        metadata = {"order": self.models.order, "calibration": calibration}
        FileSystemClient(self.models.rare.sparkSession).write_note(
            f"{path}/identifier.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load an identifier written by :meth:`save` in this or an earlier Spark application."""
        metadata = FileSystemClient(spark).read_note(f"{path}/identifier.json")
        if metadata is None:
            raise FileNotFoundError(f"{path} holds no finished language identifier.")
        return cls(
            CharacterModels.load(spark, path, metadata["order"]),
            **metadata["calibration"],
        )

    def _entropies(self, df: DataFrame, *passthrough_cols: Column) -> DataFrame:
        """Return ``passthrough_cols`` with each text's ``length`` in n-grams and its per-language ``entropies``."""
        return self.models.cross_entropies(
            df.select(*passthrough_cols, _normalize_and_pad(self.models.order))
        )

    def _deviation(self, lang_index: Column) -> Column:
        """Return a text's entropy in excess of the language's median, scaled to allow more variance in short texts."""
        median = get(lit(self.typical_entropies).cast("array<double>"), lang_index)
        return (get("entropies", lang_index) - median) / sqrt(
            1 / col("length") + 1 / _SATURATION_LENGTH
        )

    def _calibrated(
        self, examples: DataFrame, rejection_rate: float
    ) -> "LanguageIdentifier":
        languages = self.models.languages
        scored = corpus.store(
            self._entropies(
                examples, language_index(languages, col("lang")).alias("truth")
            )
        )
        label_entropy = get("entropies", "truth")
        medians = dict(
            scored.groupBy("truth").agg(percentile_approx(label_entropy, 0.5)).collect()
        )
        centred = replace(
            self, typical_entropies=[medians.get(i) for i in range(len(languages))]
        )
        threshold, *log_likelihoods = scored.agg(
            percentile_approx(centred._deviation(col("truth")), 1 - rejection_rate),
            *(
                F.sum(_log_posterior(label_entropy, sharpness))
                for sharpness in _SHARPNESS_GRID
            ),
        ).first()
        release(scored)
        if not medians:
            return self
        return replace(
            centred,
            sharpness=_SHARPNESS_GRID[int(np.argmax(log_likelihoods))],
            max_deviation=threshold,
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``language``, ``nearest``, ``score``, ``rejected`` and ``cross_entropy``.

        Only the text is used, without truncation. ``score`` is the probability of the ``nearest`` language among the
        known ones, with ties broken by name. ``language`` is the nearest language, or ``und`` if the text is rejected.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if there was no training data.
        Null IDs and duplicate rows get no special handling, extra columns are ignored, and empty input returns no rows.
        """
        scored = self._entropies(
            documents,
            corpus.doc_id(),
            corpus.text().rlike(r"\p{L}").alias("has_letter"),
        )
        min_entropy = when(col("has_letter"), array_min("entropies"))
        best_index = (array_position("entropies", min_entropy) - 1).cast("int")
        nearest = coalesce(
            get(lit(self.models.languages).cast("array<string>"), best_index),
            lit(UNDETERMINED),
        )
        is_rejected = coalesce(
            self._deviation(best_index) > lit(self.max_deviation), best_index.isNull()
        )
        return scored.select(
            "doc_id",
            when(is_rejected, UNDETERMINED).otherwise(nearest).alias("language"),
            nearest.alias("nearest"),
            coalesce(exp(_log_posterior(min_entropy, self.sharpness)), lit(0.0)).alias(
                "score"
            ),
            is_rejected.alias("rejected"),
            min_entropy.alias("cross_entropy"),
        )
