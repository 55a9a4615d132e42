"""Score text quality by comparing compressed sizes under dictionaries trained on high- and low-quality texts."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    explode,
    greatest,
    length,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    substr,
    transform,
    xxhash64,
)

from tweetlens.llm import corpus
from tweetlens.llm.arrays import Batches, slice_batches
from tweetlens.support.filesystem import FileSystemClient
from tweetlens.support.scratch import release

DICTIONARY_BYTES = (2 << 10, 64 << 10)
COMPRESSION_LEVEL = 3

_PASSAGE_BYTES = 1024
_MIN_PASSAGES = 10
_SEGMENT_BYTES, _MATCH_BYTES = 200, 6
_L2_PENALTY = 0.01


def _sample_per_label(df: DataFrame, sample_key: Column, limit: int) -> DataFrame:
    """Keep the ``limit`` rows with the lowest ``sample_key`` per ``label``. A salted first pass reduces skew."""
    for partition_cols in (["label", pmod(sample_key, 1024)], ["label"]):
        ranked_df = df.withColumn(
            "rank",
            row_number().over(Window.partitionBy(partition_cols).orderBy(sample_key)),
        )
        df = ranked_df.filter(col("rank") <= limit).drop("rank")
    return df


def sample_examples(
    documents: DataFrame, labels: DataFrame, per_label: int = 4000
) -> DataFrame:
    """Sample up to ``per_label`` documents per ``label`` (0 or 1), returning ``text``, ``label`` and ``weight``.

    The weight is the number of labeled documents that an example represents. Documents with conflicting labels are
    excluded, as are null labels and labels with no matching document.
    """
    valid_labels = labels.select(corpus.doc_id(), col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = label_ranges.filter(col("label") == col("highest")).drop(
        "highest"
    )
    matched_labels = corpus.store(
        consistent_labels.join(documents.select(corpus.doc_id()), "doc_id", "left_semi")
    )
    weights = matched_labels.groupBy("label").agg(
        greatest(count("*") / per_label, lit(1.0)).alias("weight")
    )
    sampled_labels = _sample_per_label(
        matched_labels, xxhash64("doc_id"), per_label
    ).join(weights, "label")
    return (
        documents.select(corpus.doc_id(), corpus.text())
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def _train_dictionary(passages: list[bytes], dict_size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the concatenated passages if there is too little data."""
    if len(passages) < _MIN_PASSAGES or sum(map(len, passages)) < 2 * dict_size:
        return b"".join(passages)[-dict_size:]
    return zstandard.train_dictionary(
        dict_size, passages, k=_SEGMENT_BYTES, d=_MATCH_BYTES, level=COMPRESSION_LEVEL
    ).as_bytes()


def _train_label_dictionaries(examples: DataFrame, max_passages: int) -> list[bytes]:
    """Train dictionaries for labels 0 and 1, each on up to ``max_passages`` passages sampled throughout its texts."""
    starts = sequence(lit(1), greatest(length("text"), lit(1)), lit(_PASSAGE_BYTES))
    passage = explode(
        transform(starts, lambda start: substr("text", start, lit(_PASSAGE_BYTES)))
    )
    passages = examples.select("label", passage.alias("passage")).withColumn(
        "lot", xxhash64("passage")
    )
    sample = (
        _sample_per_label(passages, col("lot"), max_passages).toArrow().sort_by("lot")
    )
    passages_by_label = [
        sample["passage"].filter(sample["label"].to_numpy() == label).to_pylist()
        for label in (0, 1)
    ]
    # Size both dictionaries for the label with less data, since a larger one would compress better on size alone.
    dict_size = min(sum(map(len, texts)) for texts in passages_by_label) // 4
    return [
        _train_dictionary(texts, int(np.clip(dict_size, *DICTIONARY_BYTES)))
        for texts in passages_by_label
    ]


def _compute_compressed_sizes(dictionaries: list[bytes], batches: Batches) -> Batches:
    compressors = [
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]
    for batch in slice_batches(batches):
        texts, output_batch = batch["text"].to_pylist(), batch.drop_columns("text")
        for name, compressor in zip(("bad_bytes", "good_bytes"), compressors):
            output_batch = output_batch.append_column(
                name,
                pa.array(
                    [len(compressor.compress(text)) for text in texts], pa.int64()
                ),
            )
        yield output_batch


def _compute_compression_features(
    df: DataFrame, dictionaries: list[bytes]
) -> DataFrame:
    """Replace the binary ``text`` column with its byte sizes and its ``margin`` and ``redundancy`` features."""
    sized_df = df.withColumn("bytes", length("text"))
    schema = f"{sized_df.drop('text').schema.toNullable().toDDL()}, bad_bytes long, good_bytes long"
    bad_bytes = col("bad_bytes")
    good_bytes = col("good_bytes")
    return sized_df.mapInArrow(
        partial(_compute_compressed_sizes, dictionaries), schema
    ).withColumns(
        {
            "margin": (bad_bytes - good_bytes) / (bad_bytes + good_bytes),
            "redundancy": log((col("bytes") + 1) / good_bytes),
        }
    )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit a lightly L2-regularized logistic regression by damped Newton steps. Return the intercept and slopes."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-9
    design_matrix = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    weights = weights / weights.mean()
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(design_matrix @ coefficients / 2)
        gradient = (
            design_matrix.T @ (weights * (probs - labels)) + _L2_PENALTY * coefficients
        )
        hessian = (
            design_matrix.T * weights * probs * (1 - probs)
        ) @ design_matrix + _L2_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.linalg.norm(step))
    slopes = coefficients[1:] / scale
    return [float(coefficients[0] - slopes @ mean), *slopes.tolist()]


@dataclass(frozen=True)
class CompressionClassifier:
    """Low- and high-quality compression dictionaries, plus a logistic model that maps sizes to a probability."""

    dictionaries: list[bytes]
    coefficients: tuple[float, ...] = (0.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_passages: int = 8000,
        max_calibration: int = 20_000,
    ) -> "CompressionClassifier":
        """Train the dictionaries on half of the :func:`sample_examples` output and the logistic model on the rest.

        Each dictionary is trained on up to ``max_passages`` passages of 1 KB, and the logistic model on up to
        ``max_calibration`` examples per label. With no calibration examples, every score is 0.5.
        """
        sample_key = xxhash64(corpus.text()).alias("lot")
        examples = corpus.store(
            examples.select(corpus.text_bytes(), "label", "weight", sample_key)
        )
        classifier = cls(
            _train_label_dictionaries(examples.filter(col("lot") < 0), max_passages)
        )

        features_df = _compute_compression_features(
            examples.filter(col("lot") >= 0), classifier.dictionaries
        )
        calibration_set = (
            _sample_per_label(features_df, col("lot"), max_calibration)
            .toArrow()
            .sort_by("lot")
        )
        release(examples)
        if not calibration_set.num_rows:
            return classifier
        features = np.column_stack(
            [calibration_set["margin"], calibration_set["redundancy"]]
        )
        coefficients = fit_logistic(
            features,
            calibration_set["label"].to_numpy(),
            calibration_set["weight"].to_numpy(),
        )
        return replace(classifier, coefficients=tuple(coefficients))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the classifier to ``model_dir``, which must not already contain one."""
        payload = {
            "dictionaries": [dictionary.hex() for dictionary in self.dictionaries],
            "coefficients": self.coefficients,
        }
        FileSystemClient(spark).write_note(f"{model_dir}/classifier.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "CompressionClassifier":
        """Load a classifier written by :meth:`save` in this or an earlier Spark application."""
        payload = FileSystemClient(spark).read_note(f"{model_dir}/classifier.json")
        if payload is None:
            raise FileNotFoundError(f"{model_dir} holds no quality classifier.")
        return cls(
            [bytes.fromhex(dict_hex) for dict_hex in payload["dictionaries"]],
            tuple(payload["coefficients"]),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return one row per document with its ``doc_id``, ``score`` (the probability of label 1) and features.

        ``margin`` is the difference of the two compressed sizes over their sum. ``redundancy`` is the logarithm of the
        compression ratio; it provides a signal for texts so repetitive that neither dictionary matters.

        The score depends only on the text, which is never truncated. Null text is scored as an empty string. Null ids
        and duplicate rows get no special handling, extra columns are ignored, and empty input returns no rows.
        """
        intercept, margin_slope, redundancy_slope = self.coefficients
        log_odds = (
            intercept
            + margin_slope * col("margin")
            + redundancy_slope * col("redundancy")
        )
        features_df = _compute_compression_features(
            documents.select(corpus.doc_id(), corpus.text_bytes()), self.dictionaries
        )
        return features_df.select(
            "doc_id", (1 / (1 + exp(-log_odds))).alias("score"), "margin", "redundancy"
        )
