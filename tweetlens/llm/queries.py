"""Queries that run each operator on a data directory's full ``documents`` table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tweetlens.llm import (
    exact_dedup,
    line_templates,
    mixing,
    near_dedup,
    personal_data,
    quality_rules,
)
from tweetlens.llm.compression_quality import CompressionClassifier, sample_examples
from tweetlens.llm.language import LanguageIdentifier
from tweetlens.llm.personal_kinds import PII_TYPES
from tweetlens.llm.sentence_pieces import ID_TYPE, SentencePieceModel
from tweetlens.llm.token_store import TokenStore
from tweetlens.sources.tables import table_path
from tweetlens.support.scratch import create_workspace

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
EOS_ID = 2

MIN_QUALITY_SCORE = 0.7

SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(budget_share=1.5, max_epochs=2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_holdout() -> Column:
    """Check whether ``doc_id`` is in the 25% holdout split excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def encode_and_decode(documents: DataFrame) -> DataFrame:
    """Return each document's SentencePiece ``ids``, token count, and digests of the ids and the decoded text."""
    model = SentencePieceModel(
        documents.sparkSession, tokenizer_path(SENTENCEPIECE_MODEL)
    )
    return model.encode(documents, decoded=True).select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with SentencePiece, and return digests of the ids and the decoded text."""
    return encode_and_decode(read_documents(spark, data_dir)).drop("ids")


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on the 75% training split and predict the nearest language for every document."""
    documents = read_documents(spark, data_dir)
    predictions = LanguageIdentifier.fit(documents.filter(~_is_holdout())).identify(
        documents
    )
    predicted_language = col("nearest").alias("lang_pred")
    return predictions.select(
        "doc_id",
        _is_holdout(),
        predicted_language,
        "score",
        "rejected",
        "cross_entropy",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token id shards, then fetch each by key and return its offset and checksum."""
    documents = read_documents(spark, data_dir)
    output_dir = create_workspace(spark, "tokens")
    store = TokenStore.write(
        documents, output_dir, tokenizer_path(BYTE_PAIR_TOKENIZER), EOS_ID
    )
    return store.fetch(store.keys()).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def remove_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in three or more distinct documents."""
    return line_templates.drop_recurring_lines(read_documents(spark, data_dir))


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the size of the corpus, using each document at most twice."""
    documents = read_documents(spark, data_dir)
    return mixing.plan_mix(
        documents, mixing.cyclic_weights(documents, SOURCE_WEIGHTS), MIX_CONFIG
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules, using ``source`` as the host."""
    return quality_rules.evaluate_documents(read_documents(spark, data_dir)).drop("key")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts and a digest of those flagged ``certain``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(name: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == name))
            .cast("long")
            .alias(f"n_{name}")
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    return personal_data.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(pii_type.name) for pii_type in PII_TYPES if pii_type.certain),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the 75% training split of the labels and score every document."""
    documents = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", col("quality").alias("label")
    )
    scores = CompressionClassifier.fit(
        sample_examples(documents, labels.filter(~_is_holdout()))
    ).score(documents)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_holdout(), "score", predicted, "margin", "redundancy"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents connected by a five-word shingle Jaccard similarity of at least 0.75."""
    return near_dedup.find_duplicate_clusters(read_documents(spark, data_dir)).drop(
        "key"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report which row is kept when deduplicating by exact text."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir)).drop(
        "key"
    )


EXACT_COPIES_SQL = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""
