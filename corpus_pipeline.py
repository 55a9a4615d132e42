"""Turn raw documents into token ids for training: filter, remove exact and near duplicates, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. All but the last preserve the input
columns, regardless of their names. Empty input produces empty output, and no stage truncates text.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tweetlens.llm import (
    corpus,
    exact_dedup,
    mixing,
    near_dedup,
    quality_rules,
    queries,
)
from tweetlens.support.scratch import release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, come from a blocked source or have null or empty text. Keep duplicates."""
    return quality_rules.drop_rejected(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty; null ids rank last."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words never match."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the source weights, including the null source. Drop texts with no words."""
    return mixing.mix(
        docs, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS), queries.MIX_CONFIG
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and hash the token ids and decoded text. Treat null text as empty."""
    return queries.encode_and_decode(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = corpus.store(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
