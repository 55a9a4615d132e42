"""Tests that account reports match their reference SQL on synthetic data with many ties and boundary cases."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import at, count_rows, listed, make_raw_tweets
from tests.comparison import assert_matches_sql
from tweetlens.operators import coordination
from tweetlens.operators.coordination import coordinated_pairs
from tweetlens.queries import accounts
from tweetlens.sources.tables import read_table, table_path
from tweetlens.support.session import settings

TEXTS = [
    *(f"a slogan that is long enough, number {i}" for i in range(6)),
    "short",
    "RT @a " * 9,
    None,
]
CREATED_AT_EXPR = "timestamp_seconds(0) AS tweetcreatedts"


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    base_dir = str(tmp_path_factory.mktemp("crowded"))
    rng = random.Random(1)
    records = [
        {
            "userid": rng.choice([20, rng.randrange(40), rng.randrange(40), None]),
            "text": rng.choice([TEXTS[0], rng.choice(TEXTS), rng.choice(TEXTS)]),
            "tweetcreatedts": at(
                seconds=10 * rng.randrange(120), microseconds=rng.randrange(2)
            ),
            "extractedts": at(minutes=10 * rng.randrange(100)),
            "location": rng.choice([None, None, None, "here", "Here"]),
        }
        for _ in range(900)
    ]
    make_raw_tweets(spark, records).write.parquet(table_path(base_dir, "tweets"))
    return base_dir


def test_coordinated_pairs_match_reference_sql(spark, crowded_dir):
    pairs = accounts.coordinated_posting(spark, crowded_dir)
    assert pairs.count() > 50
    assert_matches_sql(pairs, accounts.COORDINATED_POSTING_SQL, crowded_dir)
    small_block_pairs = coordinated_pairs(
        read_table(spark, crowded_dir, "tweets"), block_size=2
    )
    assert_matches_sql(small_block_pairs, accounts.COORDINATED_POSTING_SQL, crowded_dir)


def test_profile_history_handles_accounts_spanning_partitions(spark, crowded_dir):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        history = accounts.author_profile_history(spark, crowded_dir)
    assert_matches_sql(history, accounts.AUTHOR_PROFILE_HISTORY_SQL, crowded_dir)


def test_viral_text_does_not_cause_join_explosion(spark):
    def make_posts(num_accounts, text_expr):
        return spark.range(num_accounts).selectExpr(
            "id AS userid", f"{text_expr} AS text", CREATED_AT_EXPR
        )

    viral_df = make_posts(100_000, f"'{TEXTS[0]}'")
    paired_df = make_posts(100_000, f"'{TEXTS[1]}' || (id DIV 2)")
    pairs = coordinated_pairs(viral_df.union(paired_df))
    assert listed(pairs.groupBy("shared_texts").count()) == [(2, 50_000)]


def make_account_posts(spark, start_id, end_id, text, seconds):
    created_at_expr = f"timestamp_seconds({seconds}) AS tweetcreatedts"
    return spark.range(start_id, end_id).selectExpr(
        "id AS userid", f"'{text}' AS text", created_at_expr
    )


def test_no_join_explosion_when_second_text_is_more_common_among_other_accounts(spark):
    burst_df = make_account_posts(spark, 0, 100_000, TEXTS[0], 0)
    staggered_df = make_account_posts(spark, 0, 100_000, TEXTS[1], "61 * id")
    other_accounts_df = make_account_posts(spark, 100_000, 200_001, TEXTS[1], -1000)
    assert coordinated_pairs(
        burst_df.union(staggered_df).union(other_accounts_df)
    ).isEmpty()


def test_large_coordinated_group_is_paired_across_partitions(spark):
    coordinated_df = make_account_posts(spark, 0, 400, TEXTS[0], 0).union(
        make_account_posts(spark, 0, 400, TEXTS[1], 0)
    )
    with patch.object(coordination, "_meetings", wraps=coordination._meetings) as spy:
        assert (
            coordinated_pairs(coordinated_df, block_size=10).count() == 400 * 399 // 2
        )
    pairs_per_partition = count_rows(
        spy.mock_calls[0].args[0].select(spark_partition_id())
    )
    assert max(pairs_per_partition.values()) < 0.5 * pairs_per_partition.total()
