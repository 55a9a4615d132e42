"""Tests for the lookup table size limit, the standard lookups and lexicon files."""

import pytest

from tests.builders import (
    at,
    count_rows,
    listed,
    make_raw_tweets,
    make_lookups,
    serialize_hashtags,
)
from tweetlens.operators.prepare import enrich
from tweetlens.operators.scoring import classify
from tweetlens.operators.tagging import with_tags
from tweetlens.plans.lexicon import revise_lexicon
from tweetlens.schema import RAW_SCHEMA
from tweetlens.sources.lexicon_files import read_lexicon_lines, write_lexicon_file
from tweetlens.sources.standard_lookups import build_standard_lookups
from tweetlens.sources.tables import SCHEMAS, read_lookups, stream_table, table_path
from tweetlens.support.session import create_small_df


def test_join_fallback_for_oversized_lookups_matches_inline_result(spark, lookups):
    texts = [
        "not GOOD &amp;lt; very bad",
        "&lt;b&gt;love&lt;/b&gt;",
        "unknown",
        "",
        None,
    ] * 2
    tags = [
        serialize_hashtags("Café", "CAFE"),
        serialize_hashtags("Мир"),
        None,
        "[]",
        serialize_hashtags("plain"),
    ] * 2
    raw_df = make_raw_tweets(
        spark,
        [
            {"text": t, "hashtags": h, "tweetcreatedts": at()}
            for t, h in zip(texts, tags)
        ],
    )
    join_lookups = make_lookups(spark, max_inline_rows=1)
    assert count_rows(enrich(raw_df, join_lookups)) == count_rows(
        enrich(raw_df, lookups)
    )
    assert sorted(listed(with_tags(raw_df, join_lookups), "tags")) == sorted(
        listed(with_tags(raw_df, lookups), "tags")
    )


def test_streaming_rejects_oversized_lookup(spark, tmp_path):
    with pytest.raises(ValueError, match="too large"):
        classify(
            stream_table(spark, str(tmp_path), RAW_SCHEMA),
            make_lookups(spark, max_inline_rows=1),
        )


def test_unused_lookup_tables_are_not_required(spark, lookups, tmp_path):
    lookups.letters.table.write.parquet(table_path(str(tmp_path), "translit_map"))
    raw_df = make_raw_tweets(spark, [{"hashtags": serialize_hashtags("Café")}])
    assert listed(with_tags(raw_df, read_lookups(spark, str(tmp_path))), "tags") == [
        (["cafe"],)
    ]


def test_standard_lookups_need_only_a_lexicon(spark, lookups):
    standard_lookups = build_standard_lookups(lookups.lexicon.table)
    hashtags = serialize_hashtags(
        "CAFÉ", "Café", "Łódź", "Мир", "Straße", "Ελλάδα", "𝐁𝐨𝐥𝐝", "東京"
    )
    raw_df = make_raw_tweets(
        spark, [{"text": "isnt&nbsp;good&excl;", "hashtags": hashtags}]
    )
    assert listed(
        with_tags(classify(raw_df, standard_lookups), standard_lookups),
        "text",
        "sentiment",
        "tags",
    ) == [
        (
            "isnt good!",
            "NEGATIVE",
            ["bold", "cafe", "ellada", "lodz", "mir", "strasse", "東京"],
        )
    ]


def test_revision_merges_valid_lines_and_quarantines_invalid_lines(
    spark, dataset, tmp_path
):
    lines = [
        "token\tvalence",
        " GOOD \t 1.5 \textra",
        "",
        "new\t-4",
        "new\t+0.5",
        "new\t4.01",
        "\t1",
        "odd\t1e0",
        "x",
    ]
    (tmp_path / "revision.txt").write_text("\r\n".join(lines) + "\r\n")
    base_df = create_small_df(spark, [("good", 2.0), ("bad", -2.5)], SCHEMAS["lexicon"])
    revision_df = read_lexicon_lines(spark, str(tmp_path / "revision.txt"))
    quarantine_dir = str(tmp_path / "rejected")
    merged_df = revise_lexicon(base_df, revision_df, dataset, quarantine_dir)
    assert sorted(listed(merged_df)) == [
        ("bad", -2.5, "base"),
        ("good", 1.5, "updated"),
        ("new", 0.5, "added"),
    ]
    assert sorted(
        dict(listed(spark.read.parquet(quarantine_dir), "line_no", "reason"))
    ) == [1, 3, 6, 7, 8, 9]


def test_lexicon_file_round_trip(spark, lookups, dataset, tmp_path):
    lexicon_df = lookups.lexicon.table
    output_dir = str(tmp_path / "lexicon")
    write_lexicon_file(lexicon_df, output_dir)
    loaded_df = revise_lexicon(
        lexicon_df.limit(0),
        read_lexicon_lines(spark, output_dir),
        dataset,
        str(tmp_path / "rejected"),
    )
    assert count_rows(loaded_df, "token", "valence") == count_rows(lexicon_df)
