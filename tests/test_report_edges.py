"""Edge-case tests for the built-in reports on synthetic rows: ties, null groups, thresholds and DST changes."""

import math
from datetime import date

import pytest

from tests.builders import (
    at,
    count_rows,
    day,
    lake_rows,
    listed,
    make_raw_tweets,
    serialize_hashtags,
)
from tweetlens.queries import all_queries
from tweetlens.sources.tables import table_path, write_lookups

NEGATIVE = {"sentiment": "NEGATIVE"}
POSITIVE = {"sentiment": "POSITIVE"}


@pytest.fixture(scope="module")
def report(spark, lookups, tmp_path_factory):
    """Return a function that runs a query by name on the given ``lake`` or ``raw`` records."""
    tables_dir = str(tmp_path_factory.mktemp("edges"))
    write_lookups(lookups, tables_dir)

    def run_query(name, lake=None, raw=None, **options):
        table, df = (
            ("tweets", make_raw_tweets(spark, raw))
            if lake is None
            else ("tweet_lake", lake_rows(spark, lake))
        )
        df.write.mode("overwrite").parquet(table_path(tables_dir, table))
        return all_queries()[name](spark, tables_dir, **options)

    return run_query


def make_hashtag_row(day_offset, *tags):
    return {"date": day(day_offset), "hashtags": serialize_hashtags(*tags)}


def collect_row_set(df, *columns):
    row_counts = count_rows(df, *columns)
    assert set(row_counts.values()) <= {1}
    return set(row_counts)


def test_trending_includes_growth_of_exactly_three_and_requires_a_week_of_history(
    report,
):
    lake = (
        [make_hashtag_row(0, "level", "under")] * 7
        + [make_hashtag_row(7, "level")] * 6
        + [make_hashtag_row(7, "under")] * 5
    )
    lake += [make_hashtag_row(6, "early")] * 9 + [make_hashtag_row(8, "new")] * 3
    assert collect_row_set(report("trending_hashtags", lake)) == {
        (day(7), "level", 6, 7, 3.0),
        (day(8), "new", 3, 0, 3.0),
    }


def test_rolling_window_counts_empty_days_and_keeps_null_language_group(report):
    labels = {0: POSITIVE, 6: {}, 7: NEGATIVE, 14: {}}
    lake = [
        {"language": None, "date": day(offset)} | label
        for offset, label in labels.items()
    ] + [POSITIVE]
    assert collect_row_set(report("rolling_net_sentiment", lake)) == {
        ("en", day(0), 1, 1.0, None),
        (None, day(0), 1, 1.0, None),
        (None, day(6), 2, 0.5, None),
        (None, day(7), 2, -0.5, 1.0),
        (None, day(14), 1, 0.0, -0.5),
    }


def test_hashtag_on_every_english_tweet_has_null_baseline(report):
    lake = [
        make_hashtag_row(0, "all", "one", "ONE") | POSITIVE,
        make_hashtag_row(0, "all") | NEGATIVE,
    ]
    lake += [make_hashtag_row(0, "one") | {"language": "EN"}]
    expected = {("all", 2, 1, 0, 1, 0.0, None), ("one", 1, 0, 0, 1, 1.0, -1.0)}
    assert collect_row_set(report("hashtag_sentiment", lake)) == expected


def test_hashtag_spelling_ties_break_lexicographically(report):
    lake = [
        make_hashtag_row(0, "café", "CAFE", "café"),
        make_hashtag_row(0, "café"),
        make_hashtag_row(0, "CAFE"),
        make_hashtag_row(0, "Cafe"),
    ]
    assert listed(report("hashtag_spellings", lake)) == [("cafe", 3, 4, "CAFE", 2)]


def test_distinctive_words_require_five_tweets_and_three_letters(report):
    lake = (
        [{"text": "Sun sun ok joy4"} | POSITIVE] * 5
        + [{"text": "sun rain"} | NEGATIVE] * 4
        + [{}]
    )
    assert sorted(listed(report("distinctive_words", lake))) == [
        ("POSITIVE", 1, "joy", 5, 0, pytest.approx(math.log(36))),
        ("POSITIVE", 2, "sun", 5, 4, pytest.approx(math.log(12 / 5))),
    ]


def test_sentiment_driver_ties_break_lexicographically(report):
    lake = [{"text": text} for text in ("love", "great", "good", "good", "meh", "bad")]
    assert collect_row_set(report("daily_sentiment_drivers", lake).drop("date")) == {
        ("up", 1, "good", 2, 4.0),
        ("up", 2, "great", 1, 3.0),
        ("up", 3, "love", 1, 3.0),
        ("down", 1, "bad", 1, -2.5),
    }


def test_viral_texts_count_missing_and_wordless_texts_only_in_denominator(report):
    lake = [{"text": text} for text in ("None", "?!", "b", "B") * 2]
    lake[2] |= {"date": day(3), "retweetcount": -1}
    assert collect_row_set(report("viral_texts", [*lake, {"text": "b "}, {}])) == {
        (1, "B", 2, day(0), day(0), None, 0.2),
        (2, "b", 2, day(0), day(3), -1, 0.2),
    }


def test_rows_with_null_id_are_duplicates_only_if_identical(report):
    fetches = [
        {"tweetid": 1},
        {"tweetid": 1},
        {"tweetid": 1, "retweetcount": 1},
        {},
        {},
        {"text": "other"},
    ]
    raw = [fetch | {"tweetcreatedts": at()} for fetch in fetches] + [
        {"tweetid": 1, "tweetcreatedts": at(days=1)},
        {},
    ]
    assert collect_row_set(report("duplicate_impact", raw=raw)) == {
        (day(0), 6, 2, 3, 2.0),
        (day(1), 1, 0, 1, 1.0),
    }


def test_column_profile_distinguishes_nulls_blanks_and_unicode_forms(report):
    raw = [
        {"text": text, "followers": 0}
        for text in (None, "", " \t\r\n", "\xa0", "\xe9", "é", "\xe9")
    ]
    profile = {
        name: stats for name, *stats in listed(report("raw_column_profile", raw=raw))
    }
    assert len(profile) == 18
    assert (profile["text"], profile["followers"], profile["userid"]) == (
        [7, 1, 2, 5],
        [7, 0, 0, 1],
        [7, 7, 0, 0],
    )


def test_local_days_follow_daylight_saving(report):
    # Berlin's clocks go forward on day 30, so the same UTC time falls before midnight and then after it.
    raw = [{"tweetcreatedts": at(days=days, hours=22.5)} for days in (29, 30)] + [{}]
    days_by_zone = {
        "UTC": (29, 30),
        "Europe/Berlin": (29, 31),
        "America/New_York": (29, 30),
        "Asia/Kolkata": (30, 31),
    }
    assert collect_row_set(report("local_day_counts", raw=raw)) == {
        (zone, day(n), 1) for zone in days_by_zone for n in days_by_zone[zone]
    }


def test_cube_level_distinguishes_null_language_from_subtotal(report):
    cube_df = report("sentiment_cube", [{"language": None}, {"date": day(30)}]).filter(
        "level IN (1, 3, 7)"
    )
    march = date(2024, 3, 1)
    expected = {
        (1, march, None, 1),
        (1, march, "en", 1),
        (3, march, None, 2),
        (7, None, None, 2),
    }
    assert collect_row_set(cube_df.drop("sentiment")) == expected


def test_locations_that_normalize_to_empty_are_grouped_as_null(report):
    lake = [{"location": location} for location in (None, "", " \n", "ь")]
    lake += [{"location": " CAFÉ\t town"} | POSITIVE, {"location": "cafe town"}]
    assert collect_row_set(report("sentiment_by_location", lake)) == {
        (None, 4, 0, 4, 0, 0.0),
        ("cafe town", 2, 0, 1, 1, 0.5),
    }


def test_reach_does_not_overflow_int32_and_share_of_zero_total_is_null(report):
    lake = [{"followers": 2**31 - 1} | POSITIVE] * 3 + [
        {"followers": -1, "retweetcount": -1}
    ]
    assert collect_row_set(report("reach_weighted_sentiment", lake).drop("date")) == {
        ("POSITIVE", 3, 3 * (2**31 - 1), 0, 0.75, 1.0, None),
        ("NEUTRAL", 1, 0, 0, 0.25, 0.0, None),
    }


def test_grid_cells_round_down_and_include_the_poles(report):
    points = [
        "[-0.5, 0.5]",
        "[180, -90]",
        "[0, 0]",
        "[180.1, 0]",
        "[0, 91]",
        "[1, 2, 3]",
    ]
    raw = [
        {"coordinates": f"{{'coordinates': {point}}}", "text": "good"}
        for point in points
    ]
    cells = collect_row_set(
        report("geo_grid_sentiment", raw=raw), "lon_cell", "lat_cell", "positive"
    )
    assert cells == {(-1, 0, 1), (180, -90, 1), (0, 0, 1)}


def test_emoji_count_once_per_tweet_and_flags_split_into_regional_indicators(report):
    raw = [{"text": text} for text in ("good 😀😀", "bad 😀", "&#x1F600;", "🇩🇪", None)]
    expected = {("😀", 2, 3, 1, 0, 1), ("🇩", 1, 1, 0, 1, 0), ("🇪", 1, 1, 0, 1, 0)}
    assert collect_row_set(report("emoji_sentiment", raw=raw)) == expected


def test_lexicon_coverage_counts_zero_valence_words_and_ignores_single_letters(report):
    lake = [
        {"text": "Meh! what"},
        {"text": "so what"},
        {"text": "a ", "language": None},
    ]
    assert collect_row_set(report("lexicon_coverage", lake)) == {
        ("en", 2, 0, 1, 4, 1, 0.25),
        (None, 1, 1, 0, 0, 0, None),
    }


def test_label_rules_disagree_on_mildly_positive_text(report):
    raw = [{"text": text} for text in ("good", "good" + " word" * 17, None, "")]
    assert collect_row_set(report("label_rule_comparison", raw=raw)) == {
        ("POSITIVE", "POSITIVE", 1, 0.25),
        ("NEGATIVE", "POSITIVE", 1, 0.25),
        ("NEUTRAL", "NEUTRAL", 2, 0.5),
    }


def test_author_summary_uses_utc_days_and_excludes_null_ids_from_tweet_count(report):
    before, after = at(days=1, seconds=-1), at(days=1)
    posts = [
        (1, 5, before),
        (1, 5, before),
        (1, None, after),
        (2, None, after),
        (2, 6, None),
        (None, 7, after),
    ]
    raw = [
        {"userid": user_id, "tweetid": tweet_id, "tweetcreatedts": created_at}
        for user_id, tweet_id, created_at in posts
    ]
    assert collect_row_set(report("author_summary", raw=raw)) == {
        (1, 3, 1, before, after, 2, 0, 3, 0, 0.75),
        (2, 1, 0, after, after, 1, 0, 1, 0, 0.25),
    }


def test_retention_cohorts_start_on_monday_and_include_returning_authors(report):
    posts = [
        (1, at(days=3, seconds=-1)),
        (2, at()),
        (2, at(days=10)),
        (2, at(days=16)),
        (3, at(days=3)),
    ]
    raw = [
        {"userid": user_id, "tweetcreatedts": created_at}
        for user_id, created_at in posts
    ]
    expected = {(day(-4), 0, 2, 1.0), (day(-4), 2, 1, 0.5), (day(3), 0, 1, 1.0)}
    assert collect_row_set(report("author_retention", raw=raw)) == expected


def test_hashtag_diffusion_follows_long_chains_and_links_only_to_earlier_adopters(
    report,
):
    def make_post(username, minute, text, *tags):
        fields = {
            "username": username,
            "tweetcreatedts": at(minutes=minute),
            "text": text,
            "hashtags": serialize_hashtags(*tags),
        }
        return fields | {"tweetid": 1}

    chain = [make_post(f"U{i}", i, f"RT @u{i - 1}: hi", "t") for i in range(40)]
    others = [make_post("twin", 0, "@u0", "T"), make_post("fan", 1, "@u0 @TWIN @u9")]
    others += [make_post("fan", 5, "", "t"), make_post("fan", 6, "@u3")]
    result_df = report("hashtag_diffusion", raw=chain + others)
    by_account = {
        account: values
        for account, *values in listed(
            result_df, "account", "contacts", "parent", "seed", "depth"
        )
    }
    assert by_account["u39"] == [1, "u38", "u0", 39]
    assert by_account["twin"] == [0, None, "twin", 0]
    assert by_account["fan"] == [2, "twin", "twin", 1]


def test_decomposed_effects_sum_to_weekly_sentiment_change(report):
    posts = [
        (1, 0, "good"),
        (2, 0, "good"),
        *[(1, 3, "bad")] * 3,
        (3, 3, "good"),
        (1, 17, "good"),
    ]
    raw = [
        {"userid": user_id, "tweetcreatedts": at(days=days), "text": text}
        for user_id, days, text in posts
    ]
    expected = [(day(3), -0.5, 1.0, 1, 1, 1, -1.25, -0.0625, 0.1875, -0.375)]
    assert listed(report("sentiment_change_sources", raw=raw)) == expected


def test_searches_match_whole_words_phrases_and_exclusions(report):
    texts = (
        "River, flood! river flood",
        "flood river",
        "floods",
        "no no no",
        "no 2 no",
        "?!",
    )
    lake = [{"text": text} for text in texts]
    expected = {
        "FLOOD": 2,
        '"river flood"': 1,
        'river -"river flood"': 1,
        '"no no"': 1,
        "-river": 3,
    }
    assert (
        dict(
            listed(
                report("keyword_search", lake, searches=[*expected, "absent"]),
                "search",
                "tweets",
            )
        )
        == expected
    )
    with pytest.raises(ValueError, match="needs a word"):
        report("keyword_search", lake, searches=["?"])
