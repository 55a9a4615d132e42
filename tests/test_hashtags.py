"""Tests for parsing the serialized hashtags and coordinates columns, and for hashtag normalization."""

import random

import pytest
from pyspark.sql.functions import col

from tests.builders import lake_rows, listed, serialize_hashtags
from tweetlens.functions.hashtags import parse_hashtags
from tweetlens.functions.literals import extract_numbers_by_key
from tweetlens.operators import insights
from tweetlens.operators.tagging import with_tags
from tweetlens.support.session import create_small_df


def parsed(spark, values, parser=parse_hashtags):
    df = create_small_df(spark, [(value,) for value in values], "value string")
    return dict(listed(df.withColumn("parsed", parser(col("value")))))


def test_parses_valid_literals(spark):
    expected = {
        serialize_hashtags("Peace", "peace", "Peace"): ["Peace", "peace", "Peace"],
        """[ {"k" : None, "text" : "it's"} , {'text':'', 'b':True}, ]""": ["it's", ""],
        r"[{'text': 'a\\n\n\t\'\"\xe9м\U0001F600'}]": ["a\\n\n\t'\"éм😀"],
        "[{'indices': [1, 2]}, {'text': 5}, {'text': None}, {}, {'text': 'kept'}]": [
            "kept"
        ],
        """[{'note': "'text': 'decoy'", 'inner': {'text': 'nested'}, 'text': '}, {'}]""": [
            "}, {"
        ],
    }
    assert parsed(spark, expected) == expected


def test_empty_or_malformed_input_returns_no_tags(spark):
    # The malformed values and code snippets are synthetic.
    values = [
        None,
        "",
        "None",
        "[]",
        "plain text",
        "[{'text': 'cut'}, {'te",
        "{'text': 'a'}",
        "['text']",
    ]
    values += [
        "[{'text': 'a'}] + [{'text': 'b'}]",
        "[{'text': str(1)}]",
        "__import__('os').getcwd()",
    ]
    assert parsed(spark, values) == dict.fromkeys(values, [])


@pytest.mark.parametrize("depth", [1, 2, 3, 4, 10, 300])
def test_ignored_keys_support_arbitrary_nesting(spark, depth):
    def nest(inner, opening="[", closing="]"):
        return opening * depth + inner + closing * depth

    valid = [nest("1"), nest("'] [', None"), nest("'no'", "({'text': ", "}, 2)")]
    malformed = [nest("f(1)"), nest("(1]"), nest("1 2"), nest("[1"), nest("'open")]
    values = valid + malformed
    tag_cases = {
        f"[{{'text': 'a', 'x': {value}}}, {{'text': 'b'}}]": ["a", "b"]
        * (value in valid)
        for value in values
    }
    coordinate_cases = {
        f"{{'x': {value}, 'coordinates': [1, 2]}}": [1, 2] * (value in valid)
        for value in values
    }
    assert parsed(spark, tag_cases) == tag_cases
    assert (
        parsed(
            spark,
            coordinate_cases,
            lambda value: extract_numbers_by_key(value, "coordinates"),
        )
        == coordinate_cases
    )


def test_round_trip_through_python_literals(spark):
    rng = random.Random(1)
    alphabet = "ab'\"\\\n\t{}[],: xué\xa0м😀"
    tag_lists = [
        ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(i % 5)]
        for i in range(1000)
    ]
    tag_lists += [[f"é{i}" for i in range(5000)]]
    expected = {
        serialize([{"text": tag} for tag in tags]): tags
        for tags in tag_lists
        for serialize in (repr, ascii)
    }
    expected |= {serialize_hashtags(*tags): tags for tags in tag_lists}
    assert parsed(spark, expected) == expected


def test_tags_are_normalized_before_deduplication(spark, lookups):
    df = lake_rows(
        spark,
        [
            {
                "hashtags": serialize_hashtags(
                    "Café", "CAFE", "Café", "Straße", "Мир", "ь", " Ω東"
                )
            },
            {},
        ],
    )
    assert listed(with_tags(df, lookups), "tags") == [
        (["", " ω東", "cafe", "mir", "strasse"],),
        ([],),
    ]


def test_ranking_counts_english_tweets_and_breaks_ties_by_tag(spark, lookups):
    english_rows = [
        {"hashtags": serialize_hashtags(*tags)} for tags in ("zZ", "z", "cb", "a")
    ]
    excluded_rows = [
        {"hashtags": serialize_hashtags("c"), "language": language}
        for language in ("EN", "en ", None)
    ]
    counts = insights.hashtag_counts(
        lake_rows(spark, english_rows + excluded_rows), lookups
    )
    assert listed(insights.top_hashtags(counts, 3)) == [("z", 2), ("a", 1), ("b", 1)]


def test_coordinates(spark):
    expected = {
        "{'type': 'Point', 'coordinates': [-0.5, 1e1]}": [-0.5, 10.0],
        '{"coordinates": [1, 2, 3]}': [1.0, 2.0, 3.0],
        "{'coordinates': [1, None]}": [],
        "{'coordinates': [1, 2]": [],
    }
    assert (
        parsed(
            spark, expected, lambda value: extract_numbers_by_key(value, "coordinates")
        )
        == expected
    )
