"""Compare each query that has reference SQL against the result of running that SQL in DuckDB."""

import inspect
import random
import re

import pytest

from tests.builders import VALENCES, get_physical_plan, make_raw_tweets
from tests.comparison import assert_matches_sql
from tweetlens.queries import all_queries
from tweetlens.sources.tables import table_path, write_lookups

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Fuzzing fragments that combine into malformed markup, partial HTML entities, unusual tokens and stacked modifiers.
FRAGMENTS = [
    *VALENCES,
    *"GOOD Bad WAR very NOT never barely but BUT x I 42 u.s. ! ? . , ?! ... ' - _ é İ 😀 🤔 🇺🇦".split(),
    *"& &amp; &lt; &gt; amp; &#65; &#x1F600; &#0; &#xD800; &#99999999999; &nope; &#x; ;".split(),
    *"< > <b> </b> <!-- --> <script> </script> <STYLE> </style> <3 http https:// ://a.b/c".split(),
    *["\n", "\t", "\xa0", "\x1b", "0", "1", *" " * 40],
]


@pytest.fixture(scope="module")
def scrambled_dir(spark, lookups, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("scrambled"))
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)]
    records = [
        {"tweetid": tweet_id, "text": text}
        for tweet_id, text in enumerate([*texts, None, " ".join(texts[:500])])
    ]
    make_raw_tweets(spark, records).write.parquet(table_path(output_dir, "tweets"))
    write_lookups(lookups, output_dir)
    return output_dir


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, SQL_STATEMENTS[name], data_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython",
        get_physical_plan(result_df),
    )


@pytest.mark.parametrize(
    "name",
    [
        "strip_urls",
        "strip_markup",
        "clean_text",
        "token_valences",
        "sentiment_scores",
        "classify_sentiment",
    ],
)
def test_text_query_matches_reference_sql_on_fuzzed_input(spark, scrambled_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, scrambled_dir), SQL_STATEMENTS[name], scrambled_dir
    )
