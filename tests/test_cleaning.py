"""Tests for text cleaning, using synthetic inputs with hand-computed expected results."""

import time

import pytest
from pyspark.sql.functions import col

from tests.builders import listed
from tweetlens.functions import text as T
from tweetlens.operators import cleaning
from tweetlens.support.session import create_small_df

COLUMN_CASES = {
    T.strip_urls: {
        "see https://t.example/Ab1 now": "see  now",
        "ftp://a.example/c": "ftp",
        "HTTP://a.example": "HTTP",
        "http://a-b.example/x": "-b.example/x",
        "http://a.example/c/.": "/.",
        "http://a.example/?x=1&amp;y=2": ";y=2",
        "http://сайт.example/x y": " y",
        "www.a.example and http://": "www.a.example and http://",
        None: None,
    },
    T.strip_emoji: {
        "good😀bad": "goodbad",
        "a🇩🇪🚀b": "ab",
        "🤔❤‍": "🤔❤‍",
        "": "",
        None: None,
    },
    T.collapse_spaces: {
        "  a   b ": " a b ",
        "a \t \n\n\xa0\xa0b": "a \t \n\n\xa0\xa0b",
        None: None,
    },
    T.strip_symbols: {
        "don't_stop": "don t stop",
        "café": "caf ",
        "Привіт світ": " ",
        "a - b?!": "a b?!",
        "": "",
    },
    T.link_hosts: {
        "HTTPS://WWW.A.example./x http://a.example": ["a.example"],
        "http://www.www.b.example:80 http:// ftp://c.example": ["www.b.example"],
    },
    T.mentioned_handles: {
        "@Ann,@bo_b me@mail.example": ["Ann", "bo_b"],
        f"@{'x' * 16} é@cy": ["cy"],
    },
    T.retweeted_handle: {"RT @ann: hi": "ann", " RT @ann": "", "rt @ann": ""},
}

TABLE_CASES = {
    cleaning.decode_entities: {
        "&amp;amp;": "&amp;",
        "&#65;&#x42;&#X1f600;&#0000000000067;": "AB😀C",
        "&#0;&#xD800;&#1114112;&#99999999999999999999;": "�" * 4,
        "&AMP; &amp & &#; &#x;": "&AMP; &amp & &#; &#x;",
        None: None,
    },
    cleaning.strip_markup: {
        "one<br>two": "onetwo",
        "a<!-- <b>\n -->b<SCRIPT x>1 < 2</script>c": "abc",
        "a < b <3 <open": "a < b <3 <open",
        "&lt;b&gt;kept": "<b>kept",
    },
    cleaning.clean_text: {
        None: "None",
        "https://t.example/Ab1": "",
        "tea &amp;amp; cake": "tea cake",
        "a &lt;b&gt;bold&lt;/b&gt; move": "a bold move",
        "good😀bad good🤔bad good&#x1F600;bad": "goodbad good bad goodbad",
        "@ann #Peace :)": " ann Peace ",
        "a  b\n\tc": "a b c",
        "Really?! Yes, 100%.": "Really?! Yes, 100 .",
        "<i>x</i> &amp; " * 20_000 + "end": "x " * 20_000 + "end",
    },
}


def texts(spark, cases):
    return create_small_df(
        spark, [(text, text) for text in cases], "original string, text string"
    )


@pytest.mark.parametrize("step", COLUMN_CASES)
def test_column_transform(spark, step):
    cases = COLUMN_CASES[step]
    assert (
        dict(listed(texts(spark, cases).withColumn("text", step(col("text"))))) == cases
    )


@pytest.mark.parametrize("step", TABLE_CASES)
def test_dataframe_transform_with_entity_lookup(spark, lookups, step):
    cases = TABLE_CASES[step]
    assert dict(listed(step(texts(spark, cases), lookups))) == cases


def test_unclosed_markup_takes_linear_time(spark, lookups):
    repeats = 100_000
    cases = {
        "<a " * repeats: "<a " * repeats,
        "<!-- >" * repeats: "<!-- >" * repeats,
        "<script><style>" * repeats: "",
    }
    start = time.monotonic()
    assert dict(listed(cleaning.strip_markup(texts(spark, cases), lookups))) == cases
    # A quadratic search would take minutes on this input.
    assert time.monotonic() - start < 30
