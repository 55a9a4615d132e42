"""Parse, normalize and deduplicate the tags in the serialised ``hashtags`` column."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, sort_array, transform, when

from tweetlens.functions.expressions import ColumnFunction, matches
from tweetlens.functions.literals import extract_strings_by_key
from tweetlens.functions.text import transliterate_to_latin

# Fast path for the format the crawler uses for nearly every value. It needs neither the full grammar nor unescaping.
_STANDARD_LIST_PATTERN = (
    r"\A\[(?:\{'text': '[^'\\]*+', 'indices': \[\d++, \d++\]\}(?:, |(?=\])))*+\]\z"
)
_STANDARD_TAG_PATTERN = r"\{'text': '([^']*)"


def parse_hashtags(serialised: Column) -> Column:
    """Extract the raw tags from a value such as ``[{'text': 'Peace', 'indices': [0, 6]}]``; empty if malformed."""
    fast_path = when(
        serialised.rlike(_STANDARD_LIST_PATTERN),
        matches(serialised, _STANDARD_TAG_PATTERN, 1),
    )
    return fast_path.otherwise(extract_strings_by_key(serialised, "text"))


def may_contain_hashtags(serialised: Column) -> Column:
    """Return a cheap prefilter that can be pushed down to the file scan. It has no false negatives."""
    return serialised.contains("text")


def normalize_hashtags(tags: Column, lookup_latin: ColumnFunction) -> Column:
    """Transliterate each tag to lower-case Latin, so that ``Café`` and ``CAFE`` become the same tag."""
    return transform(tags, lambda tag: transliterate_to_latin(tag, lookup_latin))


def dedupe_hashtags(tags: Column) -> Column:
    """Return the distinct tags, sorted by code point."""
    return sort_array(array_distinct(tags))
