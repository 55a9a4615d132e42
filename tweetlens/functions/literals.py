r"""Extract fields from the Python-style literals that exports use for hashtags and coordinates.

These values are not JSON: they use single or double quotes, ``None`` and ``\xNN`` escapes. They are also untrusted
input, so they are parsed with regular expressions and never evaluated.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    create_map,
    decode,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tweetlens.functions.expressions import (
    code_point_to_char,
    parse_hex,
    let,
    matches,
    rewrite_if_contains,
    substring_from,
)

# Maximum nesting depth the patterns match in a record's values. Exports use one level, for index pairs and points.
# Anything deeper is validated and replaced by ``None`` beforehand.
_MAX_PATTERN_DEPTH = 2

_STRING = r"""(?:'(?:[^'\\]++|\\[\s\S])*+'|"(?:[^"\\]++|\\[\s\S])*+")"""
_NUMBER = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+"
_SCALAR = rf"(?:{_STRING}|{_NUMBER}|None|True|False)"

_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_STRING_SEGMENT = (
    rf"[^\\]++|{_SURROGATE_PAIR}|"
    + r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U\p{XDigit}{8}|[\s\S])"
)
_SHORT_ESCAPES = {r"\\": "\\", r"\'": "'", r"\"": '"', r"\n": "\n", r"\t": "\t"}


def _collection_pattern(brackets: str, item_pattern: str) -> str:
    """Build a regex for comma-separated items between two brackets. Possessive quantifiers keep matching linear."""
    opening, closing = brackets
    return rf"\{opening}\s*+(?:{item_pattern}\s*+(?:,\s*+|(?=\{closing})))*+\{closing}"


def _entry_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"{key_pattern}\s*+:\s*+{value_pattern}"


def _value(max_depth: int) -> str:
    if max_depth == 0:
        return _SCALAR
    inner = _value(max_depth - 1)
    return f"(?:{_SCALAR}|{_collection_pattern('[]', inner)}|{_collection_pattern('()', inner)}|{_collection_pattern('{}', _entry_pattern(_SCALAR, inner))})"


def _record_pattern(key: str, value_pattern: str) -> str:
    """Build a regex for any record. Group 1 captures the value under ``key`` if it matches ``value_pattern``."""
    capture_pattern = _entry_pattern(f"""(?:'{key}'|"{key}")""", f"({value_pattern})")
    return _collection_pattern(
        "{}",
        f"(?:{capture_pattern}|{_entry_pattern(_SCALAR, _value(_MAX_PATTERN_DEPTH))})",
    )


def _truncate_nesting(literal: Column, outer_levels: int) -> Column:
    """Replace each well-formed value in ``literal`` that exceeds the patterns' nesting depth with ``None``."""
    depth_limit = outer_levels + _MAX_PATTERN_DEPTH

    def get_next_depth(state: Column, token: Column) -> Column:
        return state["depth"] + when(token.isin(*"[({"), 1).when(
            token.isin(*"])}"), -1
        ).otherwise(0)

    def track_max_depth(state: Column, token: Column) -> Column:
        max_depth = greatest(state["most"], state["depth"])
        return state.withField("depth", get_next_depth(state, token)).withField(
            "most", max_depth
        )

    def append_and_truncate(state: Column, token: Column) -> Column:
        # Replace deep strings first, so a bracket inside one is not mistaken for the start of the value just closed.
        appended = concat(state["text"], regexp_replace(token, _STRING, "None"))
        truncated = when(
            token.isin(*"])}"),
            regexp_replace(appended, rf"(?=[\[({{]){_value(1)}\z", "None"),
        )
        text = when(
            state["depth"] > depth_limit, coalesce(truncated, appended)
        ).otherwise(concat(state["text"], token))
        return state.withField("depth", get_next_depth(state, token)).withField(
            "text", text
        )

    def truncate_if_too_deep(tokens: Column) -> Column:
        initial_state = struct(
            lit(0).alias("depth"), lit(0).alias("most"), lit("").alias("text")
        )
        is_too_deep = (
            aggregate(tokens, initial_state, track_max_depth)["most"] > depth_limit
        )
        return when(
            is_too_deep, aggregate(tokens, initial_state, append_and_truncate)["text"]
        ).otherwise(literal)

    return let(
        matches(literal, rf"""{_STRING}|[^\[\](){{}}'"]++|."""), truncate_if_too_deep
    )


def _unescape(piece: Column) -> Column:
    escape_map = create_map(
        *(lit(part) for pair in _SHORT_ESCAPES.items() for part in pair)
    )
    return (
        when(~piece.startswith("\\"), piece)
        .when(length(piece) == 2, coalesce(escape_map[piece], piece))
        .when(
            piece.rlike(_SURROGATE_PAIR),
            decode(unhex(replace(piece, lit(r"\u"))), "UTF-16BE"),
        )
        .otherwise(code_point_to_char(parse_hex(substring_from(piece, 3))))
    )


def _unquote(quoted: Column) -> Column:
    content = substring(quoted, 2, length(quoted) - 2)
    return rewrite_if_contains(
        content,
        "\\",
        lambda escaped: array_join(
            transform(matches(escaped, _STRING_SEGMENT), _unescape), ""
        ),
    )


def extract_strings_by_key(literal: Column, key: str) -> Column:
    """Extract the strings under ``key`` from a list of records, in order; empty unless the list is well-formed."""
    record_pattern = _record_pattern(key, _STRING)

    def extract(truncated: Column) -> Column:
        is_well_formed = truncated.rlike(
            rf"\A\s*+{_collection_pattern('[]', record_pattern)}\s*+\z"
        )
        quoted_values = array_remove(matches(truncated, record_pattern, 1), "")
        return when(is_well_formed, transform(quoted_values, _unquote)).otherwise(
            array()
        )

    return let(_truncate_nesting(literal, outer_levels=2), extract)


def extract_numbers_by_key(literal: Column, key: str) -> Column:
    """Extract the list of numbers under ``key`` from one record; empty if it is missing or the record is malformed."""
    truncated = _truncate_nesting(literal, outer_levels=1)
    list_literal = regexp_extract(
        truncated,
        rf"\A\s*+{_record_pattern(key, _collection_pattern('[]', _NUMBER))}\s*+\z",
        1,
    )
    return matches(list_literal, _NUMBER).cast("array<double>")
