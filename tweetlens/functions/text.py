"""Cleaning steps for tweet text, and extractors for the content they remove."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    when,
)

from tweetlens.functions.expressions import (
    ColumnFunction,
    code_point_to_char,
    parse_hex,
    let,
    matches,
    rewrite_if_contains,
    substring_from,
)

# Cleaning removes URLs, HTML markup, emoji (flags, pictographs and emoticons, transport symbols) and every
# character outside the allowed set. That set is listed in full because Java's regex engine matches it fastest that way.
URL_PATTERN = r"(?:https?)?://[\p{L}\p{N}_./?=&%]*[\p{L}\p{N}_]"
MARKUP_PATTERN = r"(?is)<(?:!--.*?-->|script(?!\w).*?</script>|style(?!\w).*?</style>|[!/]?[a-z][^>]*+>)"
EMOJI_PATTERN = r"[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]"
SYMBOL_PATTERN = f"[^{ascii_letters}{digits}?!.,]"

# Placeholder stored for a tweet with no text.
MISSING_TEXT = "None"

# In UTF-8, every emoji matched by EMOJI_PATTERN starts with these two bytes.
_EMOJI_UTF8_PREFIX = b"\xf0\x9f"

# Maps the opening pattern of each kind of markup to its terminator.
_MARKUP_TERMINATORS = {
    "<!(?=--)": "-->",
    "<s(?=cript)": "</script>",
    "<s(?=tyle)": "</style>",
    "<": ">",
}

# _MARK is a sentinel that cannot occur in a text once its own escape characters are escaped.
_ESCAPE = "\x1b"
_ESCAPED = "\x1b1"
_MARK = "\x1b0"

_ENTITY_BODY_PATTERN = r"^(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z0-9]+);"
_URL_HOST_PATTERN = r"(?i)https?://([a-z0-9.-]*)"
_HANDLE_PATTERN = r"@(\w{1,15}+)(?!\w)"


def strip_urls(text: Column) -> Column:
    """Remove URLs. A URL ends at the first character that is neither a word character nor one of ``./?=&%``."""
    return rewrite_if_contains(
        text, "://", lambda bound: regexp_replace(bound, URL_PATTERN, "")
    )


def extract_entity_names(text: Column) -> Column:
    """Extract the HTML entity names that :func:`decode_entities` looks up."""
    return matches(text, "&([A-Za-z0-9]+);", 1)


def decode_entities(text: Column, lookup_entity: ColumnFunction) -> Column:
    """Decode named and numeric HTML entities in one pass. ``lookup_entity`` returns null for an unknown name."""

    def decode_entity(body: Column) -> Column:
        code_point = when(
            body.rlike("^#[xX]"), parse_hex(substring_from(body, 3))
        ).otherwise(substring_from(body, 2).try_cast("int"))
        nonzero_code_point = when(body.rlike("[1-9a-fA-F]"), code_point)
        return when(body.startswith("#"), code_point_to_char(nonzero_code_point)).when(
            body != "", lookup_entity(body)
        )

    def decode_segment(segment: Column) -> Column:
        body = regexp_extract(segment, _ENTITY_BODY_PATTERN, 1)
        decoded = let(
            body,
            lambda bound: concat(
                decode_entity(bound), substring_from(segment, length(bound) + 2)
            ),
        )
        return coalesce(decoded, concat(lit("&"), segment))

    def decode(escaped: Column) -> Column:
        segments = split(escaped, "&")
        return array_join(
            transform(
                segments,
                lambda segment, index: when(
                    index > 0, decode_segment(segment)
                ).otherwise(segment),
            ),
            "",
        )

    return rewrite_if_contains(text, "&", decode)


def strip_tags(text: Column) -> Column:
    """Remove HTML comments, scripts, styles and tags without inserting a separator.

    Scanning the rest of the text for the terminator of each unclosed element would take quadratic time. To avoid
    that, opening delimiters after the last terminator are first masked with a sentinel, which is removed afterwards.
    """

    def strip_markup(html: Column) -> Column:
        masked = replace(html, lit(_ESCAPE), lit(_ESCAPED))
        for opening, terminator in _MARKUP_TERMINATORS.items():
            masked = regexp_replace(
                masked, rf"(?is)\A.*{terminator}|{opening}", f"$0{_MARK}"
            )
        stripped = replace(regexp_replace(masked, MARKUP_PATTERN, ""), lit(_MARK))
        return replace(stripped, lit(_ESCAPED), lit(_ESCAPE))

    return rewrite_if_contains(text, "<", strip_markup)


def strip_emoji(text: Column) -> Column:
    """Remove emoji without inserting a separator."""
    return rewrite_if_contains(
        text, _EMOJI_UTF8_PREFIX, lambda bound: regexp_replace(bound, EMOJI_PATTERN, "")
    )


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive spaces into one. Tabs and line breaks are preserved."""
    return regexp_replace(text, "  +", " ")


def strip_symbols(text: Column) -> Column:
    """Replace each run of characters other than ASCII letters, digits and ``?!.,`` with one space."""
    # A single space needs no change, and skipping it saves a replacement per word.
    return regexp_replace(text, f"{SYMBOL_PATTERN}(?:{SYMBOL_PATTERN}+|(?<! ))", " ")


def transliterate_to_latin(text: Column, lookup_latin: ColumnFunction) -> Column:
    """Transliterate the non-ASCII letters that ``lookup_latin`` maps, then lower-case the result."""

    def transliterate(bound: Column) -> Column:
        letters = transform(
            split(bound, ""), lambda letter: coalesce(lookup_latin(letter), letter)
        )
        return when(
            octet_length(bound) > length(bound), array_join(letters, "")
        ).otherwise(bound)

    return lower(let(text, transliterate))


def extract_ascii_words(text: Column) -> Column:
    """Extract runs of at least three ASCII letters, lower-cased."""
    return transform(matches(text, r"\p{Alpha}{3,}"), lambda word: lower(word))


def link_hosts(text: Column) -> Column:
    """Extract the distinct URL hosts from raw text, lower-cased and without ``www.`` or trailing dots."""

    def normalize_host(host: Column) -> Column:
        return regexp_replace(rtrim(lower(host), lit(".")), r"^www\.", "")

    return array_remove(
        array_distinct(transform(matches(text, _URL_HOST_PATTERN, 1), normalize_host)),
        "",
    )


def extract_emoji(text: Column) -> Column:
    """Extract every occurrence of an emoji that :func:`strip_emoji` would remove."""
    return matches(text, EMOJI_PATTERN)


def mentioned_handles(text: Column) -> Column:
    """Extract the handles mentioned in raw text, preserving case. E-mail addresses are ignored."""
    return matches(text, rf"(?<!\w){_HANDLE_PATTERN}", 1)


def retweeted_handle(text: Column) -> Column:
    """Extract the retweeted handle from raw text, preserving case; empty if the text is not a retweet."""
    return regexp_extract(text, f"^RT {_HANDLE_PATTERN}", 1)


def extract_retweeted_text(text: Column) -> Column:
    """Extract the raw text after a leading ``RT @handle: `` prefix; null if there is no such prefix."""
    return get(matches(text, rf"(?s)\ART {_HANDLE_PATTERN}: (.*)", 2), 0)
