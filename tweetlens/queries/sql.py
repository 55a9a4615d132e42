"""Shared SQL fragments for the queries, in DuckDB's dialect.

Most functions take the SQL for a relation and return the SQL for a derived relation. They implement the rules with
joins, windows and decimals, independently of the array expressions that the library uses.
"""

URL = r"(https?)?://[\p{L}\p{N}_./?=&%]*[\p{L}\p{N}_]"
MARKUP = r"(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>|<[!/]?(?-i:[a-zA-Z])[^>]*>"
EMOJI = r"[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]"
SYMBOLS = r"[^a-zA-Z0-9?!.,]+"

ENGLISH_LAKE = "(FROM tweet_lake WHERE language = 'en')"

POSTING_DAY = "timezone('UTC', tweetcreatedts)::DATE"

SENTIMENT_SIGN = "(sentiment = 'POSITIVE')::INT - (sentiment = 'NEGATIVE')::INT"

LABEL_COUNTS = """
    count(*) FILTER (sentiment = 'NEGATIVE') AS negative,
    count(*) FILTER (sentiment = 'NEUTRAL') AS neutral,
    count(*) FILTER (sentiment = 'POSITIVE') AS positive"""

TOKENS = """list_transform(
    list_filter(string_split(text, ' '), lambda piece: length(piece) > 1),
    lambda piece: if(length(trim(piece, '?!.,')) > 1, trim(piece, '?!.,'), piece))"""

_STRING = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""
_SCALAR = rf"(?:{_STRING}|[-+]?[0-9.]+(?:[eE][-+]?\d+)?|None|True|False)"
_ENTRY = rf"\s*{_STRING}\s*:\s*(?:{_SCALAR}|\[(?:\s*{_SCALAR}\s*,?)*\s*\])\s*"
RECORD = rf"\{{(?:{_ENTRY}(?:,{_ENTRY})*,?)?\s*\}}"

HASHTAG_VARIANTS = rf"""list_transform(
    list_filter(
        list_transform(
            if(regexp_full_match(hashtags, '\s*\[(?:\s*{RECORD}\s*(?:,\s*{RECORD}\s*)*,?)?\s*\]\s*'),
               regexp_extract_all(hashtags, '{RECORD}'), []),
            lambda record: regexp_extract(record, '^\{{(?:{_ENTRY},)*\s*[''"]text[''"]\s*:\s*({_STRING})', 1)),
        lambda quoted: quoted <> ''),
    lambda quoted: coalesce(array_to_string(list_transform(
        regexp_extract_all(quoted[2:-2], '(?s)\\x[[:xdigit:]]{{2}}|\\u[[:xdigit:]]{{4}}|\\U[[:xdigit:]]{{8}}|\\?.'),
        lambda piece: CASE
            WHEN length(piece) > 2 THEN chr(('0x' || piece[3:])::INT)
            WHEN piece = '\n' THEN chr(10)
            WHEN piece = '\t' THEN chr(9)
            WHEN piece IN ('\\', '\''', '\"') THEN piece[2]
            ELSE piece END), ''), ''))"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"

_CODE_POINT = "try_cast(regexp_replace(lower(piece[3:-2]), '^x0*', '0x0') AS BIGINT)"


def replace_in_text(source: str, pattern: str, replacement: str = "") -> str:
    """Build SQL that replaces every match of ``pattern`` in the ``text`` column of ``source``."""
    return f"(SELECT * REPLACE (regexp_replace(text, '{pattern}', '{replacement}', 'g') AS text) FROM {source})"


def decoded(source: str) -> str:
    """Build SQL that decodes one level of HTML entities in the ``text`` column of ``source``."""
    return f"""(
        SELECT * EXCLUDE (glyphs) REPLACE (if(contains(text, '&'), array_to_string(list_transform(
            regexp_extract_all(text, '&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&[A-Za-z0-9]+;|&|[^&]+'),
            lambda piece: CASE
                WHEN NOT starts_with(piece, '&#') THEN coalesce(glyphs[piece], piece)
                WHEN {_CODE_POINT} BETWEEN 1 AND 1114111 AND {_CODE_POINT} NOT BETWEEN 55296 AND 57343
                    THEN chr({_CODE_POINT}::INT)
                ELSE chr(65533) END), ''), text) AS text)
        FROM (SELECT *, (SELECT map(list('&' || entity || ';'), list(glyph)) FROM html_entities) AS glyphs
              FROM {source}))"""


def cleaned(source: str) -> str:
    """Build SQL that applies all cleaning steps to the ``text`` column of ``source``."""
    non_null_sql = f"(SELECT * REPLACE (coalesce(text, 'None') AS text) FROM {source})"
    plain_text_sql = decoded(
        replace_in_text(decoded(replace_in_text(non_null_sql, URL)), MARKUP)
    )
    return replace_in_text(
        replace_in_text(replace_in_text(plain_text_sql, EMOJI), " +", " "), SYMBOLS, " "
    )


def valences(source: str, lexicon: str = "lexicon") -> str:
    """Build SQL for the exact ``valence`` of each token in each distinct ``text``; null if not in the lexicon."""
    return f"""(
        WITH split AS (SELECT text, {TOKENS} AS pieces FROM (SELECT DISTINCT text FROM {source})),
        written AS (SELECT text, generate_subscripts(pieces, 1)::INT AS position, unnest(pieces) AS piece FROM split),
        looked_up AS (
            SELECT text, position, lower(piece) AS token, l.valence::DECIMAL(18, 5) AS base,
                   piece = upper(piece) AND piece <> lower(piece) AS caps,
                   CASE m.kind WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0 END AS degree,
                   if(m.kind = 'negator', -0.74, 1.00) AS flip
            FROM written
            LEFT JOIN {lexicon} l ON l.token = lower(piece)
            LEFT JOIN modifier_words m ON m.token = lower(piece))
        SELECT text, position, token,
               (abs(base) + if(caps AND NOT bool_and(caps) OVER whole, 0.733, 0)
                + lag(degree, 1, 0) OVER running
                + lag(degree, 2, 0) OVER running * 0.95
                + lag(degree, 3, 0) OVER running * 0.9)
               * sign(base)
               * lag(flip, 1, 1) OVER running * lag(flip, 2, 1) OVER running * lag(flip, 3, 1) OVER running
               * CASE sign(position - min(position) FILTER (token = 'but') OVER whole)
                     WHEN -1 THEN 0.5 WHEN 1 THEN 1.5 ELSE 1.0 END AS valence
        FROM looked_up
        WINDOW whole AS (PARTITION BY text), running AS (PARTITION BY text ORDER BY position))"""


def scores(source: str, lexicon: str = "lexicon") -> str:
    """Build SQL for the sentiment scores and exact intermediate sums of each distinct ``text`` that has tokens."""
    return f"""(
        WITH sums AS (
            SELECT text,
                   coalesce(sum(valence + 1) FILTER (valence > 0), 0) AS up,
                   coalesce(sum(1 - valence) FILTER (valence < 0), 0) AS down,
                   count(*) FILTER (coalesce(valence, 0) = 0) AS u,
                   coalesce(sum(valence), 0) AS net,
                   length(text) - length(replace(text, '?', '')) AS questions,
                   0.292 * least(length(text) - length(replace(text, '!', '')), 4)
                   + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END AS emphasis
            FROM {valences(source, lexicon)} GROUP BY text)
        SELECT text, u,
               up + if(up > down, emphasis, 0) AS p, down + if(down > up, emphasis, 0) AS n, p + n + u AS whole,
               n / whole AS neg, u / whole AS neu, p / whole AS pos,
               (net + sign(net) * emphasis)::DOUBLE AS s, s / sqrt(s * s + 15) AS compound
        FROM sums)"""


def _rounded_ratio(numerator: str) -> str:
    scale = "1000000000000"
    return f"((({numerator} * 2000 + whole) * {scale})::HUGEINT // (whole * 2 * {scale})::HUGEINT)::DOUBLE / 1000"


def labelled(source: str, lexicon: str = "lexicon") -> str:
    """Build SQL that adds the ``sentiment`` label and ``compound`` score. ``text`` must already be cleaned."""
    return f"""(
        WITH RECURSIVE clean_rows AS MATERIALIZED (FROM {source}),
        contest(text, compound, neg, neu, pos) AS (
            SELECT text, compound, {_rounded_ratio("n")}, {_rounded_ratio("u")}, {_rounded_ratio("p")}
            FROM {scores("clean_rows", lexicon)}
            UNION ALL
            SELECT text, compound, neg + neu / 2, neu, pos + neu / 2
            FROM contest WHERE neg <= 0.6 AND pos <= 0.6 AND neu > 0 AND neu <= 0.95),
        verdicts AS (
            SELECT text, any_value(compound) AS compound,
                   CASE WHEN max(neg) > 0.6 THEN 'NEGATIVE' WHEN max(pos) > 0.6 THEN 'POSITIVE' END AS verdict
            FROM contest GROUP BY text)
        SELECT clean_rows.*, coalesce(verdict, 'NEUTRAL') AS sentiment, coalesce(compound, 0) AS compound
        FROM clean_rows LEFT JOIN verdicts USING (text))"""


def classified(source: str) -> str:
    """Build SQL that cleans the ``text`` of raw rows and classifies its sentiment."""
    return labelled(cleaned(source))


def with_date(source: str) -> str:
    """Build SQL that adds the UTC posting ``date`` and drops rows with a null ``tweetcreatedts``."""
    return f"(SELECT *, {POSTING_DAY} AS date FROM {source} WHERE tweetcreatedts IS NOT NULL)"


def enrich_tweets(source: str, leading_columns: str = "") -> str:
    """Build SQL that transforms raw rows into lake rows, selecting ``leading_columns`` first."""
    return f"""(
        SELECT {leading_columns} location, following, followers, totaltweets, retweetcount, text, hashtags, language,
               sentiment, date
        FROM {classified(with_date(source))})"""


def with_transliteration_map(source: str) -> str:
    """Build SQL that adds the ``letters`` map column required by :func:`transliterate`."""
    return f"(SELECT *, (SELECT map(list(letter), list(latin)) FROM translit_map) AS letters FROM {source})"


def transliterate(expr: str) -> str:
    """Build a SQL expression that transliterates ``expr`` to lowercase Latin characters."""
    return f"lower(array_to_string(list_transform(string_split({expr}, ''), lambda c: coalesce(letters[c], c)), ''))"


def with_tags(source: str) -> str:
    """Build SQL that adds ``tags``, a sorted list of distinct, transliterated hashtags."""
    return f"""(
        SELECT * EXCLUDE (letters),
               list_sort(list_distinct(list_transform({HASHTAG_VARIANTS}, lambda spelling: {transliterate("spelling")}))) AS tags
        FROM {with_transliteration_map(source)})"""


def explode_tags(source: str) -> str:
    """Build SQL that explodes each row of ``source`` into one row per ``tag``."""
    return f"(SELECT *, unnest(tags) AS tag FROM {with_tags(source)})"


def parse_timestamp(expr: str) -> str:
    """Build a SQL expression that parses ``expr`` as a timestamp in the export format; null if invalid."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}') THEN try_cast({expr} || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}(Z|[-+]\d\d:\d\d)') THEN try_cast({expr} AS TIMESTAMPTZ) END"""


def insights(source: str) -> str:
    """Build a query that unions the four dashboard tables computed from the lake rows in ``source``."""
    return f"""
        WITH lake_rows AS MATERIALIZED (FROM {source})
        SELECT 'overall_sentiment_ratio' AS insight, NULL::DATE AS date, sentiment, NULL::VARCHAR AS hashtags,
               count(*) AS count
        FROM lake_rows GROUP BY sentiment
        UNION ALL
        SELECT 'averall_sentiment_ratio_over_time', date, sentiment, NULL, count(*) FROM lake_rows GROUP BY 2, 3
        UNION ALL
        SELECT 'count_tweets_over_time', date, NULL, NULL, count(*) FROM lake_rows GROUP BY date
        UNION ALL
        (SELECT 'top10Hashtags', NULL, NULL, tag, count(*) FROM {explode_tags("lake_rows")} WHERE language = 'en'
         GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 10)"""
