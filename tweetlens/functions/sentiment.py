"""Rule-based sentiment scoring for cleaned text.

The rules follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis of Social
Media Text" (ICWSM 2014): a word's lexicon valence is adjusted for capitals, degree words, negation and
contrast, and the adjusted valences are turned into negative, neutral and positive shares.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    exists,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    replace,
    rint,
    signum,
    size,
    split,
    sqrt,
    transform,
    upper,
    when,
)

from tweetlens.functions.expressions import ColumnFunction, let, matches, record
from tweetlens.schema import NEGATIVE, NEUTRAL, POSITIVE

# Weights of the scoring rules.
CAPITALS_BOOST = 0.733
DEGREE_STEP = 0.293
DEGREE_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
CONTRAST_WORD = "but"
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAMATION_STEP, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_STEP = 0.18
MAX_QUESTIONS = 3
QUESTION_FLOOD = 0.96
COMPOUND_ALPHA = 15

# Thresholds for the two labelling rules.
POLAR_SHARE_THRESHOLD = 0.6
NEUTRAL_SHARE_THRESHOLD = 0.95
COMPOUND_THRESHOLD = 0.05

# Valences are fixed-point integers in units of 1e-12. That precision covers every decimal the weights can produce,
# so sums are exact and ties between positive and negative do not depend on summation order.
VALENCE_SCALE = 10**12

# Offset for rounding half up, with an epsilon for halves that floating point represents slightly too low.
# ``F.round`` handles those too, but converts every value to a decimal string.
_HALF = 0.5 + 1e-12

# Tokens are space-delimited, with leading and trailing punctuation stripped. If fewer than two characters would
# remain, the unstripped token is used, provided it has at least two.
_TOKEN_PATTERN = (
    r"[^ ?!.,][^ ]*[^ ?!.,]|(?<![^ ])(?=[^ ]{2})[?!.,]*+[^ ?!.,]?+[?!.,]*+(?![^ ])"
)

# Number of credit iterations to unroll for Spark codegen. This is enough to resolve nearly every label.
_FAST_PATH_CREDITS = 2


def words(text: Column) -> Column:
    """Tokenize cleaned text, lower-casing it to match the lexicon."""
    return matches(lower(text), _TOKEN_PATTERN)


def _raw_tokens(text: Column) -> Column:
    """Return the same tokens as :func:`words`, with their original case and punctuation."""
    return F.filter(split(text, " "), lambda token: length(token) > 1)


def _to_fixed_point(value: Column) -> Column:
    return rint(value * VALENCE_SCALE).cast("long")


def _is_all_caps(token: Column) -> Column:
    return (token != lower(token)) & (token == upper(token))


def _apply_modifiers(magnitude: Column, modifiers: Column) -> Column:
    """Apply preceding degree words and negators. ``modifiers`` holds each preceding token's type, nearest first."""
    for distance, decay in enumerate(DEGREE_DECAY):
        modifier = modifiers[distance]
        step = DEGREE_STEP * decay
        magnitude += (
            when(modifier == "booster", step)
            .when(modifier == "dampener", -step)
            .otherwise(0.0)
        )
    for distance in range(len(DEGREE_DECAY)):
        magnitude *= when(modifiers[distance] == "negator", NEGATION_FACTOR).otherwise(
            1.0
        )
    return magnitude


def _text_context(text: Column, tokens: Column) -> Column:
    """Build the text-level scoring context: raw tokens, a mixed-case flag and the index of the contrast word."""

    def build_context(raw_tokens: Column) -> Column:
        is_mixed_case = exists(raw_tokens, lambda token: ~_is_all_caps(token))
        return record(
            written=raw_tokens,
            mixed_case=is_mixed_case,
            contrast_at=array_position(tokens, CONTRAST_WORD) - 1,
        )

    return let(_raw_tokens(text), build_context)


def _score_token(
    index: Column,
    base_valence: Column,
    tokens: Column,
    context: Column,
    lookup_modifier: ColumnFunction,
) -> Column:
    """Score ``tokens[index]`` by adjusting its ``base_valence`` for capitals, modifiers and contrast."""
    has_caps_emphasis = context["mixed_case"] & _is_all_caps(
        get(context["written"], index)
    )
    magnitude = F.abs(base_valence) + when(has_caps_emphasis, CAPITALS_BOOST).otherwise(
        0.0
    )
    modifiers = array(
        *(
            lookup_modifier(get(tokens, index - 1 - distance))
            for distance in range(len(DEGREE_DECAY))
        )
    )
    contrast_index = context["contrast_at"]
    weight = (
        when((contrast_index < 0) | (index == contrast_index), 1.0)
        .when(index < contrast_index, BEFORE_CONTRAST)
        .otherwise(AFTER_CONTRAST)
    )
    valence = (
        let(modifiers, lambda bound: _apply_modifiers(magnitude, bound))
        * signum(base_valence)
        * weight
    )
    return record(
        position=index + 1, token=tokens[index], units=_to_fixed_point(valence)
    )


def match_lexicon(
    text: Column, lookup_valence: ColumnFunction, lookup_modifier: ColumnFunction
) -> Column:
    """Return a struct with the token count (``tokens``) and lexicon matches (``hits``) of a cleaned text.

    Each hit has a 1-based ``position``, the ``token`` and its adjusted valence in ``units``, scaled by
    :data:`VALENCE_SCALE`. ``lookup_valence`` and ``lookup_modifier`` map a word to its lexicon valence and modifier
    type. Few tokens match, so everything after the initial lookup runs only on the hits.
    """

    def score_hits(tokens: Column, base_valences: Column) -> Column:
        hit_indices = array_remove(
            transform(
                base_valences,
                lambda valence, index: when(valence.isNull(), -1).otherwise(index),
            ),
            -1,
        )
        scored_hits = let(
            _text_context(text, tokens),
            lambda context: transform(
                hit_indices,
                lambda index: _score_token(
                    index, base_valences[index], tokens, context, lookup_modifier
                ),
            ),
        )
        return when(array_max(base_valences).isNotNull(), scored_hits).otherwise(
            array()
        )

    def match_tokens(tokens: Column) -> Column:
        base_valences = transform(tokens, lookup_valence)
        return record(
            tokens=size(tokens),
            hits=let(base_valences, lambda bound: score_hits(tokens, bound)),
        )

    return let(words(text), match_tokens)


def _punctuation_emphasis(text: Column) -> Column:
    """Compute the emphasis that exclamation and question marks add to a text's dominant polarity."""

    def count_occurrences(char: str) -> Column:
        count = octet_length(text) - octet_length(replace(text, lit(char)))
        return when(text.contains(char), count).otherwise(0)

    def get_question_emphasis(count: Column) -> Column:
        return (
            when(count > MAX_QUESTIONS, QUESTION_FLOOD)
            .when(count > 1, count * QUESTION_STEP)
            .otherwise(0.0)
        )

    exclamation_emphasis = (
        least(count_occurrences("!"), lit(MAX_EXCLAMATIONS)) * EXCLAMATION_STEP
    )
    return _to_fixed_point(
        exclamation_emphasis + let(count_occurrences("?"), get_question_emphasis)
    )


def valence_sums(text: Column, token_count: Column, valences: Column) -> Column:
    """Compute the sums for :func:`polarity_scores` from a text, its token count and the ``valences`` of its hits."""

    def sum_by(term: ColumnFunction) -> Column:
        return aggregate(
            valences, lit(0).cast("long"), lambda acc, valence: acc + term(valence)
        )

    return record(
        up=sum_by(
            lambda valence: when(valence > 0, VALENCE_SCALE + valence).otherwise(0)
        ),
        down=sum_by(
            lambda valence: when(valence < 0, VALENCE_SCALE - valence).otherwise(0)
        ),
        net=sum_by(lambda valence: valence),
        flat=(token_count - size(array_remove(valences, 0))) * float(VALENCE_SCALE),
        emphasis=when(size(valences) > 0, _punctuation_emphasis(text)).otherwise(0),
    )


def polarity_scores(sums: Column) -> Column:
    """Compute ``neg``, ``neu``, ``pos`` and ``compound`` from :func:`valence_sums`; all 0 if there are no tokens."""
    pos_sum = sums["up"]
    neg_sum = sums["down"]
    neu_sum = sums["flat"]
    emphasis = sums["emphasis"]
    positive = when(pos_sum > neg_sum, pos_sum + emphasis).otherwise(pos_sum)
    negative = when(neg_sum > pos_sum, neg_sum + emphasis).otherwise(neg_sum)
    total = greatest(neu_sum + positive + negative, lit(1.0))
    net = (sums["net"] + signum(sums["net"]) * emphasis) / VALENCE_SCALE
    compound = net / sqrt(net * net + COMPOUND_ALPHA)
    return record(
        neg=negative / total,
        neu=neu_sum / total,
        pos=positive / total,
        compound=compound,
    )


def _apply_credits_iteratively(neg: Column, pos: Column, credit: Column) -> Column:
    """Add ``credit`` to both shares until one exceeds the threshold, and return the resulting label.

    Credits are added one at a time because floating-point rounding in the additions decides boundary cases.
    """

    def add_credit(shares: Column, amount: Column) -> Column:
        return when(array_max(shares) > POLAR_SHARE_THRESHOLD, shares).otherwise(
            transform(shares, lambda share: share + amount)
        )

    max_iterations = (
        floor((POLAR_SHARE_THRESHOLD - greatest(neg, pos)) / credit) + 2
    ).cast("int")
    final_shares = aggregate(
        array_repeat(credit, max_iterations), array(neg, pos), add_credit
    )
    return when(final_shares[0] > POLAR_SHARE_THRESHOLD, NEGATIVE).otherwise(POSITIVE)


def threshold_label(scores: Column) -> Column:
    """Derive the stored sentiment label from shares rounded to three decimals.

    A polarity is assigned when its share exceeds :data:`POLAR_SHARE_THRESHOLD`. Unless the text is almost entirely
    neutral, half the neutral share (a credit) is added to both until one does. Negative takes precedence if both
    cross together, so mildly positive text is labelled ``NEGATIVE``. :func:`compound_label` has no such bias.
    """
    neg, neu, pos = (
        floor(scores[name] * 1000 + _HALF) / 1000 for name in ("neg", "neu", "pos")
    )
    label = when(neg > POLAR_SHARE_THRESHOLD, NEGATIVE).when(
        pos > POLAR_SHARE_THRESHOLD, POSITIVE
    )
    label = label.when((neu == 0) | (neu > NEUTRAL_SHARE_THRESHOLD), NEUTRAL)
    credit = neu / 2
    for _ in range(_FAST_PATH_CREDITS):
        neg, pos = neg + credit, pos + credit
        label = label.when(neg > POLAR_SHARE_THRESHOLD, NEGATIVE).when(
            pos > POLAR_SHARE_THRESHOLD, POSITIVE
        )
    return label.otherwise(_apply_credits_iteratively(neg, pos, credit))


def compound_label(scores: Column) -> Column:
    """Derive the sentiment label from the compound score, using the standard symmetric thresholds."""
    compound = scores["compound"]
    return (
        when(compound >= COMPOUND_THRESHOLD, POSITIVE)
        .when(compound <= -COMPOUND_THRESHOLD, NEGATIVE)
        .otherwise(NEUTRAL)
    )
