"""Sentiment queries: tweet scores and labels, token contributions and evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tweetlens.functions.sentiment import VALENCE_SCALE, threshold_label
from tweetlens.operators import content, evaluation, insights, scoring
from tweetlens.operators.cleaning import clean_text
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import enrich, in_language
from tweetlens.queries import sql
from tweetlens.schema import LABELS
from tweetlens.sources.tables import read_lookups, read_table

_CLEAN_TWEETS = sql.cleaned("tweets")

EXAMPLES = """(
    SELECT tweetid, label, min(text) AS text FROM tweet_labels JOIN tweets USING (tweetid)
    WHERE label IN ('NEGATIVE', 'NEUTRAL', 'POSITIVE') AND text IS NOT NULL GROUP BY ALL)"""


def _distinct_texts(spark: SparkSession, data_dir: str, lookups: Lookups) -> DataFrame:
    cleaned = clean_text(read_table(spark, data_dir, "tweets", spread=True), lookups)
    return cleaned.groupBy("text").agg(count("*").alias("tweets"))


def token_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valence of each lexicon match, adjusted for capitalization, degree words, negation and contrast."""
    lookups = read_lookups(spark, data_dir)
    matches = scoring.explode_valences(
        _distinct_texts(spark, data_dir, lookups), lookups
    )
    return matches.select(
        "text", "position", "token", (col("units") / VALENCE_SCALE).alias("valence")
    )


TOKEN_VALENCES_SQL = f"""
    SELECT text, position, token, valence::DOUBLE AS valence
    FROM {sql.valences(_CLEAN_TWEETS)} WHERE valence IS NOT NULL"""


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the negative, neutral and positive proportions and compound score of each distinct cleaned text."""
    lookups = read_lookups(spark, data_dir)
    return scoring.with_scores(
        _distinct_texts(spark, data_dir, lookups), lookups
    ).select("text", "tweets", "scores.*")


SENTIMENT_SCORES_SQL = f"""
    WITH texts AS (SELECT text, count(*) AS tweets FROM {_CLEAN_TWEETS} GROUP BY text)
    SELECT text, tweets, coalesce(neg, 0) AS neg, coalesce(neu, 0) AS neu, coalesce(pos, 0) AS pos,
           coalesce(compound, 0) AS compound
    FROM texts LEFT JOIN {sql.scores("texts")} USING (text)"""


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment proportions and threshold-rule label of each distinct cleaned text."""
    lookups = read_lookups(spark, data_dir)
    scored = scoring.with_scores(_distinct_texts(spark, data_dir, lookups), lookups)
    label = threshold_label(col("scores")).alias("sentiment")
    return scored.select("text", "scores.neg", "scores.neu", "scores.pos", label)


SENTIMENT_LABEL_SQL = f"""
    WITH shares AS (SELECT text, neg, neu, pos FROM ({SENTIMENT_SCORES_SQL}))
    SELECT * EXCLUDE (compound) FROM {sql.labelled("shares")}"""


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tweet's sentiment using the threshold rule."""
    tweets = read_table(spark, data_dir, "tweets", spread=True)
    return scoring.classify(tweets, read_lookups(spark, data_dir)).select(
        "tweetid", "sentiment"
    )


CLASSIFY_SENTIMENT_SQL = f"SELECT tweetid, sentiment FROM {sql.classified('tweets')}"


def label_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate threshold-rule and compound-rule labels to show the threshold rule's negative bias."""
    tweets = read_table(spark, data_dir, "tweets", spread=True)
    return evaluation.label_rule_comparison(tweets, read_lookups(spark, data_dir))


LABEL_RULE_COMPARISON_SQL = f"""
    SELECT sentiment,
           CASE WHEN compound >= 0.05 THEN 'POSITIVE' WHEN compound <= -0.05 THEN 'NEGATIVE' ELSE 'NEUTRAL' END
               AS compound_label,
           count(*) AS count, count(*) / (SELECT count(*) FROM tweets) AS share
    FROM {sql.classified("tweets")} GROUP BY 1, 2"""


def _classified_examples(
    spark: SparkSession, data_dir: str, tweets: DataFrame, lookups: Lookups
) -> DataFrame:
    return scoring.classify(
        evaluation.labelled_examples(
            tweets, read_table(spark, data_dir, "tweet_labels")
        ),
        lookups,
    )


def rule_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the lexicon labels against human labels."""
    tweets = read_table(spark, data_dir, "tweets")
    return evaluation.precision_and_recall(
        _classified_examples(spark, data_dir, tweets, read_lookups(spark, data_dir))
    )


RULE_LABEL_ACCURACY_SQL = f"""
    WITH judged AS MATERIALIZED (SELECT label AS human, sentiment FROM {sql.classified(EXAMPLES)})
    SELECT *, correct / nullif(predicted, 0) AS precision, correct / nullif(examples, 0) AS recall
    FROM (SELECT label,
                 (SELECT count(*) FROM judged WHERE human = label) AS examples,
                 (SELECT count(*) FROM judged WHERE sentiment = label) AS predicted,
                 (SELECT count(*) FROM judged WHERE human = label AND sentiment = label) AS correct
          FROM (VALUES ('NEGATIVE'), ('NEUTRAL'), ('POSITIVE')) classes(label))"""


def calibrated_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily label shares of English tweets, corrected for the rule's error rates on human-labelled examples."""
    english_tweets = in_language(read_table(spark, data_dir, "tweets", spread=True))
    lookups = read_lookups(spark, data_dir)
    daily_counts = insights.daily_sentiment_counts(enrich(english_tweets, lookups))
    return evaluation.calibrated_shares(
        daily_counts, _classified_examples(spark, data_dir, english_tweets, lookups)
    )


# Solve the linear system using cofactors. Only the determinant's sign is needed because the shares are normalized.
CALIBRATED_SENTIMENT_SHARES_SQL = f"""
    WITH tweets AS (FROM main.tweets WHERE language = 'en'),
    names AS (SELECT unnest({list(LABELS)}) AS name, unnest([0, 1, 2]) AS number),
    judged AS MATERIALIZED (
        SELECT sentiment, label FROM {sql.classified(EXAMPLES)} UNION ALL SELECT name, name FROM names),
    rates AS MATERIALIZED (
        SELECT given.number AS r, human.number AS h, avg((sentiment = given.name)::INT) AS rate
        FROM names given, names human JOIN judged ON label = human.name GROUP BY ALL),
    cofactors AS (
        SELECT own.r, own.h, own.rate, sum(if(one.h = (own.h + 1) % 3, 1, -1) * one.rate * two.rate) AS cofactor
        FROM rates own JOIN rates one ON one.r = (own.r + 1) % 3 AND one.h <> own.h
        JOIN rates two ON two.r = (own.r + 2) % 3 AND two.h = 3 - own.h - one.h GROUP BY ALL),
    solved AS (
        SELECT date, human.name AS label, avg((r = h)::INT) AS share,
               greatest(avg(cofactor) * (SELECT sign(sum(rate * cofactor)) FROM cofactors), 0) AS estimate
        FROM {sql.enrich_tweets("tweets")} JOIN names given ON sentiment = given.name
        JOIN cofactors ON r = given.number JOIN names human ON h = human.number GROUP BY date, human.name)
    SELECT date, label, share, estimate / sum(estimate) OVER (PARTITION BY date) AS calibrated_share FROM solved"""


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shared lexicon's coverage of the stored text for each language."""
    lake = read_table(spark, data_dir, "tweet_lake", spread=True)
    return evaluation.lexicon_coverage(lake, read_lookups(spark, data_dir))


LEXICON_COVERAGE_SQL = f"""
    WITH split AS (SELECT text, {sql.TOKENS} AS pieces FROM (SELECT DISTINCT text FROM tweet_lake)),
    hits AS (
        SELECT text, count(*) AS known FROM (SELECT text, lower(unnest(pieces)) AS token FROM split)
        JOIN lexicon USING (token) GROUP BY text)
    SELECT language, count(*) AS tweets, count(*) FILTER (len(pieces) = 0) AS blank_tweets,
           count(known) AS matched_tweets, sum(len(pieces))::BIGINT AS tokens,
           coalesce(sum(known), 0)::BIGINT AS known_tokens, known_tokens / nullif(tokens, 0) AS coverage
    FROM tweet_lake JOIN split USING (text) LEFT JOIN hits USING (text) GROUP BY language"""


def daily_sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five positive and top five negative words by total valence."""
    lake = read_table(spark, data_dir, "tweet_lake", spread=True)
    return content.daily_sentiment_drivers(lake, read_lookups(spark, data_dir))


DAILY_SENTIMENT_DRIVERS_SQL = f"""
    WITH words AS (
        SELECT date, token, count(*) AS uses, sum(valence) AS exact, if(exact > 0, 'up', 'down') AS direction
        FROM tweet_lake JOIN {sql.valences("tweet_lake")} USING (text) GROUP BY date, token HAVING exact <> 0)
    SELECT date, direction,
           row_number() OVER (PARTITION BY date, direction ORDER BY abs(exact) DESC, token)::INT AS rank,
           token, uses, exact::DOUBLE AS total
    FROM words QUALIFY rank <= 5"""


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty words per label in English tweets, ranked by smoothed log odds ratio."""
    return content.distinctive_words(
        in_language(read_table(spark, data_dir, "tweet_lake", spread=True))
    )


DISTINCTIVE_WORDS_SQL = f"""
    WITH sides AS (
        SELECT sentiment, count(*) AS inside, sum(count(*)) OVER () - count(*) AS outside
        FROM {sql.ENGLISH_LAKE} GROUP BY sentiment),
    words AS (
        SELECT sentiment, word, count(*) AS a, (sum(count(*)) OVER (PARTITION BY word) - count(*))::BIGINT AS b
        FROM (SELECT sentiment, unnest(list_distinct(list_transform(
                  regexp_extract_all(text, '[A-Za-z]{{3,}}'), lambda run: lower(run)))) AS word
              FROM {sql.ENGLISH_LAKE})
        GROUP BY sentiment, word),
    scored AS (
        SELECT *, ln((a + 1) * (outside - b + 1) / ((inside - a + 1) * (b + 1))) AS score
        FROM words JOIN sides USING (sentiment) WHERE a >= 5)
    SELECT sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY score DESC, word)::INT AS rank, word,
           a AS tweets, b AS other_tweets, score
    FROM scored QUALIFY rank <= 20"""
