"""Queries on account activity, profiles, coordinated posting, mentions and retweets."""

from pyspark.sql import DataFrame, SparkSession

from tweetlens.operators import (
    attribution,
    authors,
    cascades,
    coordination,
    diffusion,
    mentions,
    mood_change,
)
from tweetlens.queries import sql
from tweetlens.queries.workspace import Workspace
from tweetlens.sources.tables import read_lookups, read_table

_POSTS = sql.with_date("(FROM tweets WHERE userid IS NOT NULL)")


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity and sentiment per account to identify those that dominate the counts."""
    return authors.author_summary(
        read_table(spark, data_dir, "tweets", spread=True),
        read_lookups(spark, data_dir),
    )


AUTHOR_SUMMARY_SQL = f"""
    SELECT userid, count(*) AS records, count(DISTINCT tweetid) AS tweets,
           min(tweetcreatedts) AS first_at, max(tweetcreatedts) AS last_at, count(DISTINCT date) AS active_days,
           {sql.LABEL_COUNTS}, records / sum(records) OVER () AS share
    FROM {sql.classified(_POSTS)} GROUP BY userid"""


def author_balanced_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment with equal weight per account, so an automated account cannot skew the result."""
    tweets = read_table(spark, data_dir, "tweets", spread=True)
    return authors.author_balanced_sentiment(tweets, read_lookups(spark, data_dir))


AUTHOR_BALANCED_SENTIMENT_SQL = f"""
    SELECT date, count(*) AS tweets, count(DISTINCT userid) AS authors, max(posted) / tweets AS loudest_share,
           avg(mood) AS net, sum(mood / posted) / authors AS balanced_net
    FROM (SELECT date, userid, {sql.SENTIMENT_SIGN} AS mood, count(*) OVER (PARTITION BY date, userid) AS posted
          FROM {sql.classified(_POSTS)})
    GROUP BY date"""


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each account's profile history (SCD Type 2), built from the snapshots in its tweets."""
    dataset = Workspace(spark, data_dir, "profiles").dataset
    dataset.replace(
        "author_profiles",
        authors.profile_history(read_table(spark, data_dir, "tweets")),
    )
    return dataset.read("author_profiles")


AUTHOR_PROFILE_HISTORY_SQL = """
    WITH snapshots AS (
        SELECT userid, extractedts, username, acctdesc, location FROM tweets
        WHERE userid IS NOT NULL AND extractedts IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY userid, extractedts
            ORDER BY username DESC NULLS LAST, acctdesc DESC NULLS LAST, location DESC NULLS LAST) = 1),
    changes AS (
        FROM snapshots
        QUALIFY [username, acctdesc, location]
            IS DISTINCT FROM lag([username, acctdesc, location]) OVER (PARTITION BY userid ORDER BY extractedts))
    SELECT userid, (row_number() OVER in_order)::INT AS version, username, acctdesc, location,
           extractedts AS valid_from, lead(extractedts) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY userid ORDER BY extractedts)"""


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author retention by weekly cohort, based on each author's first post."""
    return authors.author_retention(read_table(spark, data_dir, "tweets"))


AUTHOR_RETENTION_SQL = f"""
    WITH weeks AS (
        SELECT userid, date_trunc('week', date)::DATE AS week, min(week) OVER (PARTITION BY userid) AS cohort_week
        FROM {_POSTS})
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, count(DISTINCT userid) AS authors,
           authors / first(authors) OVER (PARTITION BY cohort_week ORDER BY week) AS retention
    FROM weeks GROUP BY cohort_week, week"""


def coordinated_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that repeatedly post the same text within a minute of each other."""
    return coordination.coordinated_pairs(read_table(spark, data_dir, "tweets"))


COORDINATED_POSTING_SQL = f"""
    WITH posts AS (FROM {_POSTS} WHERE length(text) >= 20 AND NOT starts_with(text, 'RT @'))
    SELECT a.userid AS userid_a, b.userid AS userid_b, count(DISTINCT a.text) AS shared_texts,
           min(least(a.tweetcreatedts, b.tweetcreatedts)) AS first_at
    FROM posts a JOIN posts b ON a.text = b.text AND a.userid < b.userid
    WHERE abs(epoch_us(a.tweetcreatedts) - epoch_us(b.tweetcreatedts)) <= 60000000
    GROUP BY ALL HAVING shared_texts >= 2"""


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge list of mentions and retweets between accounts."""
    return mentions.mention_edges(read_table(spark, data_dir, "tweets", spread=True))


MENTION_EDGES_SQL = r"""
    SELECT source, target, count(DISTINCT tweetid) AS tweets,
           count(DISTINCT tweetid) FILTER (target = retweeted) AS retweets
    FROM (SELECT tweetid, lower(username) AS source, lower(regexp_extract(text, '^RT @(\w+)', 1)) AS retweeted,
                 lower(unnest(regexp_extract_all(text, '\B@(\w+)', 1))) AS target
          FROM tweets WHERE tweetid IS NOT NULL)
    WHERE source <> target AND length(target) <= 15 GROUP BY source, target"""


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by influence using PageRank on the mention graph, weighted by tweet count."""
    return mentions.mention_rank(read_table(spark, data_dir, "tweets", spread=True))


MENTION_RANK_SQL = f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT source, target, tweets / sum(tweets) OVER (PARTITION BY source) AS part FROM ({MENTION_EDGES_SQL})),
    accounts AS MATERIALIZED (
        SELECT account, count(*) OVER () AS n FROM (SELECT DISTINCT unnest([source, target]) AS account FROM edges)),
    steps(step, account, score) AS (
        SELECT 0, account, 1 / n FROM accounts
        UNION ALL
        SELECT step + 1, account,
               0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(is_sink, score, 0)) OVER () / n)
        FROM (SELECT *, account NOT IN (SELECT source FROM edges) AS is_sink FROM steps)
        JOIN accounts USING (account)
        LEFT JOIN (SELECT target AS account, sum(part * score) AS received
                   FROM steps JOIN edges ON source = steps.account GROUP BY target) USING (account)
        WHERE step < 20)
    SELECT account, score FROM steps WHERE step = 20"""


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the mention graph and report the size, attention and sentiment of each."""
    tweets = read_table(spark, data_dir, "tweets", spread=True)
    return mentions.community_sentiment(tweets, read_lookups(spark, data_dir))


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cascade size, propagation speed and sentiment label of each retweeted post."""
    tweets = read_table(spark, data_dir, "tweets", spread=True)
    return cascades.retweet_cascades(tweets, read_lookups(spark, data_dir))


RETWEET_CASCADES_SQL = rf"""
    WITH retweets AS (
        SELECT lower(regexp_extract(text, '@(\w+)', 1)) AS author, text[strpos(text, ':') + 2:] AS post, userid,
               tweetcreatedts, min(tweetcreatedts) OVER (PARTITION BY author, post, userid) AS joined_at,
               max(tweetcreatedts) OVER (PARTITION BY author, post) AS ended_at
        FROM {_POSTS} WHERE regexp_matches(text, '^RT @\w{{1,15}}: ')),
    originals AS (
        SELECT lower(username) AS poster, text AS wording, min(tweetcreatedts) AS posted_at FROM tweets GROUP BY ALL),
    spread AS (
        SELECT author, post, post AS text, posted_at, count(*) AS records, count(DISTINCT userid) AS retweeters,
               if(posted_at IS NULL, NULL,
                  count(DISTINCT userid) FILTER (epoch(joined_at - posted_at) BETWEEN 0 AND 3600)) AS in_first_hour,
               min(tweetcreatedts) AS first_at, max(tweetcreatedts) AS last_at
        FROM retweets LEFT JOIN originals ON author = poster AND post = wording AND posted_at <= ended_at
        GROUP BY author, post, posted_at)
    SELECT * EXCLUDE (text, compound) FROM {sql.classified("spread")}"""


def retweet_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each retweet from the second crawl to its original post and compute the delay between them."""
    retweets, tweets = (
        read_table(spark, data_dir, name) for name in ("crawled_retweets", "tweets")
    )
    return attribution.retweet_originals(retweets, tweets)


RETWEET_ORIGINALS_SQL = r"""
    WITH retweets AS (
        SELECT tweetid, tweetcreatedts AS repeated, text LIKE '%…' AS cut, text[strpos(text, ':') + 2:] AS quoted,
               nullif(lower(regexp_extract(text, '^RT @(\w{1,15}): ', 1)), '') AS handle
        FROM crawled_retweets WHERE tweetid NOT NULL AND tweetcreatedts NOT NULL AND text NOT NULL
        QUALIFY row_number() OVER (PARTITION BY tweetid ORDER BY tweetcreatedts, text) = 1),
    handles AS (
        SELECT userid, lower(username) AS handle FROM tweets
        UNION SELECT userid, lower(username) FROM crawled_retweets),
    matches AS (
        SELECT r.tweetid, t.tweetid AS original_id,
               (epoch_us(repeated) - epoch_us(tweetcreatedts)) / 1e6 AS delay_seconds
        FROM retweets r JOIN handles USING (handle) JOIN tweets t USING (userid)
        WHERE t.tweetid NOT NULL AND tweetcreatedts <= repeated
          AND if(cut, starts_with(text, quoted[:-2]) AND length(text) >= length(quoted), text = quoted)
        QUALIFY row_number() OVER (PARTITION BY r.tweetid ORDER BY tweetcreatedts DESC, t.tweetid DESC) = 1)
    SELECT tweetid, cut, original_id, delay_seconds FROM retweets LEFT JOIN matches USING (tweetid)"""


def hashtag_diffusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each hashtag's diffusion through mentions and retweets, and identify its seed accounts."""
    tweets = read_table(spark, data_dir, "tweets", spread=True)
    return diffusion.hashtag_diffusion(tweets, read_lookups(spark, data_dir))


HASHTAG_DIFFUSION_SQL = rf"""
    WITH RECURSIVE posts AS (
        SELECT lower(username) AS account, tweetcreatedts AS posted, text, hashtags FROM tweets
        WHERE tweetid NOT NULL AND username NOT NULL AND text NOT NULL AND tweetcreatedts NOT NULL),
    adoptions AS (SELECT tag, account, min(posted) AS adopted_at FROM {sql.explode_tags("posts")} GROUP BY ALL),
    mentions AS (SELECT account, posted, lower(unnest(regexp_extract_all(text, '\B@(\w+)', 1))) AS contact FROM posts),
    parents AS MATERIALIZED (
        SELECT own.tag, own.account, count(DISTINCT contact) AS contacts,
               first(contact ORDER BY other.adopted_at DESC, contact) AS parent
        FROM adoptions own JOIN mentions USING (account) JOIN adoptions other ON other.account = contact
        WHERE other.tag = own.tag AND other.adopted_at < own.adopted_at AND posted <= own.adopted_at
          AND length(contact) <= 15
        GROUP BY ALL),
    walks(tag, account, seed, depth) AS (
        SELECT tag, account, account, 0 FROM adoptions
        UNION ALL
        SELECT w.tag, w.account, parent, depth + 1 FROM walks w JOIN parents p ON p.tag = w.tag AND p.account = seed)
    SELECT tag, account, adopted_at, coalesce(contacts, 0) AS contacts, parent,
           arg_max(seed, depth) AS seed, max(depth) AS depth
    FROM adoptions LEFT JOIN parents USING (tag, account) JOIN walks USING (tag, account) GROUP BY ALL"""


def sentiment_change_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the week-over-week change in net sentiment into account tone, activity, join and leave effects."""
    tweets = read_table(spark, data_dir, "tweets", spread=True)
    return mood_change.sentiment_change_sources(tweets, read_lookups(spark, data_dir))


SENTIMENT_CHANGE_SOURCES_SQL = f"""
    WITH moods AS MATERIALIZED (
        SELECT userid, date_trunc('week', date)::DATE AS week, {sql.SENTIMENT_SIGN} AS mood FROM {sql.classified(_POSTS)}),
    weeks AS (SELECT week, avg(mood) AS net FROM moods GROUP BY week),
    accounts AS (
        SELECT userid, week, avg(mood) AS tone, count(*) / sum(count(*)) OVER (PARTITION BY week) AS weight
        FROM moods GROUP BY userid, week)
    SELECT week, net, prior_net, count(tone + tone_0) AS stayers, count(*) - count(tone_0) AS joiners,
           count(*) - count(tone) AS leavers,
           coalesce(sum((tone - tone_0) * (weight + weight_0) / 2), 0) AS tone_effect,
           coalesce(sum((weight - weight_0) * (tone + tone_0 - net - prior_net) / 2), 0) AS activity_effect,
           coalesce(sum(weight * (tone - (net + prior_net) / 2)) FILTER (tone_0 IS NULL), 0) AS join_effect,
           coalesce(sum(weight_0 * ((net + prior_net) / 2 - tone_0)) FILTER (tone IS NULL), 0) AS leave_effect
    FROM accounts
    FULL JOIN (SELECT userid, week + 7 AS week, tone AS tone_0, weight AS weight_0 FROM accounts) USING (userid, week)
    JOIN weeks USING (week) JOIN (SELECT week + 7 AS week, net AS prior_net FROM weeks) USING (week)
    GROUP BY week, net, prior_net"""
