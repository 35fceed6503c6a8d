"""Jobs over the headline feeds: stacking, filtering, parsing, scoring and news reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.functions.parsing import parse_timestamp, strip_blanks, utc_day
from pricecast.operators import news, stories
from pricecast.operators.ordering import global_position
from pricecast.operators.sentiment import score_distinct
from pricecast.plans import inputs
from pricecast.plans.sql_parts import FEEDS, SCORED, STAMPS, TIMED, term_scores
from pricecast.session import scratch_path
from pricecast.sources import load
from pricecast.sources.feeds import NEWS_COLUMNS
from pricecast.sources.tables import split_by_reason

# --- stacking, filtering, parsing ----------------------------------------------------


def union_news_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds stacked by column position, every row kept and tagged with its feed."""
    return inputs.feeds(spark, data_dir)


UNION_NEWS_FEEDS_SQL = "WITH " + FEEDS + " SELECT * FROM feeds"


def watchlist_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows filed under a watched ticker, matched exactly (case and blanks matter)."""
    kept = news.filter_watchlist(inputs.feeds(spark, data_dir), inputs.watchlist(spark, data_dir))
    return kept.select("feed", "index", "ticker")


WATCHLIST_HEADLINES_SQL = (
    "WITH " + FEEDS + ' SELECT feed, "index", ticker FROM feeds WHERE ticker IN (SELECT ticker FROM watchlist)'
)


def parse_headline_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct publication time text with the instant it parses to (NULL if none)."""
    texts = inputs.feeds(spark, data_dir).where(F.col("timestamp").isNotNull()).select(
        F.col("timestamp").alias("timestamp_text")
    ).distinct()
    return texts.withColumn("parsed", parse_timestamp("timestamp_text"))


PARSE_HEADLINE_TIMESTAMPS_SQL = (
    "WITH " + FEEDS + "," + STAMPS + " SELECT txt AS timestamp_text, ts AS parsed FROM stamps"
)


def publication_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with a readable time and the UTC calendar day they were published."""
    rows = inputs.feeds(spark, data_dir).withColumn("_ts", parse_timestamp("timestamp"))
    return rows.where(F.col("_ts").isNotNull()).select("feed", "index", "ticker", utc_day("_ts").alias("day"))


PUBLICATION_DAY_SQL = (
    "WITH " + ",".join([FEEDS, STAMPS, TIMED]) + ' SELECT feed, "index", ticker, day FROM timed WHERE ts IS NOT NULL'
)

# --- scoring ---------------------------------------------------------------------------


def score_headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct headline text of both feeds, scored once: label, polarity, score."""
    return score_distinct(inputs.feeds(spark, data_dir), inputs.scorer(spark, data_dir))


SCORE_HEADLINE_SENTIMENT_SQL = (
    "WITH "
    + ",".join([FEEDS, term_scores("feeds")])
    + """
SELECT headline,
       CASE WHEN pos > neg THEN 'bullish' WHEN pos < neg THEN 'bearish' ELSE 'neutral' END AS label,
       CAST(sign(pos - neg) AS INTEGER) AS polarity,
       (1.0 + abs(pos - neg)) / (2.0 + pos + neg) AS score
FROM scores"""
)


def score_news_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched headline rows of both feeds with parsed times and sentiment label and score."""
    return inputs.stored(inputs.scored_news(spark, data_dir), data_dir, "scored_news")


SCORE_NEWS_FEEDS_SQL = SCORED + """
SELECT headline, "timestamp", ticker, sentiment_score, sentiment_label FROM scored"""


# --- ordering and previews -------------------------------------------------------------


def headline_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched headlines numbered 1..n by ticker, then time (NULL times first)."""
    ordered = global_position(
        inputs.watched_news(spark, data_dir).select("ticker", "timestamp", "headline"),
        [F.col("ticker").asc_nulls_first(), F.col("timestamp").asc_nulls_first(), F.col("headline").asc_nulls_first()],
    )
    return ordered.select("position", "ticker", "timestamp", "headline")


def first_scored_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first thousand scored headlines in ticker and time order."""
    return news.first_headlines(inputs.watched_news(spark, data_dir), inputs.scorer(spark, data_dir), 1000)


def daily_news_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and UTC day: headline count and the day's polarities and scores in time order."""
    return news.daily_news(inputs.scored_news(spark, data_dir))


# Rows tied on (time, headline) carry equal scores, so the lists are fixed.
DAILY_NEWS_LISTS_SQL = SCORED + """
SELECT ticker, day, CAST(count(*) AS INTEGER) AS n_headlines,
       list(sentiment_label ORDER BY "timestamp", headline NULLS FIRST) AS polarities,
       list(sentiment_score ORDER BY "timestamp", headline NULLS FIRST) AS scores
FROM scored WHERE "timestamp" IS NOT NULL GROUP BY ticker, day"""


# --- validation ------------------------------------------------------------------------

HEADLINE_REASONS = ["null_ticker", "null_headline", "bad_timestamp", "odd_ticker"]


def headline_reason() -> F.Column:
    """The first rule a raw headline row fails, or NULL for a clean row."""
    t = F.col("ticker")
    return (
        F.when(t.isNull(), F.lit("null_ticker"))
        .when(F.col("headline").isNull(), F.lit("null_headline"))
        .when(parse_timestamp("timestamp").isNull(), F.lit("bad_timestamp"))
        .when(t != F.upper(strip_blanks(t)), F.lit("odd_ticker"))
    )


def quarantine_bad_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split feed rows into clean rows and quarantined rows with the reason they failed.

    Both parts are written in one pass, as the two partitions of a table under the shared
    folder; the quarantined part is returned.
    """
    checked = split_by_reason(inputs.feeds(spark, data_dir), headline_reason(), scratch_path(spark, "headline-quarantine"))
    return checked.where("quarantined").select("feed", "index", "reason")


QUARANTINE_BAD_HEADLINES_SQL = (
    "WITH "
    + ",".join([FEEDS, STAMPS, TIMED])
    + r"""
SELECT feed, "index", reason FROM (
  SELECT feed, "index",
         CASE WHEN ticker IS NULL THEN 'null_ticker'
              WHEN headline IS NULL THEN 'null_headline'
              WHEN ts IS NULL THEN 'bad_timestamp'
              WHEN ticker <> upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) THEN 'odd_ticker'
         END AS reason
  FROM timed
) WHERE reason IS NOT NULL"""
)


def news_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: row count and counts of each kind of damage a headline job must handle.

    Rows are first grouped by their full content (one partial aggregate); every count is
    then a weighted sum over those groups, so repeats cost nothing extra.
    """
    groups = inputs.feeds(spark, data_dir).groupBy("feed", *NEWS_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    ts = parse_timestamp("timestamp")
    t, h, c = F.col("ticker"), F.col("headline"), F.col("c")

    def weighted(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, c).otherwise(F.lit(0)))

    return groups.groupBy("feed").agg(
        F.sum(c).alias("n_rows"),
        F.sum(c - 1).alias("n_exact_repeats"),
        weighted(F.col("timestamp").isNull()).alias("n_null_timestamp"),
        weighted(F.col("timestamp").isNotNull() & ts.isNull()).alias("n_bad_timestamp"),
        weighted(t.isNull()).alias("n_null_ticker"),
        weighted(t.isNotNull() & (t != F.upper(strip_blanks(t)))).alias("n_odd_ticker"),
        weighted(h.isNull()).alias("n_null_headline"),
        weighted(h.isNotNull() & (strip_blanks(h) == "")).alias("n_blank_headline"),
        weighted(F.length(h) > 500).alias("n_long_headline"),
    )


NEWS_QUALITY_REPORT_SQL = (
    "WITH "
    + ",".join([FEEDS, STAMPS, TIMED])
    + r""",
reps AS (
  SELECT feed, sum(c - 1) AS n_exact_repeats
  FROM (SELECT feed, "index", headline, url, publisher, "timestamp", ticker, count(*) AS c FROM feeds GROUP BY ALL)
  GROUP BY feed
)
SELECT t.feed,
       count(*) AS n_rows,
       any_value(r.n_exact_repeats) AS n_exact_repeats,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS n_null_timestamp,
       count(*) FILTER (WHERE "timestamp" IS NOT NULL AND ts IS NULL) AS n_bad_timestamp,
       count(*) FILTER (WHERE ticker IS NULL) AS n_null_ticker,
       count(*) FILTER (WHERE ticker <> upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g'))) AS n_odd_ticker,
       count(*) FILTER (WHERE headline IS NULL) AS n_null_headline,
       count(*) FILTER (WHERE regexp_replace(headline, '^\s+|\s+$', '', 'g') = '') AS n_blank_headline,
       count(*) FILTER (WHERE length(headline) > 500) AS n_long_headline
FROM timed t JOIN reps r ON r.feed = t.feed GROUP BY t.feed"""
)


# --- reports ---------------------------------------------------------------------------


def cross_feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories (headline, ticker, instant) carried by both feeds, with each feed's row count."""
    rows = inputs.feeds(spark, data_dir).withColumn("published", parse_timestamp("timestamp"))
    rows = rows.where(F.col("headline").isNotNull() & F.col("ticker").isNotNull() & F.col("published").isNotNull())
    counts = rows.groupBy("headline", "ticker", "published").agg(
        F.count_if(F.col("feed") == "analyst").alias("n_analyst"),
        F.count_if(F.col("feed") == "partner").alias("n_partner"),
    )
    return counts.where((F.col("n_analyst") > 0) & (F.col("n_partner") > 0))


CROSS_FEED_DUPLICATES_SQL = (
    "WITH "
    + ",".join([FEEDS, STAMPS, TIMED])
    + """
SELECT headline, ticker, ts AS published,
       count(*) FILTER (WHERE feed = 'analyst') AS n_analyst,
       count(*) FILTER (WHERE feed = 'partner') AS n_partner
FROM timed WHERE headline IS NOT NULL AND ticker IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE feed = 'analyst') > 0 AND count(*) FILTER (WHERE feed = 'partner') > 0"""
)


def headline_counts(feeds: DataFrame) -> DataFrame:
    """Headline rows per ticker and UTC publication day, in total and per feed."""
    rows = feeds.where(F.col("ticker").isNotNull()).withColumn("_ts", parse_timestamp("timestamp"))
    rows = rows.where(F.col("_ts").isNotNull()).withColumn("day", utc_day("_ts"))
    return rows.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("n_headlines"),
        F.count_if(F.col("feed") == "analyst").alias("n_analyst"),
        F.count_if(F.col("feed") == "partner").alias("n_partner"),
    )


def headline_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline rows per ticker and UTC publication day across both feeds."""
    return headline_counts(inputs.feeds(spark, data_dir))


HEADLINE_COUNTS_BY_DAY_SQL = (
    "WITH "
    + ",".join([FEEDS, STAMPS, TIMED])
    + """
SELECT ticker, day, count(*) AS n_headlines,
       count(*) FILTER (WHERE feed = 'analyst') AS n_analyst,
       count(*) FILTER (WHERE feed = 'partner') AS n_partner
FROM timed WHERE ticker IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""
)


def daily_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched ticker and UTC day: count, mean polarity, mean confidence, bull/bear counts."""
    scored = inputs.scored_news(spark, data_dir).where(F.col("timestamp").isNotNull())
    return scored.groupBy("ticker", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_headlines"),
        F.avg("sentiment_label").alias("mean_polarity"),
        F.avg("sentiment_score").alias("mean_score"),
        F.count_if(F.col("sentiment_label") == 1).alias("n_bullish"),
        F.count_if(F.col("sentiment_label") == -1).alias("n_bearish"),
    )


DAILY_SENTIMENT_INDEX_SQL = SCORED + """
SELECT ticker, day, count(*) AS n_headlines, avg(sentiment_label) AS mean_polarity,
       avg(sentiment_score) AS mean_score,
       count(*) FILTER (WHERE sentiment_label = 1) AS n_bullish,
       count(*) FILTER (WHERE sentiment_label = -1) AS n_bearish
FROM scored WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""


def polarity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bearish, neutral and bullish headline counts of each watched ticker."""
    return inputs.scored_news(spark, data_dir).groupBy("ticker").agg(
        F.count_if(F.col("sentiment_label") == -1).alias("n_bearish"),
        F.count_if(F.col("sentiment_label") == 0).alias("n_neutral"),
        F.count_if(F.col("sentiment_label") == 1).alias("n_bullish"),
    )


POLARITY_DISTRIBUTION_SQL = SCORED + """
SELECT ticker,
       count(*) FILTER (WHERE sentiment_label = -1) AS n_bearish,
       count(*) FILTER (WHERE sentiment_label = 0) AS n_neutral,
       count(*) FILTER (WHERE sentiment_label = 1) AS n_bullish
FROM scored GROUP BY 1"""


def publisher_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher (NULL publishers as one group): rows, tickers covered, first and last day."""
    rows = inputs.feeds(spark, data_dir).withColumn("_day", utc_day(parse_timestamp("timestamp")))
    return rows.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("n_headlines"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
    )


PUBLISHER_ACTIVITY_SQL = (
    "WITH "
    + ",".join([FEEDS, STAMPS, TIMED])
    + """
SELECT publisher, count(*) AS n_headlines, count(DISTINCT ticker) AS n_tickers,
       min(day) AS first_day, max(day) AS last_day
FROM timed GROUP BY publisher"""
)


def top_publishers_per_ticker(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` publishers with most rows for each watched ticker (ties by publisher name)."""
    kept = news.filter_watchlist(inputs.feeds(spark, data_dir), inputs.watchlist(spark, data_dir))
    counts = kept.where(F.col("publisher").isNotNull()).groupBy("ticker", "publisher").agg(
        F.count(F.lit(1)).alias("n_headlines")
    )
    order = Window.partitionBy("ticker").orderBy(F.desc("n_headlines"), F.asc("publisher"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("ticker", F.col("rank").cast("int"), "publisher", "n_headlines")


TOP_PUBLISHERS_PER_TICKER_SQL = (
    "WITH "
    + FEEDS
    + """
SELECT ticker, CAST(rank AS INTEGER) AS rank, publisher, n_headlines FROM (
  SELECT ticker, publisher, n_headlines,
         row_number() OVER (PARTITION BY ticker ORDER BY n_headlines DESC, publisher ASC) AS rank
  FROM (SELECT ticker, publisher, count(*) AS n_headlines FROM feeds
        WHERE ticker IN (SELECT ticker FROM watchlist) AND publisher IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 3"""
)


def latest_headlines_per_ticker(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most recent scored headlines of each watched ticker.

    A row-number limit per ticker, applied map-side before the shuffle, so a ticker with
    a huge share of the news sends only ``k`` rows per map task.
    """
    watched = inputs.watched_news(spark, data_dir).where(F.col("timestamp").isNotNull())
    order = Window.partitionBy("ticker").orderBy(F.desc("timestamp"), F.col("headline").asc_nulls_last())
    ranked = watched.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return inputs.scorer(spark, data_dir).score_rows(ranked).select(
        "ticker", F.col("rank").cast("int"), "timestamp", "headline", "sentiment_label", "sentiment_score"
    )


LATEST_HEADLINES_PER_TICKER_SQL = SCORED + """
SELECT ticker, CAST(rank AS INTEGER) AS rank, "timestamp", headline, sentiment_label, sentiment_score FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY "timestamp" DESC, headline ASC NULLS LAST) AS rank
  FROM scored WHERE "timestamp" IS NOT NULL
) WHERE rank <= 5"""


def top_tickers_by_news(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` tickers with most feed rows and their share of all rows (NULL tickers count in the total)."""
    feeds = inputs.feeds(spark, data_dir)
    total = feeds.select(F.count(F.lit(1))).scalar()
    counts = feeds.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.desc("n_rows"), F.asc("ticker")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("ticker"))))
    return ranked.select(F.col("rank").cast("int"), "ticker", "n_rows", (F.col("n_rows") / total).alias("share"))


TOP_TICKERS_BY_NEWS_SQL = (
    "WITH "
    + FEEDS
    + """
SELECT CAST(rank AS INTEGER) AS rank, ticker, n_rows, share FROM (
  SELECT ticker, n_rows, n_rows / (SELECT count(*) FROM feeds) AS share,
         row_number() OVER (ORDER BY n_rows DESC, ticker ASC) AS rank
  FROM (SELECT ticker, count(*) AS n_rows FROM feeds WHERE ticker IS NOT NULL GROUP BY 1)
) WHERE rank <= 20"""
)


def approx_distinct_headlines(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per ticker: exact row count and a HyperLogLog++ estimate of distinct headline texts.

    A relative standard deviation of 1% keeps every ticker's error far inside 5%.
    """
    rows = inputs.feeds(spark, data_dir).where(F.col("ticker").isNotNull() & F.col("headline").isNotNull())
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("headline", rsd).cast("double").alias("estimate"),
    )


def group_reworded_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines of both feeds grouped into stories per ticker and UTC day by the words they share."""
    rows = inputs.feeds(spark, data_dir).where("ticker IS NOT NULL AND headline IS NOT NULL").withColumn("day", utc_day(parse_timestamp("timestamp")))
    return stories.group_stories(rows.where("day IS NOT NULL").select("feed", "ticker", "day", "headline"))


GROUP_REWORDED_STORIES_SQL = "WITH RECURSIVE " + ",".join([FEEDS, STAMPS, TIMED]) + r""",
texts AS (
  SELECT ticker, day, headline, count(*) AS n, count(*) FILTER (feed = 'analyst') AS n_analyst,
         list_distinct(regexp_extract_all(lower(headline), '\p{L}+')) AS words
  FROM timed WHERE ticker IS NOT NULL AND headline IS NOT NULL AND day IS NOT NULL GROUP BY ALL
),
links AS (
  SELECT a.ticker, a.day, a.headline AS x, b.headline AS y FROM texts a JOIN texts b ON a.ticker = b.ticker AND a.day = b.day
  WHERE 9 * len(list_intersect(a.words, b.words)) >= 4 * (len(a.words) + len(b.words))
),
reached AS (
  SELECT * FROM links
  UNION SELECT r.ticker, r.day, r.x, l.y FROM reached r JOIN links l ON l.ticker = r.ticker AND l.day = r.day AND l.x = r.y
),
named AS (SELECT ticker, day, x AS headline, min(y) AS story FROM reached GROUP BY ALL)
SELECT ticker, day, story AS headline, CAST(sum(n) AS BIGINT) AS n_headlines, count(*) AS n_texts,
       CAST(sum(n_analyst) AS BIGINT) AS n_analyst, CAST(sum(n - n_analyst) AS BIGINT) AS n_partner
FROM named JOIN texts USING (ticker, day, headline) GROUP BY ticker, day, story"""
