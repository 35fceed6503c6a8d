"""Jobs over the daily price files: tickers, dates, calendar series, windows and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.parsing import parse_price_date, ticker_from_file_name, usable
from pricecast.operators import daily, series
from pricecast.plans import inputs
from pricecast.session import scratch_path
from pricecast.sources.prices import dated_highs
from pricecast.sources.tables import split_by_reason

# DuckDB: price rows with ticker, parsed date and usable high, and the gap-filled series.
PRICE_ROWS = r"""
r AS (
  SELECT file_name, split_part(file_name, '.', 1) AS ticker, date AS date_text,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high
  FROM price_history
),
daily AS (SELECT ticker, d, max(high) AS high FROM r WHERE d IS NOT NULL GROUP BY 1, 2),
bounds AS (SELECT ticker, min(d) AS f, max(d) AS l, count(*) AS n FROM daily GROUP BY 1),
spine AS (SELECT ticker, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds),
series AS (
  SELECT s.ticker, s.d, coalesce(daily.high, 0.0) AS high, daily.high IS NULL AS filled
  FROM spine s LEFT JOIN daily ON daily.ticker = s.ticker AND daily.d = s.d
),
fwd AS (
  SELECT ticker, d, list(high) OVER w AS "window", var_samp(high) OVER w AS variance,
         lead(high, 31) OVER (PARTITION BY ticker ORDER BY d) AS target
  FROM series WINDOW w AS (PARTITION BY ticker ORDER BY d ROWS BETWEEN CURRENT ROW AND 30 FOLLOWING)
),
windows AS (
  SELECT ticker, d AS start_date, CAST(d + INTERVAL 30 DAY AS DATE) AS end_date, "window", variance,
         target AS seven_day_target
  FROM fwd WHERE target <> 0
)"""
PRICES_WITH = "WITH " + PRICE_ROWS


def file_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct price file name with the ticker it maps to (name up to the first dot)."""
    names = inputs.prices(spark, data_dir).select("file_name").distinct()
    return names.withColumn("ticker", ticker_from_file_name("file_name"))


FILE_TICKERS_SQL = "SELECT DISTINCT file_name, split_part(file_name, '.', 1) AS ticker FROM price_history"


def parse_price_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trading-day text with its strict yyyy-MM-dd parse (NULL if not a real date)."""
    texts = inputs.prices(spark, data_dir).where(F.col("date").isNotNull()).select(F.col("date").alias("date_text")).distinct()
    return texts.withColumn("parsed", parse_price_date("date_text"))


PARSE_PRICE_DATES_SQL = r"""
SELECT DISTINCT date AS date_text,
       CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS parsed
FROM price_history WHERE date IS NOT NULL"""


def ticker_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's first and last valid trading date and its number of distinct valid dates."""
    return series.date_bounds(inputs.prices(spark, data_dir))


TICKER_DATE_BOUNDS_SQL = PRICES_WITH + " SELECT ticker, f AS first_date, l AS last_date, CAST(n AS INTEGER) AS n_dates FROM bounds"


def calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day between each ticker's first and last valid date, both included."""
    return series.calendar_spine(series.date_bounds(inputs.prices(spark, data_dir)))


CALENDAR_SPINE_SQL = PRICES_WITH + " SELECT ticker, d AS date FROM spine"


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.fill_calendar_gaps(series.daily_highs(inputs.prices(spark, data_dir)))


def fill_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One high per ticker and calendar day of its span; 0 and ``filled`` where no usable price exists."""
    return gap_filled_series(spark, data_dir)


FILL_CALENDAR_GAPS_SQL = PRICES_WITH + " SELECT ticker, d AS date, high, filled FROM series"


def _forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.forward_windows(gap_filled_series(spark, data_dir))


def forward_high_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every series day: that day's high and the next thirty (fewer near the end)."""
    return _forward(spark, data_dir).select("ticker", "date", "window", F.col("n_values").cast("int"))


FORWARD_HIGH_WINDOW_SQL = PRICES_WITH + ' SELECT ticker, d AS date, "window", CAST(len("window") AS INTEGER) AS n_values FROM fwd'


def forward_high_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variance of each day's forward window, filled zeros included."""
    return _forward(spark, data_dir).select("ticker", "date", "variance")


FORWARD_HIGH_VARIANCE_SQL = PRICES_WITH + " SELECT ticker, d AS date, variance FROM fwd"


def next_day_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every series day: the high 31 calendar days later (NULL past the series end)."""
    return _forward(spark, data_dir).select("ticker", "date", "target")


NEXT_DAY_TARGET_SQL = PRICES_WITH + " SELECT ticker, d AS date, target FROM fwd"


def price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled windows: 31 daily highs from each start day, their variance and the next day's high."""
    return inputs.stored(inputs.windows(spark, data_dir), data_dir, "price_windows")


PRICE_WINDOWS_SQL = PRICES_WITH + " SELECT * FROM windows"


def share_class_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers that several price files map to, with the files and their count of shared valid dates."""
    prices = inputs.prices(spark, data_dir)
    files = prices.select(ticker_from_file_name("file_name").alias("ticker"), "file_name").groupBy("ticker").agg(
        F.array_sort(F.collect_set("file_name")).alias("files")
    )
    per_date = dated_highs(prices).groupBy("ticker", "date").agg(F.count_distinct("file_name").alias("_k"))
    shared = per_date.where(F.col("_k") > 1).groupBy("ticker").agg(F.count(F.lit(1)).alias("n_shared_dates"))
    multi = files.where(F.size("files") >= 2)
    return multi.join(shared, "ticker", "left").select(
        "ticker",
        F.size("files").cast("int").alias("n_files"),
        "files",
        F.coalesce("n_shared_dates", F.lit(0)).cast("int").alias("n_shared_dates"),
    )


SHARE_CLASS_COLLISIONS_SQL = PRICES_WITH + """,
files AS (SELECT ticker, list_sort(list(DISTINCT file_name)) AS files FROM r GROUP BY 1),
shared AS (
  SELECT ticker, count(*) AS n FROM (
    SELECT ticker, d FROM r WHERE d IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT file_name) > 1
  ) GROUP BY 1
)
SELECT f.ticker, CAST(len(f.files) AS INTEGER) AS n_files, f.files, CAST(coalesce(s.n, 0) AS INTEGER) AS n_shared_dates
FROM files f LEFT JOIN shared s ON s.ticker = f.ticker WHERE len(f.files) >= 2"""


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """File dates delivered in two or more rows and how far their usable highs disagree."""
    rows = inputs.prices(spark, data_dir).where(F.col("date").isNotNull()).withColumn("_h", usable("high"))
    counts = rows.groupBy("file_name", "date").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.count_distinct("_h").cast("int").alias("n_distinct_highs"),
        F.min("_h").alias("min_high"),
        F.max("_h").alias("max_high"),
    )
    return counts.where(F.col("n_rows") >= 2)


PRICE_RESTATEMENTS_SQL = """
SELECT file_name, date, CAST(count(*) AS INTEGER) AS n_rows, CAST(count(DISTINCT h) AS INTEGER) AS n_distinct_highs,
       min(h) AS min_high, max(h) AS max_high
FROM (SELECT *, CASE WHEN isnan(high) THEN NULL ELSE high END AS h FROM price_history WHERE date IS NOT NULL)
GROUP BY 1, 2 HAVING count(*) >= 2"""

PRICE_COLUMNS = ["file_name", "date", "open", "high", "low", "close", "adj_close", "volume"]


def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price file: rows and counts of each kind of damage a price job must handle.

    Rows are grouped by full content once (a partial aggregate); the per-file counts
    are weighted sums over those groups.
    """
    groups = inputs.prices(spark, data_dir).groupBy(*PRICE_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    groups = groups.withColumn("_d", parse_price_date("date"))
    c = F.col("c")

    def weighted(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, c).otherwise(F.lit(0)))

    per_file = groups.groupBy("file_name").agg(
        F.sum(c).alias("n_rows"),
        weighted(F.col("_d").isNull()).alias("n_bad_date"),
        weighted(usable("high").isNull()).alias("n_missing_high"),
        F.sum(c - 1).alias("n_exact_repeats"),
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
        weighted(F.col("volume") > 2147483647).alias("n_big_volume"),
    )
    repeated = (
        groups.where(F.col("_d").isNotNull())
        .groupBy("file_name", "_d")
        .agg(F.sum(c).alias("_n"))
        .where(F.col("_n") >= 2)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_repeated_dates"))
    )
    return per_file.join(repeated, "file_name", "left").select(
        "file_name", "n_rows", "n_bad_date", "n_missing_high", "n_exact_repeats",
        F.coalesce("n_repeated_dates", F.lit(0)).alias("n_repeated_dates"),
        "first_date", "last_date", "n_big_volume",
    )


PRICE_QUALITY_REPORT_SQL = PRICES_WITH + r""",
raw AS (
  SELECT p.*, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
  FROM price_history p
),
reps AS (
  SELECT file_name, sum(c - 1) AS n FROM (
    SELECT file_name, date, open, high, low, close, adj_close, volume, count(*) AS c FROM price_history GROUP BY ALL
  ) GROUP BY 1
),
dates AS (SELECT file_name, count(*) AS n FROM (SELECT file_name, d FROM raw WHERE d IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2) GROUP BY 1)
SELECT raw.file_name, count(*) AS n_rows,
       count(*) FILTER (WHERE d IS NULL) AS n_bad_date,
       count(*) FILTER (WHERE high IS NULL OR isnan(high)) AS n_missing_high,
       any_value(reps.n) AS n_exact_repeats,
       coalesce(any_value(dates.n), 0) AS n_repeated_dates,
       min(d) AS first_date, max(d) AS last_date,
       count(*) FILTER (WHERE volume > 2147483647) AS n_big_volume
FROM raw JOIN reps ON reps.file_name = raw.file_name LEFT JOIN dates ON dates.file_name = raw.file_name
GROUP BY raw.file_name"""


def price_reason() -> F.Column:
    """The first rule a raw price row fails, or NULL for a clean row."""
    negative = F.lit(False)
    for c in ("open", "high", "low", "close", "adj_close"):
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return (
        F.when(parse_price_date("date").isNull(), F.lit("bad_date"))
        .when(usable("high").isNull(), F.lit("missing_high"))
        .when(negative, F.lit("negative_price"))
    )


def quarantine_bad_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split price rows into clean rows and quarantined rows with the reason they failed.

    Both parts are written in one pass, as the two partitions of a table under the shared
    folder; the quarantined part is returned as (file_name, raw date text, reason).
    """
    checked = split_by_reason(inputs.prices(spark, data_dir), price_reason(), scratch_path(spark, "price-quarantine"))
    return checked.where("quarantined").select("file_name", "date", "reason")


QUARANTINE_BAD_PRICE_ROWS_SQL = r"""
SELECT file_name, date, reason FROM (
  SELECT file_name, date,
         CASE WHEN NOT coalesce(regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
              WHEN high IS NULL OR isnan(high) THEN 'missing_high'
              WHEN coalesce(open < 0, false) OR coalesce(high < 0, false) OR coalesce(low < 0, false)
                   OR coalesce(close < 0, false) OR coalesce(adj_close < 0, false) THEN 'negative_price'
         END AS reason
  FROM price_history
) WHERE reason IS NOT NULL"""


def merge_daily_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the price rows into a maintained (ticker, date) daily-high table.

    The whole of ``price_history`` arrives here as one batch into a new table under the
    shared folder; ``pricecast.operators.daily`` merges any number of later batches,
    each rewriting only the ticker buckets it touches.
    """
    table = scratch_path(spark, "daily-highs")
    daily.upsert_daily_highs(table, inputs.prices(spark, data_dir))
    return daily.as_report(daily.read_daily_highs(spark, table))


MERGE_DAILY_HIGHS_SQL = PRICES_WITH + """
SELECT ticker, d AS date, max(high) AS high, CAST(count(DISTINCT file_name) AS INTEGER) AS n_files
FROM r WHERE d IS NOT NULL GROUP BY 1, 2"""


def approx_high_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per ticker: usable daily highs counted exactly, median and 90th percentile approximated.

    ``percentile_approx`` at accuracy 10,000 keeps the rank error near 0.01% of the
    values, well inside the 1% allowed.
    """
    highs = series.daily_highs(inputs.prices(spark, data_dir)).where(F.col("high").isNotNull())
    q = highs.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile_approx("high", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("ticker", "n_days", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90"))
