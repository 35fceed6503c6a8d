"""Shared pieces of the DuckDB reference SQL used to check the jobs.

Each job's reference SQL runs over views named after the tables of a data folder.
These fragments state the feed union, the publication-time parser and the term-list
scorer once; the job modules assemble them into top-level ``*_SQL`` constants.
"""

# The timestamp grammar, as in pricecast.functions.parsing.TIMESTAMP_PATTERN.
TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}(?:\.\d+)?))?(Z|[+-]\d{2}:\d{2})?$"

FEEDS = """
feeds AS (
  SELECT 'analyst' AS feed, "index", headline, url, publisher, "timestamp", ticker FROM analyst_ratings
  UNION ALL
  SELECT 'partner' AS feed, "index", headline, url, publisher, "timestamp", ticker FROM partner_headlines
)"""

# Distinct timestamp texts of ``feeds`` with their parsed instant (UTC, naive).
STAMPS = (
    r"""
stamps AS (
  SELECT txt,
         CASE WHEN regexp_full_match(s, '{P}') AND base IS NOT NULL AND hh < 24 AND mi < 60 AND ss < 60
                   AND oh <= 18 AND om <= 59
              THEN base + to_microseconds(CAST(hh AS BIGINT) * 3600000000 + CAST(mi AS BIGINT) * 60000000
                                          + CAST(round(ss * 1000000) AS BIGINT))
                        - to_minutes(CAST(osign * (oh * 60 + om) AS BIGINT))
         END AS ts
  FROM (
    SELECT txt, s,
           try_strptime(m.y || '-' || m.mo || '-' || m.d, '%Y-%m-%d') AS base,
           coalesce(TRY_CAST(NULLIF(m.h, '') AS INTEGER), 0) AS hh,
           coalesce(TRY_CAST(NULLIF(m.mi, '') AS INTEGER), 0) AS mi,
           coalesce(TRY_CAST(NULLIF(substr(m.s, 1, 9), '') AS DOUBLE), 0) AS ss,
           CASE WHEN m.z IN ('', 'Z') THEN 0 ELSE TRY_CAST(substr(m.z, 2, 2) AS INTEGER) END AS oh,
           CASE WHEN m.z IN ('', 'Z') THEN 0 ELSE TRY_CAST(substr(m.z, 5, 2) AS INTEGER) END AS om,
           CASE WHEN substr(m.z, 1, 1) = '-' THEN -1 ELSE 1 END AS osign
    FROM (
      SELECT txt, s, regexp_extract(s, '{P}', ['y', 'mo', 'd', 'h', 'mi', 's', 'z']) AS m
      FROM (SELECT DISTINCT "timestamp" AS txt, regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS s
            FROM feeds WHERE "timestamp" IS NOT NULL)
    )
  )
)"""
).replace("{P}", TS_PATTERN)

# Feed rows with ``ts`` (parsed) and ``day`` (its UTC date).
TIMED = """
timed AS (
  SELECT f.*, s.ts, CAST(s.ts AS DATE) AS day
  FROM feeds f LEFT JOIN stamps s ON s.txt = f."timestamp"
)"""

WATCHED = """
watched AS (SELECT * FROM timed WHERE ticker IN (SELECT ticker FROM watchlist))"""


def term_scores(source: str) -> str:
    """CTEs ``heads`` and ``scores`` (headline, pos, neg) over the headlines of ``source``."""
    return rf"""
heads AS (SELECT DISTINCT headline FROM {source} WHERE headline IS NOT NULL),
toks AS (SELECT headline, unnest(regexp_split_to_array(lower(headline), '[^\p{{L}}]+')) AS w FROM heads),
hits AS (
  SELECT t.headline,
         sum(CASE WHEN st.polarity = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN st.polarity = -1 THEN 1 ELSE 0 END) AS neg
  FROM toks t JOIN sentiment_terms st ON st.term = t.w GROUP BY t.headline
),
scores AS (
  SELECT h.headline, coalesce(hits.pos, 0) AS pos, coalesce(hits.neg, 0) AS neg
  FROM heads h LEFT JOIN hits ON hits.headline = h.headline
)"""


SCORED = (
    "WITH "
    + ",".join([FEEDS, STAMPS, TIMED, WATCHED, term_scores("watched")])
    + """,
scored AS (
  SELECT w.headline, w.ts AS "timestamp", w.ticker, w.day, w.feed,
         CASE WHEN w.headline IS NULL THEN 0.0 ELSE (1.0 + abs(s.pos - s.neg)) / (2.0 + s.pos + s.neg) END AS sentiment_score,
         CASE WHEN w.headline IS NULL THEN 0 ELSE CAST(sign(s.pos - s.neg) AS INTEGER) END AS sentiment_label
  FROM watched w LEFT JOIN scores s ON s.headline = w.headline
)"""
)
"""A WITH prefix ending in CTE ``scored``: the scored watchlist headline rows (plus day)."""
