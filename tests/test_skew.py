"""A hot ticker and day: the per-day top ten and counts stay exact when one key dominates."""

import datetime as dt

from pricecast.operators import news

UTC = dt.timezone.utc


def test_hot_day_keeps_its_oldest_ten_and_exact_count(spark):
    # made-up scored rows for the test: one day holds thousands of headlines, many of
    # them exact copies, next to a few ordinary days
    base = dt.datetime(2024, 3, 4, 0, 0, tzinfo=UTC)
    rows = []
    for i in range(6000):
        t = base + dt.timedelta(seconds=(i * 37) % 50000)
        rows.append((f"hot {i % 700}", t, "HOT", 0.5 + (i % 7) / 100, (i % 3) - 1))
    rows += [("hot 1", base + dt.timedelta(seconds=37), "HOT", 0.51, 0)] * 500
    rows += [(None, base + dt.timedelta(seconds=37), "HOT", 0.0, 0)]
    rows += [(f"calm {i}", base + dt.timedelta(days=i), "CALM", 0.6, 1) for i in range(3)]
    df = spark.createDataFrame(
        rows, "headline string, timestamp timestamp, ticker string, sentiment_score double, sentiment_label int"
    ).repartition(16)

    got = {(r.ticker, r.day): r for r in news.day_items(df, news.NEWS_SLOTS).collect()}

    hot = [r for r in rows if r[2] == "HOT" and r[1].date() == base.date()]
    order = sorted(hot, key=lambda r: (r[1], r[0] is not None, r[0] or ""))
    want = [(r[1], r[0], r[4], r[3]) for r in order[:10]]
    day = got[("HOT", base.date())]
    assert day.n_headlines == len(hot)
    assert [(x.timestamp.astimezone(UTC), x.headline, x.polarity, x.score) for x in day.items] == want
    assert sum(1 for k in got if k[0] == "CALM") == 3
