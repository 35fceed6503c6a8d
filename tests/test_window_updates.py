"""Windows kept current day by day equal windows built from all rows."""

import datetime as dt
import random
from collections import Counter

from pricecast.operators import series

SCHEMA = "ticker string, date date, high double"


def test_changed_days_reach_exactly_the_windows_they_alter(spark):
    rng = random.Random(8)
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=k) for k in range(150)]
    final = {(t, d): rng.choice([None, 0.0, float(rng.randint(1, 99))]) for t in "AB" for d in rng.sample(days, 90)}
    # late, early, restated and appended days, with gaps longer than a window between some
    steps = [[k for k in final if k[1] < days[20] or k[1] > days[100]], [k for k in final if days[40] < k[1]], list(final)[:30], list(final)]
    build = lambda rows: series.label_windows(series.forward_windows(series.fill_calendar_gaps(rows)))
    windows, known = {}, {}
    for n, step in enumerate(steps):
        known |= {k: final[k] if n == 3 else float(n + 1) for k in step}
        daily = spark.createDataFrame([(*k, v) for k, v in known.items()], SCHEMA)
        starts = series.changed_window_starts(daily, spark.createDataFrame(step, "ticker string, date date"))
        altered = {tuple(r) for r in starts.collect()}
        windows = {k: v for k, v in windows.items() if k not in altered}
        windows |= {(r["ticker"], r["start_date"]): tuple(map(str, r)) for r in series.windows_at(daily, starts).select(build(daily).columns).collect()}
        assert Counter(windows.values()) == Counter(tuple(map(str, r)) for r in build(daily).collect())


def test_a_late_row_concerns_32_windows(spark):
    daily = spark.createDataFrame([("A", dt.date(2019, 1, 1) + dt.timedelta(days=k), 1.0) for k in range(200)], SCHEMA)
    late = spark.createDataFrame([("A", dt.date(2019, 4, 1))], "ticker string, date date")
    assert series.changed_window_starts(daily, late).count() == 32
