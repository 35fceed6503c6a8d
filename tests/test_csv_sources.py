import csv
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricecast.plans import stages
from pricecast.sources import csv_files, load
from pricecast.sources.feeds import FEEDS, read_news_csv
from pricecast.sources.prices import read_prices_csv, union_series


def test_news_csv_keeps_quoted_commas_and_doubled_quotes(spark, scratch):
    path = os.path.join(scratch, "news.csv")
    # made-up feed rows for the test
    rows = [
        ["0", 'ABC says "record" quarter, shares jump', "http://x.example/a", "Desk", "2019-05-14 09:32:00-04:00", "ABC"],
        ["1", "Ærø Ltd., cuts guidance", "", "Desk", "N/A", "ABC"],
        ["2", "", "http://x.example/c", "", "2019-05-14", "abc "],
    ]
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_NONNUMERIC)
        w.writerow(["index", "headline", "url", "publisher", "timestamp", "ticker"])
        w.writerows(rows)
    got = read_news_csv(spark, path).orderBy("index").collect()
    assert [r.headline for r in got] == [rows[0][1], rows[1][1], ""]
    assert [r.ticker for r in got] == ["ABC", "ABC", "abc "]
    assert got[1].timestamp == "N/A"


def test_price_csv_files_carry_their_names_and_null_bad_fields(spark, scratch):
    header = "Date,Open,High,Low,Close,Adj Close,Volume\n"
    # made-up price files for the test
    files = {
        "ABC.csv": "2019-01-02,1,2,0.5,1.5,1.5,100\n2019-01-03,1,n/a,0.5,1.5,1.5,3000000000\n",
        "ABC.B.csv": "2019-01-02,1,2.5,0.5,1.5,1.5,100\n",
        "XYZ.csv": "2019/01/02,1,2,0.5,1.5,1.5,100\n",
    }
    for name, body in files.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(header + body)
    df = read_prices_csv(spark, [os.path.join(scratch, n) for n in files])
    got = sorted((r.file_name, r.date, r.high, r.volume) for r in df.collect())
    assert got == [
        ("ABC.B.csv", "2019-01-02", 2.5, 100),
        ("ABC.csv", "2019-01-02", 2.0, 100),
        ("ABC.csv", "2019-01-03", None, 3000000000),
        ("XYZ.csv", "2019/01/02", 2.0, 100),
    ]


def test_every_text_survives_a_file(spark, scratch):
    # made-up texts for the test
    texts = [None, "", " ", " a ", "\tb", 'say "so", twice', '"', '""', "\\", 'ends \\"', "one\ntwo", "one\r\ntwo", "one\rtwo", "#no comment", "null", "NaN"]
    rows = [(t, u) for t in texts for u in texts]
    df = spark.createDataFrame(rows, "a string, b string")
    csv_files.write_csv(df.repartition(3), os.path.join(scratch, "texts"))
    assert Counter(map(tuple, csv_files.read_csv(spark, os.path.join(scratch, "texts"), df.schema).collect())) == Counter(rows)


def test_named_files_carry_their_names(spark, scratch):
    rows = [("A.csv", "2019-01-02", 1.5), ("A.csv", "2019-01-03", None), ("A.B.csv", "", 2.5), ("a +b%.csv", None, 3.5)]
    df = spark.createDataFrame([(f, d, None, h, None, None, None, None) for f, d, h in rows],
                               "file_name string, date string, open double, high double, low double, close double, adjClose double, volume long")
    csv_files.write_named_csv(df, os.path.join(scratch, "prices"), "file_name")
    assert {f for f in os.listdir(os.path.join(scratch, "prices")) if f[0] not in "._"} == {f for f, *_ in rows}
    got = read_prices_csv(spark, os.path.join(scratch, "prices")).select("file_name", "date", "high").collect()
    assert Counter(map(tuple, got)) == Counter(rows)
    for name in (None, "", "..", "a/b.csv"):
        with pytest.raises(ValueError, match="no file can be named"):
            csv_files.write_named_csv(df.withColumn("file_name", F.lit(name).cast("string")), os.path.join(scratch, "none"), "file_name")
    assert not os.path.exists(os.path.join(scratch, "none"))


def test_a_run_from_csv_files_gives_the_same_examples_however_they_are_split(spark, scratch, data_root):
    data = os.path.join(data_root, "sf0.001")
    prices = os.path.join(scratch, "prices")
    csv_files.write_named_csv(load(spark, data, "price_history"), prices, "file_name")
    cols = ["ticker", "start_date", "target_price_7d", "news_sentiment_5d", "news_confidence_5d"]
    rows = lambda work: Counter(tuple(map(str, r)) for r in stages.examples_table(spark, os.path.join(scratch, work)).select(*cols).collect())
    for n in (1, 5):
        for table in FEEDS.values():
            csv_files.write_csv(load(spark, data, table).repartition(n), os.path.join(scratch, f"{table}-{n}"))
        feeds = [read_news_csv(spark, os.path.join(scratch, f"{table}-{n}")) for table in FEEDS.values()]
        raw = stages.Inputs.from_csv(feeds, read_prices_csv(spark, prices), load(spark, data, "watchlist"), load(spark, data, "sentiment_terms"))
        stages.run_stages(spark, raw, os.path.join(scratch, f"csv-{n}"))
    stages.run_stages(spark, data, os.path.join(scratch, "tables"))
    assert rows("csv-1") == rows("csv-5") == rows("tables") != Counter()


def test_series_stack_by_column_name(spark):
    one = spark.createDataFrame([("A.csv", "2019-01-02", 1.5)], "file_name string, date string, high double")
    other = spark.createDataFrame([(2.5, "B.csv", "2019-01-02"), (2.5, "B.csv", "2019-01-02")], "high double, file_name string, date string")
    assert sorted(map(tuple, union_series(one, other).collect())) == [("A.csv", "2019-01-02", 1.5), *[("B.csv", "2019-01-02", 2.5)] * 2]


def test_header_only_and_all_junk_price_files_give_no_windows(spark, scratch):
    from pricecast.operators import series

    header = "Date,Open,High,Low,Close,Adj Close,Volume\n"
    # made-up price files for the test
    with open(os.path.join(scratch, "EMPTY.csv"), "w") as fh:
        fh.write(header)
    with open(os.path.join(scratch, "JUNK.csv"), "w") as fh:
        fh.write(header + "2019/01/02,1,2,0.5,1.5,1.5,100\nn/a,1,2,0.5,1.5,1.5,100\n")
    prices = read_prices_csv(spark, [os.path.join(scratch, "EMPTY.csv"), os.path.join(scratch, "JUNK.csv")])
    assert prices.count() == 2
    assert series.date_bounds(prices).count() == 0
    assert series.price_windows(prices).count() == 0
