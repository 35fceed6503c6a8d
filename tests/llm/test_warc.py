import gzip
import hashlib
import random
from pathlib import Path

import pytest

from pricecast.llm import warc

DATE = "2024-01-01T00:00:00Z"
# made up for the test: a record that stands inside a page
INNER = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: %d\r\n\r\n"


def made_up_pages():
    """Pages that hold marks, whole records and records of false length, plus copies, short, empty and null ones."""
    rng = random.Random(3)
    text = lambda: "".join(rng.choice("abc é\r\n") for _ in range(rng.randint(0, 1500)))
    bodies = []
    for _ in range(25):
        body = text()
        bodies += [INNER % rng.randint(0, 4000) + body, body + "\r\n\r\nWARC/1." * 9 + body, INNER % 10 + "0123456789\r\n\r\n",
                   "x" * 50 + INNER % len(body.encode()) + body, (INNER % 3 + "abc") * 100, body]
    return [*enumerate([*bodies, *bodies[:10], "short", "short", "", None])]


def expected(pages):
    payload = {i: (html or "").encode() for i, html in pages}
    first = {}
    for i, p in payload.items():
        first[p] = min(i, first.get(p, i)) if len(p) >= 100 else None
    refers = {i: first[p] if first[p] not in (None, i) else None for i, p in payload.items()}
    return {i: (len(p), hashlib.sha256(p).hexdigest(), "response" if refers[i] is None else "revisit", refers[i]) for i, p in payload.items()}


@pytest.mark.parametrize(("compression", "part_bytes"), [("gzip", "128m"), ("none", "128m"), ("none", "20011"), ("none", "1501")])
def test_pages_survive_a_round_trip(spark, scratch, compression, part_bytes):
    pages = made_up_pages()
    table = spark.createDataFrame([(i, f"http://a.example/WARC/1.1/\n{i}", h, "x") for i, h in pages], "page_id long, url string, html string, content string")
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]
    try:
        for name, value in zip(names, (part_bytes, "1"), strict=True):
            spark.conf.set(name, value)
        warc.write_pages(table.repartition(3), f"{scratch}/archives", DATE, compression)
        got = warc.archived_pages(warc.read_archives(spark, f"{scratch}/archives")).collect()
    finally:
        for name, value in zip(names, before, strict=True):
            spark.conf.set(name, value)
    assert len(got) == len(pages)
    assert {r["page_id"]: tuple(r)[1:] for r in got} == expected(pages)


def test_records_of_other_kinds_and_what_follows_damage(spark, scratch):
    record = lambda kind, body: f"WARC/1.0\r\nwarc-type: {kind}\r\ncontent-length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"
    Path(scratch, "a.warc.gz").write_bytes(gzip.compress(record("warcinfo", b"made by hand")) + gzip.compress(record("resource", b"\xff\x00\xfe")))
    Path(scratch, "b.warc").write_bytes(record("resource", b"kept") + b"damage" + record("resource", b"lost"))
    Path(scratch, "c.warc").write_bytes(b"")
    got = warc.read_archives(spark, scratch).orderBy("file", "offset").collect()
    assert [bytes(r["payload"]) for r in got] == [b"made by hand", b"\xff\x00\xfe", b"kept"]
    assert [r["offset"] for r in got] == [0, len(record("warcinfo", b"made by hand")), 0]


def test_no_pages(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_pages(none, f"{scratch}/archives", DATE)
    assert warc.archived_pages(warc.read_archives(spark, f"{scratch}/archives")).count() == 0
