"""Write web pages as WARC archives and read archives back, in parallel and at any size.

An archive is read in pieces cut wherever an empty line and the mark of a record follow each
other.  A page may hold these bytes itself, so a piece is only a candidate: its header tells where the next
record should begin.  Each task follows these offsets through its own part of a file and
reports where its chains leave it.  The few chains of all parts are then joined by pointer
jumping from the start of each file; what no chain from there reaches belongs to the payload
of the record before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.llm.documents import saved
from pricecast.session import broadcast_if_small

MARK = b"WARC/1."
END = "\r\n\r\n"  # closes a header, and a record
SEPARATOR = END + MARK.decode()
MIN_SHARED_BYTES = 100  # smaller payloads are written out each time
CHUNK = 1 << 20  # bytes of an archive in which pieces look for the record around them
_HEADER = re.compile(rb"[01]\r\n(?:(?!\r\n\r\n).)*?\r\nContent-Length:[ \t]*(\d+)[ \t]*(?=\r\n)(?:(?!\r\n\r\n).)*\r\n\r\n", re.S | re.I)
PIECE = "file string, part bigint, at bigint, next bigint, chain bigint, leaves bigint, size bigint, content binary"


def write_pages(pages: DataFrame, path: str, date: str, compression: str = "gzip") -> None:
    """Write a record for each page (page_id, url, html) to the archives of the new folder ``path``.

    Of pages with equal payloads of at least ``MIN_SHARED_BYTES``, the one with the smallest
    page_id is written as a response and the others as revisits that refer to it; rows that
    repeat the smallest page_id are all responses.  Null html is an empty payload, a null url is
    left out, and blanks or line breaks in a url are written as %20.  Each task writes one
    archive; ``date`` is the time of capture, such as 2024-05-01T00:00:00Z.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("id"), "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha2(html, 256).alias("digest"))
    shared = rows.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = saved(shared.where("n > 1").select("digest", "first"), "shared-payloads")
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(http, "html"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"), F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    rows.select(F.concat(header, F.lit(END), block)).write.option("compression", compression).option("lineSep", END).text(path)


def _follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place every piece within its part of a file, and follow the chains of records through it.

    A chain is named by the place of its first record.  At the end of a part come rows without
    ``at``: one for each chain with the place it leads to, and one with the size of the part.
    """
    names = [c.split()[0] for c in PIECE.split(", ")]
    types = [pa.string(), *[pa.int64()] * 6, pa.binary()]
    rows: list[tuple] = []
    current: tuple[str, int] | None = None
    size = 0
    expected: dict[int, int] = {}

    def finish() -> None:
        if current:
            rows.extend((*current, None, None, chain, to, None, None) for to, chain in expected.items())
            rows.append((*current, None, None, None, None, size, None))

    for batch in batches:
        for file, part, content in zip(*(batch[c].to_pylist() for c in ("file", "part", "content")), strict=True):
            if (file, part) != current:
                finish()
                current, size, expected = (file, part), 0, {}
            if not part and not size and content.startswith(MARK):
                content, size = content[len(MARK) :], len(MARK)  # nothing stands before the first record of a file
            at, size = size - len(MARK), size + len(content) + len(SEPARATOR)
            header = _HEADER.match(content)
            to = chain = None
            if header and (part or at >= 0):
                to = at + len(MARK) + header.end() + int(header[1]) + len(END)
                chain = expected.pop(at, at)
                if to in expected:
                    rows.append((file, part, None, None, chain, to, None, None))
                else:
                    expected[to] = chain
            rows.append((file, part, at, to, chain, None, None, content))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types], names=names)
        rows = []
    finish()
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def reached_chains(pieces: DataFrame) -> DataFrame:
    """(file, chain, since): chains of records that can be followed from the start of their file, and where they are entered."""
    ends = saved(pieces.where("leaves is not null").select("file", "chain", F.col("leaves").alias("to")), "chains")
    # only the start of a file and the places where a chain leads can be entered
    places = ends.select("file", F.col("to").alias("at")).union(pieces.where("at = 0").select("file", "at")).distinct()
    entries = pieces.where("chain is not null and at is not null").select("file", "at", "chain").join(places, ["file", "at"])
    entries = saved(entries.join(ends, ["file", "chain"]), "entries")
    reached = saved(entries.where("at = 0").select("file", "at"), "reached")
    jump = entries.select("file", "at", "to")
    n_before, n = 0, reached.count()
    while n > n_before:  # every round doubles the length of the jumps
        further = reached.join(jump, ["file", "at"]).select("file", F.col("to").alias("at")).join(entries.select("file", "at"), ["file", "at"], "left_semi")
        reached = saved(reached.union(further).distinct(), "reached")
        jump = saved(jump.join(jump.select("file", F.col("at").alias("to"), F.col("to").alias("beyond")), ["file", "to"]).select("file", "at", F.col("beyond").alias("to")), "jumps")
        n_before, n = n, reached.count()
    return saved(entries.join(reached, ["file", "at"]).select("file", "chain", F.col("at").alias("since")), "reached-chains")


def _content(c: Column | str) -> Column:
    """Bytes as a string of the same bytes, for functions that only take strings."""
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(file, offset, header, payload): every record of the archives in a folder.

    Archives may be plain or compressed; plain ones are read in parts.  The payload of an HTTP
    record is what follows its HTTP header.  Records follow one another from the start of a
    file; after damage that hides where the next one begins, the rest of that file is not read.
    An empty archive has no records.
    """
    text = spark.read.option("lineSep", SEPARATOR).text(path)
    source = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.col("value").cast("binary").alias("content"))
    pieces = saved(source.mapInArrow(_follow, PIECE), "pieces")
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = saved(pieces.where("size is not null").select("file", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")), "parts")
    moved = [(F.col(c) + F.col("base")).alias(c) for c in ("at", "next", "chain", "leaves")]
    pieces = pieces.where("size is null").join(broadcast_if_small(parts), ["file", "part"]).select("file", *moved, "content")
    reached = broadcast_if_small(reached_chains(pieces))
    found = pieces.where("at is not null").join(reached, ["file", "chain"], "left").withColumn("is_record", F.coalesce(F.col("at") >= F.col("since"), F.lit(False)))
    end = F.col("at") + F.octet_length("content") + len(SEPARATOR)
    whole = found.where(F.col("is_record") & (F.col("next") <= end)).select("file", F.col("at").alias("offset"), "next", "content")

    # a record whose payload holds marks: give it the pieces up to the next record
    cut = found.where(F.col("is_record") & (F.col("next") > end)).select("file", "at", "next")
    chunk = lambda at: F.floor(at / CHUNK)
    around = cut.select("file", F.explode(F.sequence(chunk(F.col("at")), chunk(F.col("next") - 1))).alias("chunk"), F.struct(F.col("at").alias("offset"), "next").alias("record"))
    around = around.select("file", "chunk", F.greatest("record.offset", F.col("chunk") * CHUNK).alias("at"), "record")
    inside = found.where(~F.col("is_record")).select("file", chunk(F.col("at")).alias("chunk"), "at", F.lit(None).cast(around.schema["record"].dataType).alias("record"))
    nearest = Window.partitionBy("file", "chunk").orderBy("at", F.col("record").isNull())
    owned = around.union(inside).select("file", "at", F.col("record").isNull().alias("inner"), F.last("record", ignorenulls=True).over(nearest).alias("record"))
    owned = owned.where("inner and at < record.next").select("file", "at", "record.*").union(cut.select("file", "at", F.col("at").alias("offset"), "next"))
    owned = saved(owned, "split-records")  # few as a rule, which spares the other pieces a shuffle
    joined = pieces.where("at is not null").select("file", "at", "content").join(owned, ["file", "at"]).groupBy("file", "offset", "next").agg(
        F.array_sort(F.collect_list(F.struct("at", "content"))).alias("pieces"))
    joined = joined.select("file", "offset", "next", F.array_join(F.transform("pieces", lambda p: _content(p["content"])), SEPARATOR).cast("binary").alias("content"))

    records = whole.union(joined)
    head = F.substring_index(_content("content"), END, 1)
    size = F.col("next") - F.col("offset") - len(MARK) - F.octet_length(head) - 2 * len(END)
    records = records.select("file", "offset", F.concat(F.lit(MARK.decode()), head).alias("header"),
                             F.col("content").substr(F.octet_length(head) + len(END) + 1, size.cast("int")).alias("block"))
    http = F.octet_length(F.substring_index(_content("block"), END, 1)) + len(END)
    is_http = F.col("header").rlike(r"(?i)\r\nContent-Type:[ \t]*application/http") & (F.octet_length("block") >= http)
    return records.select("file", "offset", "header", F.when(is_http, F.col("block").substr(http + 1, F.octet_length("block"))).otherwise(F.col("block")).alias("payload"))


def field(name: str) -> Column:
    """A field of a record's ``header``; null if it has none."""
    return F.nullif(F.regexp_extract("header", rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def archived_pages(records: DataFrame) -> DataFrame:
    """Page records as page_id, payload_bytes, payload_digest, record_type and refers_to; a revisit has the payload it refers to."""
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1)
    number = lambda c: F.when(page(c) != "", page(c).cast("long"))
    rows = saved(records.select(
        number(field("WARC-Record-ID")).alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        field("WARC-Type").alias("record_type"), number(field("WARC-Refers-To")).alias("refers_to")), "records")
    wanted = rows.where("refers_to is not null").select(F.col("refers_to").alias("page_id")).distinct()
    known = rows.where("record_type = 'response'").join(wanted, "page_id", "left_semi").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.first("payload_bytes").alias("bytes"), F.first("payload_digest").alias("digest"))
    return rows.join(known, "refers_to", "left").select(
        "page_id", F.coalesce("bytes", "payload_bytes").alias("payload_bytes"), F.coalesce("digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to")
