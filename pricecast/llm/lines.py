"""Remove passages of whole lines that already occurred earlier in the corpus.

A window is the shortest run of lines from (or up to) a line that holds ``MIN_WORDS`` words.
Winnowing selects the line with the smallest hash of every window as a fingerprint.  Equal
windows select equal lines, so every repeated passage holds a fingerprint that stands in two
places, and most of a corpus drops out when the fingerprints are grouped.

Around the fingerprints left, matches are extended both ways: the windows that selected them
are compared whole.  Those that start and those that end at a repeated line together cover
exactly the repeated runs of at least ``MIN_WORDS`` words.  Later runs are deleted.

All steps are DataFrame functions over one short row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.llm.documents import saved, set_apart, with_key, word_count

MIN_WORDS = 50
BLANKS = " \t\n\x0b\x0c\r"
_KEY = ["_id", "_copy"]


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line: document key, line number, words and hash (outer blanks ignored)."""
    split = with_key(docs.select("doc_id", "text")).select(*_KEY, F.posexplode(F.split("text", "\n")).alias("line", "_text"))
    rows = split.select(*_KEY, "line", word_count(F.col("_text")).alias("words"), F.xxhash64(F.btrim(F.col("_text"), F.lit(BLANKS))).alias("hash"))
    return rows.repartition(*_KEY).dropDuplicates([*_KEY, "line"])


def _windows(lines: DataFrame, min_words: int, *fields: str) -> DataFrame:
    """Two rows per line with words: the windows that start and that end there.

    ``reach`` is the line at the other end and ``pick`` the selected line: the one with the
    smallest hash, the first of several, with the further ``fields`` of ``lines``.  With
    fields, ``digest`` is the hash of all lines of the window.
    """
    doc = Window.partitionBy(*_KEY)
    sized = lines.where("words > 0").withColumn("end", F.sum("words").over(doc.orderBy("line"))).withColumn("start", F.col("end") - F.col("words"))
    ahead = doc.orderBy("start").rangeBetween(0, min_words - 1)
    behind = doc.orderBy("end").rangeBetween(-(min_words - 1), 0)

    def window(frame, reach, full):
        content = [F.xxhash64(F.collect_list("hash").over(frame)).alias("digest")] if fields else []
        return F.struct(reach("line").over(frame).alias("reach"), F.min(F.struct("hash", "line", *fields)).over(frame).alias("pick"), *content, full.alias("full"))

    both = sized.select(*_KEY, "line", F.array(
        window(ahead, F.max, F.max("end").over(ahead) - F.col("start") >= min_words),
        window(behind, F.min, F.col("end") - F.min("start").over(behind) >= min_words)).alias("both"))
    return both.select(*_KEY, "line", F.explode("both").alias("w")).where("w.full").select(*_KEY, "line", "w.*").drop("full")


def _shared_fingerprints(lines: DataFrame, min_words: int) -> DataFrame:
    """The selected lines (document key, line) whose hash is selected in another place too."""
    selected = _windows(lines, min_words).select(*_KEY, "pick.line", "pick.hash").dropDuplicates([*_KEY, "line"])
    selected = saved(selected, "fingerprints")
    place = F.struct(*_KEY, "line")
    shared = selected.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(F.col("first") != F.col("last"))
    return saved(selected.join(shared, "hash", "left_semi").select(*_KEY, "line"), "shared")


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus n_lines and n_removed.

    The earliest occurrence stays: the smaller doc_id (null first), or the earlier line of
    the same document.  Lines compare without blanks at their ends.  A null text stays null
    with 0 lines.  Rows that repeat doc_id and text are one document delivered twice and get
    the same result.  An empty table gives an empty result; other columns stay as they are,
    whatever their names, but for earlier ones named n_lines and n_removed.
    """
    docs, restore = set_apart(docs, ("doc_id", "text"))
    lines = saved(_lines(docs), "lines")
    shared = _shared_fingerprints(lines, min_words)
    near = lines.join(shared.select(_KEY).distinct(), _KEY, "left_semi").join(shared.withColumn("shared", F.lit(True)), [*_KEY, "line"], "left")
    windows = saved(_windows(near, min_words, "shared").where("pick.shared").select(*_KEY, "line", "reach", F.col("pick.hash").alias("pick"), "digest"), "windows")
    place = F.struct(*_KEY, F.least("line", "reach").alias("from"), F.greatest("line", "reach").alias("to"))
    firsts = windows.groupBy("pick", "digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        F.col("first") != F.col("last")).drop("last")
    repeats = windows.join(firsts, ["pick", "digest"]).where(place != F.col("first"))
    ends = repeats.groupBy(*_KEY, "line").agg(F.max("reach").alias("far"), F.min("reach").alias("near"))
    doc = Window.partitionBy(*_KEY).orderBy("line")
    hit = ends.select(*_KEY).distinct()
    marked = lines.join(hit, _KEY, "left_semi").join(ends, [*_KEY, "line"], "left")
    until = F.max("far").over(doc.rowsBetween(Window.unboundedPreceding, 0))
    since = F.min("near").over(doc.rowsBetween(0, Window.unboundedFollowing))
    stays = ~F.coalesce((until >= F.col("line")) | (since <= F.col("line")), F.lit(False)) | (F.col("words") == 0)
    masks = marked.select(*_KEY, "line", stays.alias("stays")).groupBy(*_KEY).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("line", "stays"))), lambda x: x["stays"]).alias("_mask"))
    masks = saved(masks, "masks")
    text_lines = F.split("text", "\n")
    kept = F.filter(text_lines, lambda x, i: F.col("_mask")[i])
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(text_lines))
    joined = with_key(docs).join(masks.hint("merge"), _KEY, "left")  # masks grow with the corpus
    return restore(joined.select(
        *(F.when(F.col("_mask").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text" else F.col(c) for c in docs.columns),
        n_lines.alias("n_lines"), F.when(F.col("_mask").isNull(), 0).otherwise(F.size(F.filter("_mask", lambda m: ~m))).alias("n_removed")))
