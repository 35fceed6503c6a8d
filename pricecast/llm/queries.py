"""The corpus operations as jobs over a data folder: functions of (spark, data_dir)."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm import chat, decontamination, language, lines, mixing, near_duplicates, pages, privacy, quality, repeats, token_alignment, warc, whitening
from pricecast.llm.documents import SMALLEST, read
from pricecast.session import scratch_path


def _doc_id() -> Column:
    return F.when(F.col("_id") != SMALLEST, F.col("_id")).alias("doc_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = privacy.sanitise(read(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, privacy.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted for training, and digests read back from the result."""
    return chat.read_back(chat.format_conversations(turns))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and size of the overlap."""
    found = decontamination.find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(_doc_id(), "item_id", "start_word", "n_words", "n_matched")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.judge_quality(read(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated from an earlier place, and a digest of the rest."""
    return repeats.remove_repeats(read(spark, data_dir, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to, and its number of links."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents")).select(_doc_id(), "class_id", "n_links")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with passages cut that already stood in an earlier one."""
    return lines.remove_repeated_lines(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
    network = language.fit_languages(docs.where(~F.col("held_out")))
    return language.identify_language(docs, network, ["doc_id", "held_out"])


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coordinates of every embedding on the 32 principal components, each with variance 1."""
    return whitening.whiten(read(spark, data_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers, found in the folder TOKENIZER_DIR, match in every document."""
    byte_level, sentence_pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align_tokenizers(read(spark, data_dir, "documents"), byte_level, sentence_pieces, ["doc_id"], digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages, written as WARC archives to the shared folder and read back from them."""
    path = scratch_path(spark, "archives")
    warc.write_pages(read(spark, data_dir, "pages"), path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.archived_pages(warc.read_archives(spark, path))
