"""The whole pipeline on small made-up documents, with columns whose names are used inside."""

import os
import random

import pytest

import corpus_pipeline
from pricecast.llm import lines

SCHEMA = "doc_id long, text string, _id string, _mask int, n_removed string, rest int, `a.b` int, source string, lang string"
EXTRA = ("mine", 7, "too", 5, 3)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    shared, leak = prose(1, 60), prose(2, 30)
    near = prose(3, 200).split()
    return {
        **{k: prose(k, 80) for k in range(100, 160)}, 1: f"{prose(4, 30)}\n{shared}", 2: f"{prose(5, 30)}\n{shared}", 3: " ".join(near),
        4: " ".join([*near[:99], "other", *near[100:]]), 5: f"{prose(6, 40)} {leak}", 6: "too short", 7: None, 8: " \n", 9: prose(100, 80)}


def rows(spark, texts):
    return spark.createDataFrame([(k, t, *EXTRA, "s", "en") for k, t in texts.items()], SCHEMA)


def test_every_stage_takes_effect_and_keeps_all_columns(spark, scratch, texts):
    rows(spark, texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, prose(2, 30))], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == {*range(101, 160), 1, 2, 3, 9}
    assert got[2]["text"] == texts[2].split("\n")[0] and got[1]["text"] == texts[1]
    assert all(tuple(r)[2:7] == EXTRA and r["repeats"] == 1 for r in got.values())


def test_every_stage_takes_an_empty_table(spark, scratch):
    spark.createDataFrame([(1, prose(2, 30))], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0


def test_line_dedup_returns_clashing_columns(spark, texts):
    got = {r["doc_id"]: r for r in lines.remove_repeated_lines(rows(spark, texts)).collect()}
    assert got[2]["n_removed"] == 1 and got[2]["_id"] == "mine" and got[2]["_mask"] == 7 and got[2]["a.b"] == 3
