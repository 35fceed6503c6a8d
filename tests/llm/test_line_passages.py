"""Repeated passages of lines, compared with a search through all runs of lines."""

import random

from pricecast.llm.lines import remove_repeated_lines

MIN_WORDS = 6


def _expected(docs):
    """Remaining text of each document: every run of lines that is long enough is looked up among all earlier ones."""
    seen, removed = {}, set()
    for doc_id, text in docs:
        full = [(at, line.strip()) for at, line in enumerate(text.split("\n")) if line.strip()]
        for low in range(len(full)):
            for high in range(low + 1, len(full) + 1):
                run = full[low:high]
                content = tuple(line for _, line in run)
                if len(" ".join(content).split()) >= MIN_WORDS and seen.setdefault(content, (doc_id, low)) != (doc_id, low):
                    removed |= {(doc_id, at) for at, _ in run}
    return {doc_id: "\n".join(line for at, line in enumerate(text.split("\n")) if (doc_id, at) not in removed) for doc_id, text in docs}


def test_passages_equal_a_search_through_all_runs(spark):
    chance = random.Random(5)
    # made-up lines of one to seven words; few different ones, so that runs of all kinds repeat and overlap
    pool = ["", "  ", "a", "b b", " a", "c c c", "d d d d", "e e e e e e e", "f f", "g"]
    docs = [(n, "\n".join(chance.choice(pool) for _ in range(chance.randint(1, 14)))) for n in range(120)]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), MIN_WORDS).collect()}
    assert found == _expected(docs)


def test_a_common_line_alone_is_no_passage(spark):
    # made-up texts: the common line may be a fingerprint of all, but what surrounds it differs
    docs = [(n, f"start {n} of this text\nthe common line\nend {n} of this text") for n in range(50)]
    found = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), MIN_WORDS).collect()
    assert sorted((r["doc_id"], r["text"], r["n_removed"]) for r in found) == [(n, text, 0) for n, text in docs]
