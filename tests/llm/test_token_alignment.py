import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricecast.llm import token_alignment
from pricecast.llm.token_alignment import align, align_tokenizers, load

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
needs_tokenizers = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="TOKENIZER_DIR names no folder with tokenizers")
# made up for the test: odd white space, control strings, several scripts, a character that neither side can keep apart
TEXTS = ["", None, "a", "  two  spaces\n\n\tand more ", "<|endoftext|> <s> <unk>", "naïve café 東京 \U0001f600", "keeps ▁ apart", "unbelievably 12345 tokenised", "a", "x" * 300]


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_pairs_equal_a_comparison_of_all_tokens(a, b):
    a, b = sorted({*a, 61}), sorted({*b, 61})
    together, other = align(a, b)
    spans = lambda ends: list(zip([0, *ends], ends, strict=False))
    overlaps = {(i, j) for i, (s, e) in enumerate(spans(a)) for j, (t, f) in enumerate(spans(b)) if max(s, t) < min(e, f)}
    assert set(zip(*together.tolist(), strict=True)) == {(i, j) for i, j in overlaps if a[i] == b[j]}
    assert Counter(zip(*np.concatenate([together, other], axis=1).tolist(), strict=True)) == Counter(overlaps)


def brute_force(both, text):
    """Groups as text and all links of one document, token by token."""
    ids = both.encode(text) if text else None
    if ids is None:
        return "", []
    spans = []
    for side, table in zip(ids, (both.bytes_a, both.bytes_b), strict=True):
        ends = np.cumsum([len(table[i]) for i in side]).tolist()
        spans.append(list(zip(side.tolist(), [0, *ends], ends, strict=False)))
    a, b = spans
    cuts = sorted({e for *_, e in a} & {e for *_, e in b})
    within = lambda side, low, high: ",".join(str(i) for i, s, e in side if low <= s and e <= high)
    groups = ";".join(f"{within(a, low, high)}|{within(b, low, high)}" for low, high in zip([0, *cuts], cuts, strict=False))
    return groups, [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]


@needs_tokenizers
@pytest.mark.parametrize("piece", [1 << 16, 4])
def test_documents_equal_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(token_alignment, "PIECE_CHARS", piece)
    both = load(*(open(f, "rb").read() for f in FILES))
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").coalesce(1)
    got = {r["doc_id"]: r for r in align_tokenizers(rows, *FILES, ["doc_id"]).collect()}
    want = [brute_force(both, t) for t in TEXTS]
    count = Counter(pair for _, links in want for pair in links)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    for i, (groups, links) in enumerate(want):
        n_groups = groups.count(";") + 1 if groups else 0
        assert (got[i]["groups"], got[i]["n_groups"], got[i]["n_links"]) == (groups, n_groups, len(links))
        assert got[i]["n_best"] == sum(count[p] == best[p[1]] for p in links)
        assert got[i]["count_sum"] == sum(count[p] for p in links)
    assert got[6]["n_a"] == 0 and got[4]["n_a"] > 0
    assert align_tokenizers(rows.limit(0), *FILES, ["doc_id"]).count() == 0


@needs_tokenizers
def test_cutting_a_long_text_changes_no_token(monkeypatch):
    both = load(*(open(f, "rb").read() for f in FILES))
    text = " ".join(f"word{i} of  a long, long text\nwith {i} lines" for i in range(50))
    whole = both.encode(text)
    monkeypatch.setattr(token_alignment, "PIECE_CHARS", 20)
    assert len(list(token_alignment._pieces(text))) > 20
    assert all((a == b).all() for a, b in zip(whole, both.encode(text), strict=True))
