"""Removal of byte strings that occur more than once, against a plain search."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from liveviews.llm.repeated_bytes import longest_reach, without_repeated_bytes


def kept_plainly(texts, window):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[p : p + window] for b in bodies for p in range(len(b) - window + 1))
    kept = []
    for b in bodies:
        gone = set()
        for p in range(len(b) - window + 1):
            if seen[b[p : p + window]] > 1:
                gone.update(range(p, p + window))
        kept.append(bytes(x for p, x in enumerate(b) if p not in gone))
    return kept


def made_up_texts(rnd):
    """Texts made up for the test, of passages, runs and periods that recur."""
    passages = ["".join(rnd.choice("abcé ") for _ in range(rnd.randint(10, 90))) for _ in range(15)]
    passages += ["a" * 70, "ab" * 40, "xyz" * 9]
    texts = [None, "", "a", "é" * 40]
    for _ in range(150):
        parts = rnd.sample(passages, 2) + ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(0, 60)))]
        rnd.shuffle(parts)
        texts.append("".join(parts))
    return texts + texts[20:24]


@pytest.mark.parametrize("most_pieces", [2000, 2])
def test_repeated_bytes_equal_a_plain_search(spark, most_pieces):
    texts = made_up_texts(random.Random(5))
    frame = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int, lang string")
    for window in (24, 50):
        found = {r.doc_id: r for r in without_repeated_bytes(frame, window, most_pieces).collect()}
        assert [bytes(found[i].kept) for i in range(len(texts))] == kept_plainly(texts, window)
        for i, text in enumerate(texts):
            body = (text or "").encode()
            assert found[i].n_bytes == len(body) and found[i].lang == "x"
            spans = [(s.start, s.end) for s in found[i].removed]
            assert len(body) - sum(e - s for s, e in spans) == len(found[i].kept)
            assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_matches_from_samples_equal_plain_ones():
    rnd = random.Random(2)
    texts = [bytes(rnd.choice(b"ab") for _ in range(rnd.randint(1, 40))) for _ in range(12)] + [b"a" * 30]
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    reach = longest_reach(data, offsets, np.zeros(len(texts), dtype=bool))
    suffixes = [(s + p, t[p:]) for s, t in zip(offsets.tolist(), texts) for p in range(len(t))]
    for at, suffix in suffixes:
        best = max(next((n for n, (x, y) in enumerate(zip(suffix, o)) if x != y), min(len(suffix), len(o)))
                   for other, o in suffixes if other != at)
        assert reach[at] - at == best


def test_odd_rows(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(500)) + "".join(chr(97 + i * i * i % 25) for i in range(700))
    rows = [(None, text), (1, text), (1, text), (2, "short"), (2, "short"), (3, None), (4, "z" * 300_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in without_repeated_bytes(frame).collect())
    n = len(text)
    assert found == [(0, n, 0), (1, n, 0), (1, n, 0), (2, 5, 5), (2, 5, 5), (3, 0, 0), (4, 300_000, 0)]
    assert without_repeated_bytes(frame.limit(0)).count() == 0


def test_an_index_holds_few_bytes_for_each_byte_of_text():
    # Random letters, made up for the test; every text stands there twice with another end.
    rnd = np.random.default_rng(1)
    texts = rnd.integers(97, 123, (400, 600), dtype=np.uint8)
    data = np.concatenate([texts, np.roll(texts, 1, axis=1)]).ravel()
    offsets = np.arange(0, len(data) + 1, 600)
    tracemalloc.start()
    try:
        longest_reach(data, offsets, np.zeros(len(offsets) - 1, dtype=bool))
        assert tracemalloc.get_traced_memory()[1] < 110 * len(data)
    finally:
        tracemalloc.stop()
