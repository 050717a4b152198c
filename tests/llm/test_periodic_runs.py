"""Stretches of words that repeat themselves, against a plain search."""

import random
from itertools import product

from liveviews.llm.periodic_runs import run_digest, with_periodic_runs


def runs_plainly(words, least_length, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_length, repeats * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapsed_plainly(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_a_plain_search(spark):
    rnd = random.Random(4)
    # Words made up for the test; few different ones, so that periods meet and nest.
    texts = [" ".join(w) for w in product("ab", repeat=7)]
    for _ in range(400):
        parts = []
        for _ in range(rnd.randint(1, 4)):
            unit = [rnd.choice("abc") for _ in range(rnd.randint(1, 9))]
            parts += unit * rnd.randint(1, 7) + unit[: rnd.randint(0, len(unit))]
            parts += [rnd.choice("abcdefgh") for _ in range(rnd.randint(0, 5))]
        texts.append(" ".join(parts))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for least_length, repeats in ((24, 3), (6, 3), (6, 2)):
        for row in with_periodic_runs(frame, least_length, repeats).collect():
            words = texts[row.doc_id].split()
            runs = runs_plainly(words, least_length, repeats)
            assert [(r.start, r.length, r.period) for r in row.runs] == runs, words
            assert row.n_words == len(words) and row.collapsed == collapsed_plainly(words, runs)


def test_odd_rows_and_long_texts(spark):
    line = " ".join(f"w{i}" for i in range(20))
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "x"), (2, " \t\n", "x"), (3, "no\u00a0space " * 60_000, "x")]
    rows += [(4, " ".join(f"{i % 97} {line}" for i in range(3000)), "x"), (5, f"é  {line} {line}\n{line}\té", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted((r.doc_id or 0, r.n_words, [(s.start, s.length, s.period) for s in r.runs]) for r in with_periodic_runs(frame).collect())
    assert found == [
        (0, 0, []), (1, 0, []), (1, 0, []), (2, 0, []),
        (3, 60_000, [(0, 60_000, 1)]), (4, 63_000, [(0, 63_000, 21 * 97)]), (5, 62, [(1, 60, 20)]),
    ]
    digests = {r.doc_id: r for r in run_digest(frame).collect()}
    assert digests[5].exponent_milli == 3000 and digests[5].start == 1 and digests[1].start is None
    assert run_digest(frame.limit(0)).count() == 0
