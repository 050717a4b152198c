"""Repeated passages, benchmark leaks and model pieces against plain versions."""

import os
import random

import numpy as np
from liveviews.llm.decontamination import covered_words, leaks
from liveviews.llm.pieces import default_model, encoded
from liveviews.llm.substring_dedup import without_repeats


def without_repeats_plainly(texts, window):
    first, kept = {}, {}
    words = {i: (t or "").encode().split() for i, t in texts}
    for i in sorted(words):
        gone = set()
        for p in range(len(words[i]) - window + 1):
            if first.setdefault(tuple(words[i][p : p + window]), i) < i:
                gone.update(range(p, p + window))
        kept[i] = b" ".join(w for p, w in enumerate(words[i]) if p not in gone).decode()
    return kept


def test_repeated_passages_equal_a_plain_search(spark):
    rnd = random.Random(8)
    # Words made up for the test; few different ones, so that runs and periods occur.
    passages = [[rnd.choice("abc") for _ in range(rnd.randint(5, 40))] for _ in range(12)]
    passages += [["a"] * 30, ["a", "b"] * 15]
    texts = [(1, None), (2, ""), (3, "a b c")]
    for i in range(4, 150):
        parts = rnd.sample(passages, 2) + [[rnd.choice("abcdefgh") for _ in range(rnd.randint(0, 30))]]
        rnd.shuffle(parts)
        texts.append((i, " \n".join(w for p in parts for w in p)))
    texts.append((200, texts[10][1]))
    frame = spark.createDataFrame([(i, t, 7, "x") for i, t in texts], "doc_id long, text string, n_words int, lang string")
    for window in (10, 25):
        found = {r.doc_id: r for r in without_repeats(frame, window=window).collect()}
        expected = without_repeats_plainly(texts, window)
        assert {i: r.kept_words or "" for i, r in found.items()} == expected
        assert all(found[i].text == t for i, t in texts if found[i].n_removed == 0)
        assert found[9].lang == "x" and found[9].n_words == len(texts[8][1].split())


def test_rows_without_id_and_empty_tables_keep_their_words(spark):
    text = " ".join(f"w{i}" for i in range(60))
    frame = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(frame).collect()) == [(0, 0), (1, 0), (1, 0), (2, 60)]
    assert without_repeats(frame.limit(0)).count() == 0


def test_leaks_are_found_in_any_order(spark):
    item = "Alpha beta gamma delta epsilon, zeta eta theta iota kappa."
    texts = [
        (1, f"Before. {item} After."),
        (2, "x ZETA eta theta; iota kappa -- alpha beta gamma delta epsilon!"),
        (3, "alpha beta gamma delta epsilon and no more of it"),
        (4, "kappa iota theta eta zeta epsilon delta gamma beta alpha"),
        (5, None),
        (6, ""),
        (None, item),
    ]
    documents = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, item), (8, item), (9, "too short"), (10, None), (11, "a " * 20)], "item_id int, text string")
    found = {r.doc_id: (r.item_ids, r.coverage) for r in leaks(documents, benchmark).collect()}
    assert found == {1: ([7], 1.0), 2: ([7], 1.0)}
    repeated = spark.createDataFrame([(1, "b " + "a " * 30)], "doc_id long, text string")
    assert [r.item_ids for r in leaks(repeated, benchmark).collect()] == [[11]]
    assert leaks(documents.limit(0), benchmark).count() == leaks(documents, benchmark.limit(0)).count() == 0


def test_tiles_do_not_overlap():
    item = np.arange(10, dtype=np.uint64)
    assert covered_words(item, np.array([0, 1, 2, 3, 4, 5, 99, 3, 4, 5, 6, 7, 8, 9], dtype=np.uint64)) == 7
    assert covered_words(np.zeros(12, dtype=np.uint64), np.zeros(6, dtype=np.uint64)) == 6


def covered_plainly(item, text, shortest):
    """The longest free match, the first one among equals, is marked until none is left."""
    item, text, covered = list(item), list(text), 0
    while True:
        best = (shortest - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        size, i, j = best[0], -best[1], -best[2]
        if size < shortest:
            return covered
        item[i : i + size] = text[j : j + size] = [None] * size
        covered += size


def test_tiles_equal_a_plain_search():
    rnd = random.Random(4)
    for _ in range(150):
        letters = rnd.randint(1, 3)
        item, text = ([rnd.randrange(letters) for _ in range(rnd.randint(0, 25))] for _ in range(2))
        found = covered_words(np.array(item, dtype=np.uint64), np.array(text, dtype=np.uint64), 3)
        assert found == covered_plainly(item, text, 3), (item, text)


def test_long_texts_of_one_word_are_tiled():
    assert covered_words(np.zeros(20_000, dtype=np.uint64), np.zeros(300_000, dtype=np.uint64)) == 20_000


def test_leaks_in_any_script(spark):
    items = [(1, "the “quick” brown fox—jumps over…lazy dogs"), (2, "我们今天去公园散步吧"), (3, "วันนี้อากาศดีมาก")]
    texts = [(1, 'So: the "quick" brown fox, jumps over lazy dogs'), (2, "他说：我们今天，去公园散步吧。好"), (3, "x วันนี้อากาศดีมากครับ"), (4, "公园今天散步")]
    documents, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {r.doc_id: r.item_ids for r in leaks(documents, benchmark).collect()} == {1: [1], 2: [2], 3: [3]}


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    rnd = random.Random(2)
    known = [model.id_to_piece(i).replace("▁", " ") for i in range(259, model.vocab_size())]
    texts = ["", " ", "  two  spaces ", "tab\tand\nline\r\n", "🙂 ünïcödé 漢字 \x00", "aaaaaaaaaaaaaaaaaaa", " " * 40, "a▁b"]
    texts += ["".join(rnd.choice(known) for _ in range(rnd.randint(1, 15))) for _ in range(500)]
    texts += ["".join(rnd.choice("abcdeinrst .,=-1") for _ in range(rnd.randint(1, 60))) for _ in range(500)]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, None])], "doc_id long, text string, pieces string")
    found = {r.doc_id: r for r in encoded(frame, default_model()).collect()}
    assert [found[i].pieces for i in range(len(texts))] == model.encode(texts)
    assert all(found[i].decoded == t.replace("▁", " ") and found[i].restored == ("▁" not in t) for i, t in enumerate(texts))
    assert found[len(texts)].pieces is None and found[len(texts)].n_pieces == 0 and found[len(texts)].restored
    assert os.path.exists(default_model())
