"""SentencePiece encoding and decoding of whole texts in NumPy batches.

A text is cut where no piece can reach across, that is between two bytes that
stand side by side in no piece, such as a letter and a space. Each distinct
stretch ("word") is encoded once per worker. Words of equal length advance together through a Viterbi lattice: at
each position hashes of the last 1 to 16 characters probe the sorted piece keys,
every piece found is a candidate, and the best one is stored as a backpointer.

For a vocabulary of merges (BPE) the lattice has one path only: two pieces may
stand side by side only if merging their characters by rank never joins them.
Such a pair is checked by undoing both pieces' last merges in turn. The result
equals merging the whole word by rank. Characters without a piece become their
UTF-8 bytes, so decoding restores every text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveviews.llm.tables import read
from liveviews.llm.words import BYTE_BASE, mixed, power_tables, small_batches, span_hashes, text_chunks

SPACE = "▁"  # stands for a space inside pieces
NEVER = 1 << 30
#: Words that a worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 1_000_000
#: Bytes of text encoded at once, unless a single text is longer.
ENCODE_BYTES = 2 << 20
KEY_SHIFT = np.uint64(64 - 19)


def _merged(text: str, rank: dict[str, int]) -> tuple[list[str], tuple[str, str] | None]:
    """Characters merged by rank, leftmost first among equals, and the last merge."""
    parts, last = list(text), None
    while True:
        best = min(
            ((rank.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1)), default=(NEVER, 0)
        )
        if best[0] == NEVER:
            return parts, last
        i = best[1]
        last = (parts[i], parts[i + 1])
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def _text_values(codes: np.ndarray) -> np.ndarray:
    """Running polynomial values of rows of characters, one column more than characters."""
    forward, _ = power_tables(BYTE_BASE, codes.shape[1] + 1)
    total = np.zeros((codes.shape[0], codes.shape[1] + 1), dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * forward[: codes.shape[1]], axis=1, out=total[:, 1:])
    return total


@dataclass
class Vocabulary:
    """Pieces of one model as arrays. The last row stands for any character
    that has no piece."""

    ids: np.ndarray
    value: np.ndarray
    length: np.ndarray
    rank: np.ndarray
    whole: np.ndarray
    left: np.ndarray
    right: np.ndarray
    keys: np.ndarray
    key_piece: np.ndarray
    marks: np.ndarray
    beside: np.ndarray
    byte_ids: np.ndarray
    text: list[bytes]
    memory: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memory": {}}

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a SentencePiece model of the BPE kind with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.vocab_size())
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        names = [model.id_to_piece(i) for i in plain]
        _, order = np.unique([-model.get_score(i) for i in plain], return_inverse=True)
        rank = {name: int(r) for name, r in zip(names, order)}
        at = {name: k for k, name in enumerate(names)}
        missing = len(names)
        left, right = np.full(missing + 1, missing), np.full(missing + 1, missing)
        whole = np.ones(missing + 1, dtype=bool)
        for k, name in enumerate(names):
            if len(name) > 1:
                parts, last = _merged(name, rank)
                whole[k] = len(parts) == 1
                if whole[k]:
                    left[k], right[k] = at.get(last[0], missing), at.get(last[1], missing)
        values = [_text_values(np.frombuffer(n.encode("utf-32-le"), dtype="<u4")[None])[0, -1] for n in names]
        value = np.array([*values, mixed(np.array([1], dtype=np.uint64))[0]], dtype=np.uint64)
        length = np.array([*map(len, names), 1])
        ranks = np.array([*[rank[n] if len(n) > 1 else -1 for n in names], -1])
        keys = mixed(value + length.astype(np.uint64))[:missing]
        key_order = np.argsort(keys)
        marks = np.zeros(1 << 19, dtype=bool)
        marks[keys >> KEY_SHIFT] = True
        shown = dict(zip(plain, names))
        text = [shown.get(i, "").replace(SPACE, " ").encode() for i in every]
        beside = np.zeros((256, 256), dtype=bool)
        beside[:, 0x80:0xC0] = True  # inside a character
        for name in names:
            spelled = list(name.replace(SPACE, " ").encode())
            beside[spelled[:-1], spelled[1:]] = True
        byte_ids = np.zeros(256, dtype=np.int32)
        for i in every:
            if model.is_byte(i):
                byte = int(model.id_to_piece(i)[3:5], 16)
                byte_ids[byte], text[i] = i, bytes([byte])
        return cls(
            np.array([*plain, -1], dtype=np.int32), value, length, ranks, whole, left, right,
            keys[key_order], key_order, marks, beside, byte_ids, text,
        )

    def find(self, value: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """The piece with this polynomial value and length, or -1."""
        key = mixed(value + np.asarray(length).astype(np.uint64))
        found = np.full(len(key), -1)
        likely = np.flatnonzero(self.marks[key >> KEY_SHIFT])  # spares most keys the search
        at = np.minimum(np.searchsorted(self.keys, key[likely]), len(self.keys) - 1)
        hit = self.keys[at] == key[likely]
        found[likely[hit]] = self.key_piece[at[hit]]
        return found

    def stay_apart(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging by rank leaves each pair of adjacent pieces apart."""
        forward, _ = power_tables(BYTE_BASE, 64)
        apart = np.ones(len(before), dtype=bool)
        open_rows = np.arange(len(before))
        a, b = before.copy(), after.copy()
        a_next, b_next = np.full(len(a), NEVER), np.full(len(b), NEVER)
        while len(open_rows):
            joined = self.find(self.value[a] + self.value[b] * forward[self.length[a]], self.length[a] + self.length[b])
            joined_rank = np.where(joined >= 0, np.maximum(self.rank[joined], 0), NEVER)
            joins = (joined_rank < a_next) & (joined_rank <= b_next)
            apart[open_rows[joins]] = False
            undo_b = self.rank[b] >= self.rank[a]
            going = ~joins & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            a_next = np.where(undo_b, a_next, self.rank[a])[going]
            b_next = np.where(undo_b, self.rank[b], b_next)[going]
            a, b = np.where(undo_b, a, self.right[a])[going], np.where(undo_b, self.left[b], b)[going]
            open_rows = open_rows[going]
        return apart

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words, one after the other, and how many each word
        has; a space is a plain space."""
        texts = [w.decode("utf-8", "replace").replace(" ", SPACE) for w in words]
        lengths = np.array([len(t) for t in texts])
        missing, longest = len(self.ids) - 1, int(self.length.max())
        order = np.argsort(lengths, kind="stable")
        found_words, found_ends, found_pieces = [], [], []
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            size = int(lengths[rows[0]])
            codes = np.frombuffer("".join([texts[i] for i in rows.tolist()]).encode("utf-32-le"), "<u4")
            total = np.ascontiguousarray(_text_values(codes.reshape(-1, size)).T)
            _, back = power_tables(BYTE_BASE, size + 1)
            last = np.full((size + 1, len(rows)), -1)
            for end in range(1, size + 1):
                undecided = np.arange(len(rows))
                for length in range(min(end, longest), 0, -1):
                    begin = end - length
                    piece = self.find((total[end][undecided] - total[begin][undecided]) * back[begin], length)
                    if length == 1:
                        piece[piece < 0] = missing
                    likely = np.flatnonzero(piece >= 0)
                    likely = likely[self.whole[piece[likely]]]
                    if begin:
                        likely = likely[self.stay_apart(last[begin][undecided[likely]], piece[likely])]
                    last[end][undecided[likely]] = piece[likely]
                    if len(likely):
                        undecided = np.delete(undecided, likely)
                        if not len(undecided):
                            break
            ends, going = np.full(len(rows), size), np.arange(len(rows))
            while len(going):  # follow the backpointers from the end of each word
                piece = last[ends[going], going]
                found_words.append(rows[going])
                found_ends.append(ends[going])
                found_pieces.append(piece)
                ends[going] -= self.length[piece]
                going = going[ends[going] > 0]
        word, end, piece = np.concatenate(found_words), np.concatenate(found_ends), np.concatenate(found_pieces)
        by_place = np.lexsort((end, word))
        word, end, ids = word[by_place], end[by_place], self.ids[piece[by_place]]
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):  # characters without a piece become their bytes
            spelled = [texts[w][e - 1].encode() for w, e in zip(word[unknown].tolist(), end[unknown].tolist())]
            width = np.ones(len(ids), dtype=np.int64)
            width[unknown] = [len(x) for x in spelled]
            word, ids = np.repeat(word, width), np.repeat(ids, width)
            ids[ids < 0] = self.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        return ids, np.bincount(word, minlength=len(words))

    def _remember(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, names: np.ndarray) -> None:
        """Encode those of the distinct words at hand that this worker has not met."""
        if len(self.memory.get("names", ())) > REMEMBERED_WORDS:
            self.memory.clear()
        none = np.zeros(0, dtype=np.int64)
        known = self.memory.get("names", none.astype(np.uint64))
        new = np.flatnonzero(~np.isin(names, known))
        if not len(new):
            return
        raw = data.tobytes()
        ids, sizes = self.encode_words([raw[i:j] for i, j in zip(start[new].tolist(), end[new].tolist())])
        flat = self.memory.get("flat", none.astype(np.int32))
        begin = np.concatenate([self.memory.get("begin", none), len(flat) + np.cumsum(sizes) - sizes])
        sizes = np.concatenate([self.memory.get("sizes", none), sizes])
        known = np.concatenate([known, names[new]])
        order = np.argsort(known)
        self.memory |= {"names": known[order], "begin": begin[order], "sizes": sizes[order]}
        self.memory["flat"] = np.concatenate([flat, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the texts ``data[offsets[i]:offsets[i + 1]]``, each taken
        as if a space stood before it, and where each text's ids begin."""
        filled = np.diff(offsets) > 0
        shift = np.cumsum(filled)
        data = np.insert(data, offsets[:-1][filled], 32)
        offsets = offsets + np.concatenate([[0], shift])
        begins = np.zeros(len(data), dtype=bool)
        begins[1:] = ~self.beside[data[:-1], data[1:]]
        begins[offsets[:-1][filled]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        names, at, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        self._remember(data, start[at], end[at], names)
        if not len(start):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        where = np.searchsorted(self.memory["names"], names)[which]
        sizes = self.memory["sizes"][where]
        ends = np.cumsum(sizes)
        ids = self.memory["flat"][np.arange(ends[-1]) + np.repeat(self.memory["begin"][where] - ends + sizes, sizes)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(start, offsets)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the texts and their offsets; the inverse of :meth:`encode`."""
        if "text" not in self.memory:
            sizes = np.array([len(t) for t in self.text])
            self.memory["text"] = (np.frombuffer(b"".join(self.text), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes)
        flat, begin, sizes = self.memory["text"]
        size = sizes[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        data = flat[np.arange(ends[-1]) + np.repeat(begin[ids] - ends[:-1], size)]
        offsets = ends[bounds]
        filled = np.diff(offsets) > 0
        keep = np.ones(len(data), dtype=bool)
        keep[offsets[:-1][filled]] = False  # the space before each text
        return data[keep], offsets - np.concatenate([[0], np.cumsum(filled)])


def encoded(documents: DataFrame, model_file: str) -> DataFrame:
    """``documents(doc_id, text)`` to ``(doc_id, pieces, n_pieces, decoded, restored)``.

    ``pieces`` are the model's ids of the whole text, ``decoded`` is the text read
    back from them, and ``restored`` says whether it equals the input. Only a text
    that has the character "▁" itself is not restored: the model takes it for a
    space. An empty text has no pieces; a null text gives nulls and 0 pieces. One
    row per input row; the model is read on the driver and sent to the tasks."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary.value
        for batch in small_batches(batches):
            for row, stop, data, offsets in text_chunks(batch.column("text"), ENCODE_BYTES):
                ids, bounds = pieces.encode(data, offsets)
                back, ends = pieces.decode(ids, bounds)
                lists = pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(ids)).cast(pa.list_(pa.int32()))
                texts = pa.Array.from_buffers(
                    pa.large_binary(), stop - row, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(back)]
                ).cast(pa.binary())
                kept = ["doc_id", "digest", "missing"]
                columns = [batch.column(c).slice(row, stop - row) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, lists, texts], names=[*kept, "pieces", "decoded"])

    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.replace("text", F.lit(SPACE), F.lit(" ")).cast("binary").alias("text"),
        F.xxhash64("text").alias("digest"),
        F.col("text").isNull().alias("missing"),
    )
    schema = "doc_id long, digest long, missing boolean, pieces array<int>, decoded binary"
    decoded = F.when(~F.col("missing"), F.col("decoded").cast("string"))
    return texts.mapInArrow(run, schema).select(
        "doc_id",
        F.when(~F.col("missing"), F.col("pieces")).alias("pieces"),
        F.when(F.col("missing"), 0).otherwise(F.size("pieces")).cast("long").alias("n_pieces"),
        decoded.alias("decoded"),
        (F.xxhash64(decoded) == F.col("digest")).alias("restored"),
    )


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def pieces_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text read back from them."""
    return encoded(read(spark, source_dir, "documents"), default_model())
