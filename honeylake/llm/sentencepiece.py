"""SentencePiece encoding and decoding for byte-pair models, on whole batches.

Ids equal those of the SentencePiece library. A text is cut wherever no piece of
the model spans two neighbouring bytes, and each distinct word is encoded once
and remembered. Words of equal length advance together through a Viterbi table: for every
end position, the hashes of the substrings that end there are looked up among the
sorted keys of the pieces, and the best candidate is kept with a pointer back.

The score of a candidate says whether the model's merges would leave it beside the
last piece of the text before it. A merge across the border happens if it comes
earlier than the merges that hide either of its sides inside a longer piece. Only
one candidate passes, since a byte-pair model has one encoding per text. Words with
several spaces in a row are merged step by step, because such merges tie.

Characters without a piece become byte pieces. So does a literal U+2581, which the
library would read as a space: decoding always returns the text that was encoded.
Null texts have null ids; empty texts have none.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeylake.llm.spans import BYTE_VALUES, mixed, pieces, powers, span_hashes, text_buffer

MODEL_FILE = "piece_bpe_32k.model"
_FILTER_BITS = 20
_PAIR_BITS = 21
_NEVER = np.int64(1) << 60


# Bytes of text, and of new words in it, that a worker encodes at once.
TEXT_BYTES, WORD_BYTES = 4_000_000, 400_000
# Encoded words that a worker remembers at most, about 80 MB; then it starts anew.
REMEMBERED_WORDS = 2_000_000


@dataclass
class WordTable:
    """Words encoded before: sorted hashes, and where the ids of each word stand."""
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    place: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    count: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))

    def lacking(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.arange(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.flatnonzero(self.keys[at] != keys)

    def add(self, keys: np.ndarray, place: np.ndarray, count: np.ndarray, ids: np.ndarray) -> None:
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.place = np.insert(self.place, at, place + len(self.ids))
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])


@dataclass
class PieceModel:
    texts: list[bytes]          # bytes of each id as decoded; a space for its mark
    keys: np.ndarray            # sorted hashes of the pieces
    ids: np.ndarray             # id of each key
    seen: np.ndarray            # which leading bits of hashes occur, to skip most lookups
    rank: np.ndarray            # order of the merge that makes a piece
    left: np.ndarray            # pieces merged last, -1 for characters
    right: np.ndarray
    raw: np.ndarray             # running-sum hash of each piece
    size: np.ndarray            # bytes of each piece
    lengths: list[int]          # lengths that occur, longest first
    inside: np.ndarray          # byte pairs that occur within a piece
    bytes_: np.ndarray          # id of each byte piece
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    words: WordTable = field(default_factory=lambda: WordTable())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of hashed byte strings, -1 where there is no such piece."""
        out = np.full(hashes.shape, -1, np.int64)
        maybe = np.flatnonzero(self.seen[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)].ravel())
        wanted = hashes.ravel()[maybe]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        out.ravel()[maybe] = np.where(self.keys[at] == wanted, self.ids[at], -1)
        return out


def merge_steps(text: bytes, ids: dict[bytes, int], rank: np.ndarray) -> list[tuple[bytes, tuple]]:
    """Merge the characters of a text, best pair first, the left one on ties.

    Returns the resulting parts, each with the two parts merged last.
    """
    parts: list = [(c.encode("utf-8", "surrogateescape"), ()) for c in text.decode("utf-8", "surrogateescape")]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    queue: list = []

    def offer(i: int) -> None:
        j = after[i] if i >= 0 else len(parts)
        if j < len(parts):
            both = parts[i][0] + parts[j][0]
            if both in ids:
                heapq.heappush(queue, (rank[ids[both]], i, both, parts[i][0]))

    for i in range(len(parts)):
        offer(i)
    while queue:
        _, i, both, own = heapq.heappop(queue)
        if parts[i] is None or parts[i][0] != own or after[i] >= len(parts):
            continue
        j = after[i]
        if own + parts[j][0] != both:
            continue
        parts[i], parts[j] = (both, (own, parts[j][0])), None
        after[i] = after[j]
        if after[j] < len(parts):
            before[after[j]] = i
        offer(i)
        offer(before[i])
    return [p for p in parts if p is not None]


def load_pieces(path: str | None = None) -> PieceModel:
    """Read a byte-pair model with byte pieces; by default the one in TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor
    processor = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    count = processor.get_piece_size()
    byte_ids, texts, normal = np.zeros(256, np.int64), [], []
    for i in range(count):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            byte_ids[int(piece[3:-1], 16)] = i
            texts.append(bytes([int(piece[3:-1], 16)]))
        elif processor.is_control(i) or processor.is_unknown(i):
            texts.append(b"")
        else:
            texts.append(piece.replace("▁", " ").encode())
            normal.append(i)
    scores = np.array([processor.get_score(i) for i in range(count)])
    rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
    ids = {texts[i]: i for i in normal}
    left, right = np.full(count, -1), np.full(count, -1)
    reachable = []
    for i in normal:
        made = merge_steps(texts[i], ids, rank)
        if len(made) == 1:
            reachable.append(i)
            if made[0][1]:
                left[i], right[i] = (ids[p] for p in made[0][1])
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    size = np.diff(ends, prepend=0)
    up, down = powers(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:len(data)])])
    # Relative to its own start, a piece's first byte has the first power of the factor.
    raw = (total[ends] - total[ends - size]) * np.where(ends - size > 0, down[ends - size - 1], np.uint64(1))
    reachable = np.array(reachable)
    keys = mixed(raw[reachable])
    order = np.argsort(keys)
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[(keys >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
    inside = np.zeros((256, 256), bool)
    for i in normal:
        t = np.frombuffer(texts[i], np.uint8)
        inside[t[:-1], t[1:]] = True
    return PieceModel(texts, keys[order], reachable[order], seen, rank, left, right, raw, size,
                      sorted({int(n) for n in size[reachable]}, reverse=True), inside, byte_ids)


def _stays_apart(m: PieceModel, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``_judge_border`` with a memory of the pairs judged last."""
    if not len(m.pairs):
        m.pairs = np.zeros(1 << _PAIR_BITS, np.int64)
    pair = (a << 32) + (b << 1)
    slot = ((pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)
    held = m.pairs[slot]
    new = np.flatnonzero(held >> 1 != pair >> 1)
    if len(new):
        held[new] = pair[new] + _judge_border(m, a[new], b[new])
        m.pairs[slot[new]] = held[new]
    return (held & 1).astype(bool)


def _judge_border(m: PieceModel, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the model keeps piece b beside piece a, without a merge across the border."""
    up = np.concatenate([np.ones(1, np.uint64), powers(1)[0][:int(m.size.max())]])
    apart = np.ones(len(a), bool)
    u, hidden_u, open_u = a, np.full(len(a), _NEVER), np.arange(len(a))
    while len(open_u):
        v, hidden_v, now = b[open_u], np.full(len(open_u), _NEVER), np.arange(len(open_u))
        while len(now):
            own = u[now]
            merged = m.find(mixed(m.raw[own] + m.raw[v] * up[m.size[own]]))
            r = np.where(merged >= 0, m.rank[merged], _NEVER)
            apart[open_u[now[(r < hidden_u[now]) & (r <= hidden_v) & (merged >= 0)]]] = False
            hidden_v, v = m.rank[v], m.left[v]
            on = (v >= 0) & apart[open_u[now]]
            v, hidden_v, now = v[on], hidden_v[on], now[on]
        hidden_u, u = m.rank[u], m.right[u]
        on = (u >= 0) & apart[open_u]
        u, hidden_u, open_u = u[on], hidden_u[on], open_u[on]
    return apart


def _viterbi(m: PieceModel, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode words of equal length (words x bytes): all ids in a row, and ids per word."""
    words, n = letters.shape
    up, down = powers(n + 1)
    total = np.zeros((words, n + 1), np.uint64)
    np.cumsum(BYTE_VALUES[letters] * up[:n], axis=1, out=total[:, 1:])
    shift = np.concatenate([np.ones(1, np.uint64), down[:n]])
    hits = {size: m.find(mixed((total[:, size:] - total[:, :n + 1 - size]) * shift[:n + 1 - size]))
            for size in m.lengths if size <= n}
    # A byte piece stands for a byte of a character that has no piece of its own.
    covered = np.zeros((words, n), bool)
    for size in (k for k in (1, 2, 3, 4) if k in hits):
        lead = letters[:, :n + 1 - size]
        width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0).astype(int)
        single = (hits[size] >= 0) & (width == size)
        for k in range(size):
            covered[:, k:n + 1 - size + k] |= single
    last = np.full((words, n + 1), -1, np.int64)
    back = np.zeros((words, n + 1), np.int32)
    for end in range(1, n + 1):
        best = np.full(words, -1, np.int64)
        for size in (k for k in m.lengths if k <= end and k in hits):
            piece = hits[size][:, end - size]
            rows = np.flatnonzero((piece >= 0) & (best < 1) & ((end == size) | (last[:, end - size] >= 0)))
            if len(rows):
                score = np.ones(len(rows), np.int64)
                if end > size:
                    score = _stays_apart(m, last[rows, end - size], piece[rows]).astype(np.int64)
                better = score > np.maximum(best[rows], 0)
                rows = rows[better]
                best[rows], last[rows, end], back[rows, end] = 1, piece[rows], size
        rows = np.flatnonzero((best < 1) & ~covered[:, end - 1] & ((end == 1) | (last[:, end - 1] >= 0)))
        last[rows, end], back[rows, end] = m.bytes_[letters[rows, end - 1]], 1
    path = np.full((words, n), -1, np.int64)
    at, rows, step = np.full(words, n), np.arange(words), n
    while len(rows):
        step -= 1
        path[rows, step] = last[rows, at[rows]]
        at[rows] -= np.maximum(back[rows, at[rows]], 1)
        rows = rows[at[rows] > 0]
    return path[path >= 0], (path >= 0).sum(1)


def encode_texts(m: PieceModel, texts: pa.Array) -> pa.Array:
    """Ids of each text, as list<int32>; words not met before are encoded together."""
    if len(m.words.keys) > REMEMBERED_WORDS:
        m.words = WordTable()
    split = [_split_words(m, texts.slice(a, b - a)) for a, b in pieces(text_buffer(texts)[1])]
    fresh = []
    for data, starts, ends, keys, _, _ in split:
        new = m.words.lacking(keys)
        size = ends[new] - starts[new]
        stop = np.cumsum(size)
        fresh.append((keys[new], size, data[np.repeat(starts[new] - stop + size, size) + np.arange(size.sum())]))
    if fresh:
        keys, size, data = map(np.concatenate, zip(*fresh))
        keys, at = np.unique(keys, return_index=True)
        stop = np.cumsum(size)
        m.words.add(keys, *_encode_words(m, data, (stop - size)[at], stop[at]))
    out = [pa.array([], pa.list_(pa.int32()))]
    for _, _, _, keys, word, first in split:
        at = np.searchsorted(m.words.keys, keys)[word]
        length = m.words.count[at]
        stop = np.concatenate([[0], np.cumsum(length)])
        ids = m.words.ids[np.repeat(m.words.place[at] - stop[:-1], length) + np.arange(stop[-1])]
        out.append(pa.ListArray.from_arrays(pa.array(stop[first].astype(np.int32)), pa.array(ids)))
    ids = pa.concat_arrays(out)
    return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null()) if texts.null_count else ids


def _split_words(m: PieceModel, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Bytes, then start, end and hash of the distinct words, every word, and each text's first word."""
    data, offsets = text_buffer(texts)
    filled = np.diff(offsets) > 0
    # The model puts a space before every text.
    data = np.insert(data, offsets[:-1][filled], 32)
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    begin = np.ones(len(data), bool)
    begin[1:] = ~m.inside[data[:-1], data[1:]]
    begin[offsets[:-1][filled]] = True
    starts = np.flatnonzero(begin)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    keys, sample, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    return data, starts[sample], ends[sample], keys, word.astype(np.int32), np.searchsorted(starts, offsets)


def _encode_words(m: PieceModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the ids of each word begin, how many they are, and all ids."""
    double = np.concatenate([[0], np.cumsum((data[1:] == 32) & (data[:-1] == 32))])
    slow = double[ends - 1] > double[starts] if len(starts) else np.zeros(0, bool)
    size = np.where(slow, 0, ends - starts)
    counts, found, order = np.zeros(len(starts), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n in np.unique(size[~slow]):
        rows = np.flatnonzero(size == n)
        # Few long words at a time keep the tables small.
        for part in np.array_split(rows, len(rows) * int(n) // WORD_BYTES + 1):
            ids, counts[part] = _viterbi(m, data[starts[part][:, None] + np.arange(n)])
            found.append(ids)
            order.append(part)
    known = {m.texts[i]: i for i in m.ids} if slow.any() else {}
    for row in np.flatnonzero(slow):
        parts = merge_steps(data[starts[row]:ends[row]].tobytes(), known, m.rank)
        ids = [i for p, _ in parts for i in ([known[p]] if p in known else m.bytes_[list(p)])]
        found.append(np.array(ids))
        order.append(np.array([row]))
        counts[row] = len(ids)
    rows = np.concatenate(order)
    place = np.zeros(len(starts), np.int64)
    place[rows] = np.cumsum(counts[rows]) - counts[rows]
    return place, counts, np.concatenate(found)


def decode_ids(m: PieceModel, ids: pa.Array) -> pa.Array:
    """The text of each list of ids; bytes that are not UTF-8 become U+FFFD."""
    letters = np.frombuffer(b"".join(m.texts), np.uint8)
    begin = np.cumsum(m.size) - m.size
    out = [pa.array([], pa.string())]
    for a, b in pieces(ids.offsets.to_numpy().astype(np.int64) if len(ids) else np.zeros(1, np.int64), 1_000_000):
        part = ids.slice(a, b - a)
        row = np.concatenate([[0], np.cumsum(part.value_lengths().fill_null(0).to_numpy())])
        flat = part.flatten().to_numpy()
        size = m.size[flat]
        stop = np.concatenate([[0], np.cumsum(size)])
        data = letters[np.repeat(begin[flat] - stop[:-1], size) + np.arange(stop[-1])]
        offsets = stop[row]
        # The first space of a text was put there by the encoder.
        first = offsets[:-1][np.diff(offsets) > 0]
        first = first[data[first] == 32]
        data, offsets = np.delete(data, first), offsets - np.searchsorted(first, offsets)
        valid = None if part.null_count == 0 else part.is_valid().cast(pa.int8()).cast(pa.bool_()).buffers()[1]
        texts = pa.Array.from_buffers(pa.string(), b - a, [
            valid, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array([None if t is None else t.decode("utf-8", "replace")
                              for t in texts.cast(pa.binary()).to_pylist()], pa.string())
        out.append(texts)
    return pa.concat_arrays(out)


def encode_documents(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """All columns of ``docs`` in ``document``, and ``ids``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(text_buffer(batch["text"])[1], TEXT_BYTES):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part["document"], encode_texts(shared.value, part["text"])], ["document", "ids"])

    rows = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("document"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"document {rows.schema['document'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with ``text`` in place of ``ids``."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].offsets.to_numpy().astype(np.int64) if len(batch) else np.zeros(1, np.int64)
            for a, b in pieces(ids, TEXT_BYTES // 4):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part["document"], decode_ids(shared.value, part["ids"])], ["document", "text"])

    kind = encoded.schema["document"].dataType.simpleString()
    return encoded.select("document", "ids").mapInArrow(decode, f"document {kind}, text string")


def encode_stage(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The documents with their ``ids`` and ``n_ids`` in place of the text, and of columns so named."""
    encoded = encode_documents(docs.drop("ids", "n_ids"), load_pieces(path))
    return encoded.select("document.*", "ids", F.size("ids").alias("n_ids"))


def document_piece_ids(spark, tables: str) -> DataFrame:
    """Ids of every document, and whether decoding them gives its text back."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = load_pieces()
    encoded = encode_documents(docs.withColumn("copy", F.xxhash64("text")), model)
    encoded = encoded.select(F.struct("document.*", "ids").alias("document"), "ids")
    decoded = decode_documents(encoded, model)
    return decoded.select("document.doc_id", "document.ids", F.size("document.ids").alias("n_ids"),
                          (F.xxhash64("text") == F.col("document.copy")).alias("restored"))
