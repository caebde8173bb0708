"""Quality classifier: word vectors by random indexing and a small neural network.

Random indexing gives every token a fixed sparse random vector. A token's word
vector is the sum of the random vectors of its neighbours over all documents,
so tokens used alike get alike vectors. A document is the mean of the word
vectors of its whole text. A two-layer network turns that mean into a score, and
a temperature fitted on texts that the network has not seen makes the score a
probability. Neighbours are summed and documents pooled by Spark tasks; the
Spark driver holds one table of token rows and a bounded number of pooled texts.

Tokens are runs of lower-case or other letters, of capitals, of digits, or of one
punctuation mark repeated. They are hashed into a fixed number of rows, which
bounds the model's size. Texts without tokens, null texts among them, have the
zero vector and get the network's score for it. With labels of one kind only, that
kind's share is every document's score; without labels, the score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeylake.llm.common import held_out
from honeylake.llm.spans import by_row, pieces, span_hashes, text_buffer

# The network is fitted on at most this many different labelled texts.
TRAINING_TEXTS = 8_000
TOKEN_ROWS = 1 << 16
WIDTH = 48
HIDDEN = 24
NEIGHBOURS = 2
GOOD_FROM = 0.7

# Kinds of bytes: 0 space, 1 letters, 2 capitals, 3 digits; a punctuation mark is its own kind.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[[32, *range(9, 14)]] = 0
_KIND[97:123] = 1
_KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table row of every token, and the first token of each text."""
    kind = _KIND[data]
    start = np.ones(len(data), bool)
    start[1:] = kind[1:] != kind[:-1]
    # A capital that opens a word belongs to it.
    single = np.flatnonzero((kind[1:] == 1) & (kind[:-1] == 2) & start[:-1]) + 1
    start[single] = False
    start[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], len(data))
    word = kind[starts] > 0
    starts, ends = starts[word], ends[word]
    rows = (span_hashes(data, starts, ends) % np.uint64(TOKEN_ROWS)).astype(np.int64)
    # The length of a run of marks or digits says little; its kind says more.
    marks = kind[starts] > 2
    rows[marks] = kind[starts[marks]]
    return rows, np.searchsorted(starts, offsets)


def _index_vectors() -> np.ndarray:
    """Sparse random vectors: about one entry in six is 1 or -1."""
    draw = np.random.default_rng(5).integers(0, 12, (TOKEN_ROWS, WIDTH))
    return ((draw == 0).astype(np.float32) - (draw == 1)).astype(np.float32)


def _neighbour_sums(texts: DataFrame) -> np.ndarray:
    """For every token row: the sum of its neighbours' random vectors, and how often it occurs."""
    columns = [f"n{i}" for i in range(WIDTH + 1)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, seen = _index_vectors(), np.zeros((TOKEN_ROWS, WIDTH + 1), np.int64)
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            for a, b in pieces(offsets, 100_000):
                rows, first = _tokens(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                # Long texts are summed in steps of bounded memory that overlap by the neighbours.
                text = np.repeat(np.arange(b - a), np.diff(first))
                for at in range(0, len(rows), 40_000):
                    low, high = max(at - NEIGHBOURS, 0), min(at + 40_000 + NEIGHBOURS, len(rows))
                    near, own = index[rows[low:high]], text[low:high, None]
                    around = np.zeros_like(near)
                    for gap in range(1, NEIGHBOURS + 1):
                        same = own[gap:] == own[:-gap]
                        around[gap:] += near[:-gap] * same
                        around[:-gap] += near[gap:] * same
                    here = rows[at:at + 40_000]
                    order = np.argsort(here, kind="stable")
                    start = np.flatnonzero(np.diff(here[order], prepend=-1))
                    token = here[order[start]]
                    seen[token, :WIDTH] += np.add.reduceat(around[at - low:][order], start, axis=0).astype(np.int64)
                    seen[token, WIDTH] += np.diff(start, append=len(here))
        used = np.flatnonzero(seen[:, WIDTH])
        for part in np.array_split(used, len(used) // 10_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in (part, *seen[part].T)], ["token", *columns])

    parts = texts.select("text").mapInArrow(sums, ", ".join(f"{c} int" for c in ["token", *columns]))
    total = np.zeros((TOKEN_ROWS, WIDTH + 1), np.float32)
    # One row for each token row, whatever the number of documents.
    for batch in parts.groupBy("token").agg(*[F.sum(c).alias(c) for c in columns]).toArrow().to_batches():
        total[batch["token"].to_numpy()] = np.stack([batch[c].to_numpy() for c in columns], 1)
    return total


def _word_vectors(texts: DataFrame) -> np.ndarray:
    """The word vector of every token row, at unit length.

    Each token counts as its own neighbour once, so rare tokens have a vector too.
    What all tokens have in common, their neighbourhood to frequent words, is taken out.
    """
    total = _neighbour_sums(texts)
    seen, uses = _unit(_index_vectors() + total[:, :WIDTH]), total[:, WIDTH]
    return _unit(seen - uses @ seen / max(uses.sum(), 1)).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def _pooled(vectors: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean word vector of each text, and the share of tokens that equal one of the two before."""
    rows, first = _tokens(data, offsets)
    total = np.zeros((len(offsets) - 1, WIDTH))
    # Long texts are summed in steps of bounded memory.
    for a in range(0, len(rows), 40_000):
        total += by_row(vectors[rows[a:a + 40_000]], np.clip(first - a, 0, min(40_000, len(rows) - a)))
    again = np.zeros(len(rows))
    place = np.arange(len(rows)) - np.repeat(first[:-1], np.diff(first))
    for gap in (1, 2):
        again[gap:] = np.maximum(again[gap:], (rows[gap:] == rows[:-gap]) & (place[gap:] >= gap))
    return np.hstack([total, by_row(again, first)[:, None]]) / np.maximum(np.diff(first), 1)[:, None]


def _forward(net: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(((x - net["mean"]) / net["spread"]) @ net["w1"] + net["b1"])
    return hidden, hidden @ net["w2"] + net["b2"]


def _fit_network(x: np.ndarray, y: np.ndarray) -> dict:
    """Adam on the cross-entropy, then the temperature on the last fifth of the rows."""
    rng = np.random.default_rng(7)
    order = rng.permutation(len(x))
    late, early = order[:len(x) // 5], order[len(x) // 5:]
    net = {"w1": rng.normal(0, WIDTH ** -0.5, (x.shape[1], HIDDEN)), "b1": np.zeros(HIDDEN),
           "w2": rng.normal(0, HIDDEN ** -0.5, HIDDEN), "b2": np.zeros(1)}
    fixed = {"mean": x[early].mean(0), "spread": x[early].std(0) + 1e-3}
    steps = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.items()}
    done = 0
    for _ in range(max(20, 60_000 // max(len(early), 1))):
        for at in np.array_split(rng.permutation(early), max(1, len(early) // 64)):
            hidden, logit = _forward(net | fixed, x[at])
            error = (1 / (1 + np.exp(-logit)) - y[at]) / len(at)
            back = np.outer(error, net["w2"]) * (1 - hidden ** 2)
            scaled = (x[at] - fixed["mean"]) / fixed["spread"]
            slopes = {"w1": scaled.T @ back + 1e-4 * net["w1"], "b1": back.sum(0),
                      "w2": hidden.T @ error + 1e-4 * net["w2"], "b2": error.sum(keepdims=True)}
            done += 1
            for k, g in slopes.items():
                m, v = steps[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                net[k] = net[k] - 0.01 * (m / (1 - 0.9 ** done)) / (np.sqrt(v / (1 - 0.999 ** done)) + 1e-8)
    logit = _forward(net | fixed, x[late])[1]
    heat = np.geomspace(0.25, 8, 60)
    loss = [np.mean(np.logaddexp(0, np.where(y[late] > 0, -logit, logit) / t)) for t in heat] if len(late) else [0]
    return net | fixed | {"temperature": heat[int(np.argmin(loss))] if len(late) else 1.0}


def learn_quality(labelled: DataFrame, texts: DataFrame | None = None, most: int = TRAINING_TEXTS) -> dict:
    """Fit the model on (text, label) rows, and the word vectors on all ``texts``, by default the same.

    The network sees at most ``most`` different pairs of text and label. They are chosen by the
    text's hash alone, so that a join that brings in the labels only moves the chosen texts.
    """
    labelled = labelled.where("label is not null").select(
        F.xxhash64(F.lit("sample"), "text").alias("key"), "text", F.col("label").cast("double").alias("label"))
    n, low, high = labelled.agg(F.count("label"), F.min("label"), F.max("label")).first()
    if low == high:
        return {"constant": 0.5 if low is None else low}
    vectors = _word_vectors(labelled if texts is None else texts)
    shared = labelled.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            for a, b in pieces(offsets):
                x = _pooled(shared.value, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([part["key"], part["label"], pa.array(list(x))], ["key", "label", "x"])

    # Somewhat more than needed are pooled, as some texts are equal.
    share = F.pmod("key", F.lit(1 << 20)) < int((1 << 20) * min(1.0, 1.2 * most / n))
    sample = (labelled.where(share).mapInArrow(pool, "key long, label double, x array<double>")
              .groupBy("key", "label").agg(F.first("x").alias("x")).orderBy("key", "label").limit(most).toArrow())
    shared.unpersist()
    x = np.stack(sample["x"].to_numpy())
    return {"vectors": vectors, "net": _fit_network(x, sample["label"].to_numpy())}


def score_quality(docs: DataFrame, model: dict) -> DataFrame:
    """All columns of ``docs`` in ``document`` and ``score``, the probability of a good text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            scores = np.full(len(batch), known.get("constant", 0.5))
            for a, b in pieces(offsets) if "net" in known else ():
                pooled = _pooled(known["vectors"], data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                logit = _forward(known["net"], pooled)[1] / known["net"]["temperature"]
                scores[a:b] = 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch["document"], pa.array(scores)], ["document", "score"])

    rows = docs.select(F.struct("*").alias("document"), "text")
    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(score, f"document {kind}, score double")


def quality_training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, label) of the labelled documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return docs.select("doc_id", "text").join(known, "doc_id").select("text", "label")


def keep_good(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The documents that score at least ``GOOD_FROM``, with all their columns."""
    return score_quality(docs, learn_quality(training, docs)).where(F.col("score") >= GOOD_FROM).select("document.*")


def document_quality_scores(spark, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labels not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = score_quality(docs.select("doc_id", "text"), learn_quality(quality_training_rows(docs, labels), docs))
    return scored.select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
