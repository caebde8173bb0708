"""Language identification as a mixture of languages per document.

Each language has a distribution over letter trigrams, learned from all labelled
training texts. A word's likelihood under a language is the product over its
trigrams. For one document, expectation-maximisation estimates which share of the
words each language wrote. The set of languages starts with the best single one
and grows while another language raises the likelihood by more than a penalty.

Texts without letters, empty and null texts get ``und`` with score 0. Training
rows with a null language are left out; without any training rows every text is
``und``. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from honeylake.llm.common import held_out
from honeylake.llm.spans import by_row, pieces, text_buffer

UNKNOWN = "und"
# Trigrams are hashed into this many bins; a language costs 256 KB.
BINS = 1 << 16
# Log-likelihood that a further language must bring, per doubling of the number of words.
PENALTY = 2.0
EM_ROUNDS = 12

# Whatever is no letter, and the combining marks that do not follow one.
_NO_LETTERS = r"(?:^|[^\p{L}\p{M}])[^\p{L}]*"
# Bytes of letters: a-z for both cases, and every byte of a multi-byte character, since
# only letters and their marks are left of those.
_LETTER = np.zeros(256, np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _letters(text: Column) -> Column:
    """The text with a space for everything between its letters."""
    return F.regexp_replace(text, _NO_LETTERS, " ")


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins of the trigrams of all letter runs (with a space around), the first
    trigram of each run, and the first run of each row."""
    letters = _LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = letters > 0
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    at = np.flatnonzero(inside)
    left = np.where(before[at], letters[at - 1], 32).astype(np.uint32)
    right = np.where(after[at], letters[np.minimum(at + 1, len(data) - 1)], 32).astype(np.uint32)
    code = (left << 16) | (letters[at].astype(np.uint32) << 8) | right
    runs = np.flatnonzero(~before[at])
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64), runs, np.searchsorted(at[runs], offsets)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        data, offsets = text_buffer(batch["text"])
        for a, b in pieces(offsets):
            grams, runs, first = _trigrams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            row = np.repeat(np.arange(a, b), np.diff(np.append(runs, len(grams))[first]))
            for lang in set(langs[a:b]):
                own = np.bincount(grams[langs[row] == lang], minlength=BINS)
                counts[lang] = counts.get(lang, 0) + own
    if counts:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts)), pa.array([c.tolist() for c in counts.values()], pa.list_(pa.int64()))],
            ["lang", "counts"])


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each trigram bin in them.

    Reads (text, lang). Tasks count trigrams for the languages they meet; the sums
    that reach the driver have ``BINS`` numbers per language, whatever the corpus.
    """
    parts = (labelled.where("lang is not null and text is not null").select("lang", _letters(F.col("text")).alias("text"))
             .mapInArrow(_count, "lang string, counts array<long>"))
    summed = (parts.select("lang", F.posexplode("counts").alias("bin", "n")).where("n > 0")
              .groupBy("lang", "bin").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.collect_list("bin").alias("bins"), F.collect_list("n").alias("n"))
              .orderBy("lang").collect())
    table = np.full((len(summed), BINS), 0.1)
    for i, row in enumerate(summed):
        table[i, row["bins"]] += row["n"]
    return [r["lang"] for r in summed], np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def _share(like: np.ndarray, rows: np.ndarray, first: np.ndarray, allowed: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """EM for all documents at once: shares of the allowed languages and the log-likelihood."""
    share = allowed / allowed.sum(1, keepdims=True)
    words = np.maximum(np.diff(first), 1)[:, None]
    for _ in range(EM_ROUNDS):
        joint = like * share[rows]
        total = joint.sum(1)
        share = by_row(joint / total[:, None], first) / words
    return share, by_row(np.log(np.maximum(total, 1e-300)), first)


def mixtures(log_like: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Language shares per document from the log-likelihood of its words (words x languages)."""
    top = log_like.max(1, keepdims=True)
    like = np.exp(np.maximum(log_like - top, -50.0))
    docs, langs = len(first) - 1, log_like.shape[1]
    alone = by_row(np.log(like), first)
    chosen = np.zeros((docs, langs), bool)
    chosen[np.arange(docs), alone.argmax(1)] = True
    shares, best = chosen.astype(float), alone.max(1)
    open_ = np.flatnonzero(np.diff(first) > 1) if langs > 1 else np.zeros(0, int)
    while len(open_):
        sizes = np.diff(first)[open_]
        rows = np.repeat(np.arange(len(open_)), sizes)
        own = np.concatenate([[0], np.cumsum(sizes)])
        part = like[np.repeat(first[open_] - own[:-1], sizes) + np.arange(own[-1])]
        # The language whose words the present set explains worst promises most.
        now = (part * shares[open_][rows]).sum(1)
        promise = by_row(part / np.maximum(now, 1e-300)[:, None], own)
        promise[chosen[open_]] = -1.0
        more = chosen[open_]
        more[np.arange(len(open_)), promise.argmax(1)] = True
        share, likelihood = _share(part, rows, own, more)
        won = (likelihood - best[open_] > PENALTY * np.log2(sizes + 1)) & (promise.max(1) > 0)
        chosen[open_[won]], shares[open_[won]], best[open_[won]] = more[won], share[won], likelihood[won]
        open_ = open_[won & (more.sum(1) < langs)]
    return shares


def identify_languages(docs: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """doc_id, lang_pred (largest share), score (that share) and langs, all with their shares."""
    model = docs.sparkSession.sparkContext.broadcast((langs, np.ascontiguousarray(table.T)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, logs = model.value
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            ids = batch["doc_id"]
            for a, b in pieces(offsets, 1_000_000):
                grams, runs, first = _trigrams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                known = np.diff(first) > 0
                shares = np.zeros((b - a, max(len(names), 1)))
                if len(runs) and names:
                    shares = mixtures(np.add.reduceat(logs[grams], runs, axis=0), first)
                known &= bool(names)
                best = shares.argmax(1)
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "doc_id": ids.slice(a, b - a).to_pandas(),
                    "lang_pred": [names[i] if k else UNKNOWN for i, k in zip(best, known)],
                    "score": np.where(known, np.clip(shares.max(1), 0, 1), 0.0),
                    "langs": [{names[i]: float(s[i]) for i in np.flatnonzero(s > 0)} if k else {}
                              for s, k in zip(shares, known)]}), schema=out, preserve_index=False)

    key = docs.schema["doc_id"].dataType
    out = pa.schema([("doc_id", pa.int64() if key.typeName() == "long" else pa.string()),
                     ("lang_pred", pa.string()), ("score", pa.float64()),
                     ("langs", pa.map_(pa.string(), pa.float64()))])
    kind = "long" if key.typeName() == "long" else "string"
    rows = docs.select(F.col("doc_id").cast(kind).alias("doc_id"), _letters(F.col("text")).alias("text"))
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, langs map<string,double>")


def training_rows(docs: DataFrame, out: Column | None = None) -> DataFrame:
    return docs.where(~(held_out(F.col("doc_id")) if out is None else out))


def document_languages(spark, tables: str) -> DataFrame:
    """Language of every document, learned from the documents not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return (identify_languages(docs, *learn_languages(training_rows(docs)))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "langs"))
