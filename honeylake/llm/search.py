"""Exact top-k search by BM25 over an inverted index with block maxima and a rising threshold.

Each batch of documents is a shard with an index of its own. Document frequencies and
the mean length come from all documents, so scores agree between shards and the best of
all shards are the best of the whole table.

Documents are searched in rounds, each over several times as many as before. The k-th best
score of a query so far is its threshold, and a document is reported only if it beats that.
A later round therefore reports few documents per query, however many shards it has.

In a shard, words that few documents hold are looked up in postings. For frequent words,
similar documents lie side by side in blocks, and the index keeps the largest contribution
of each word in each block. These maxima bound the score of every document; blocks whose
bounds stay below the threshold are never opened. What passes is scored again in full
precision. The result is the same as scoring everything.

Terms are words with ASCII capitals lowered. Queries are handled in blocks of bounded
size, one after the other, each sent to all shards. Scores have nine decimals, and ties
are broken by the smaller id. Null and empty texts match nothing and, as queries, find nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from honeylake.llm.common import cut
from honeylake.llm.spans import pieces, span_hashes, text_buffer, word_spans

TOP = 10
K1, B = 1.2, 0.75
BLOCK_DOCS = 32
# Term entries of the queries that are sent to the shards at once: 100 MB when gathered, 25 MB when sent.
QUERY_TERMS = 6_000_000
# The most frequent words of the queries, whose contributions are kept by block.
FREQUENT = 512
# Queries that a shard works on at once.
GROUP = 128
# Documents of the first round, and how many times as many each later round reaches.
FIRST_DOCS, GROWTH = 8_000, 8
# Quick scores have single precision; their error is far below this share.
SLACK = 1e-4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and count of every distinct term of a document, and words per document."""
    data, offsets = text_buffer(texts)
    docs, terms, counts, sizes = [], [], [], []
    for a, b in pieces(offsets):
        part = _LOWER[data[offsets[a]:offsets[b]]]
        starts, ends, first = word_spans(part, offsets[a:b + 1] - offsets[a])
        hashes = span_hashes(part, starts, ends)
        for i in range(b - a):
            hashes[first[i]:first[i + 1]].sort()
        row = np.repeat(np.arange(a, b), np.diff(first))
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(new)
        docs.append(row[at])
        terms.append(hashes[at])
        counts.append(np.diff(np.append(at, len(hashes))))
        sizes.append(np.diff(first))
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (docs, terms, counts, sizes))


def _frequencies(docs: DataFrame) -> DataFrame:
    """(term, n): in how many documents a term occurs. Term 0 has the documents, term 1 all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, terms, _, sizes = _terms(batch["text"])
            known, n = np.unique(terms, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([[0, 1], known.view(np.int64)])),
                 pa.array(np.concatenate([[len(sizes), sizes.sum()], n]))], ["term", "n"])

    return docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _query_terms(queries: DataFrame) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, terms, _, _ = _terms(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["query_id"].take(pa.array(row)), pa.array(terms.view(np.int64))], ["query_id", "term"])

    kind = queries.schema["query_id"].dataType.simpleString()
    return queries.select("query_id", "text").mapInArrow(split, f"query_id {kind}, term long")


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``start``, one after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


@dataclass
class Queries:
    """The terms of some queries. Terms are numbered; ``start`` has the first entry of each query."""

    ids: pa.Array
    start: np.ndarray
    entries: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    frequent: np.ndarray

    @classmethod
    def gather(cls, asked: DataFrame) -> Queries:
        """From rows of query_id, term, weight and n, the documents with the term."""
        rows = asked.toArrow()
        coded = rows["query_id"].combine_chunks().dictionary_encode("encode")
        query = coded.indices.to_numpy()
        terms, first, entries = np.unique(rows["term"].to_numpy().view(np.uint64), return_index=True, return_inverse=True)
        order = np.argsort(query, kind="stable")
        start = np.searchsorted(query[order], np.arange(len(coded.dictionary) + 1))
        frequent = np.sort(np.argsort(-rows["n"].to_numpy()[first], kind="stable")[:FREQUENT])
        return cls(coded.dictionary, start, entries[order].astype(np.int32), terms,
                   rows["weight"].to_numpy()[first], frequent)


class Shard:
    """Index of some documents for the terms of some queries."""

    def __init__(self, texts: pa.Array, mean_words: float, queries: Queries):
        self.queries, known = queries, queries.terms
        doc, term, count, size = _terms(texts)
        at = np.minimum(np.searchsorted(known, term), len(known) - 1)
        found = known[at] == term
        self.term, doc, count = at[found], doc[found], count[found]
        self.gain = queries.weights[self.term] * count * (K1 + 1) / (
            count + K1 * (1 - B + B * size[doc] / mean_words))
        self.first = np.searchsorted(doc, np.arange(len(size) + 1))

        # Frequent words: a row of contributions per document, similar documents side by side.
        column = np.full(len(known), -1)
        column[queries.frequent] = np.arange(len(queries.frequent))
        self.column, own = column, column[self.term]
        often = own >= 0
        self.blocks = -(-len(size) // BLOCK_DOCS)
        rows = np.zeros((self.blocks * BLOCK_DOCS, len(queries.frequent)), np.float32)
        rows[doc[often], own[often]] = self.gain[often]
        self.order = np.argsort(rows.argmax(axis=1), kind="stable")
        self.rows = rows[self.order]
        self.most = self.rows.reshape(self.blocks, BLOCK_DOCS, -1).max(axis=1)

        # Other words: postings by term.
        rare = np.flatnonzero(~often)
        rare = rare[np.argsort(self.term[rare], kind="stable")]
        place = np.empty(len(self.order), np.int64)
        place[self.order] = np.arange(len(self.order))
        self.place, self.part = place[doc[rare]], self.gain[rare]
        self.size = np.bincount(self.term[rare], minlength=len(known))
        self.start = np.cumsum(self.size) - self.size

    def _quick_scores(self, a: int, b: int, limit: np.ndarray) -> np.ndarray:
        """Scores of the queries from ``a`` to ``b``, by place; too low only where they cannot reach the limit."""
        q, width = self.queries, len(self.order)
        scores = np.empty((b - a, width), np.float32)
        for i in range(a, b):
            own = q.entries[q.start[i]:q.start[i + 1]]
            where = _ranges(self.start[own], self.size[own])
            scores[i - a] = np.bincount(self.place[where], self.part[where], width)
        scores = scores.reshape(b - a, self.blocks, BLOCK_DOCS)
        entries = q.entries[q.start[a]:q.start[b]]
        query = np.repeat(np.arange(b - a), np.diff(q.start[a:b + 1]))
        asked = np.zeros((b - a, len(q.frequent)), np.float32)
        often = self.column[entries] >= 0
        np.add.at(asked, (query[often], self.column[entries[often]]), 1)
        opened = scores.max(axis=2) + asked @ self.most.T >= limit[:, None]
        for block in np.flatnonzero(opened.any(axis=0)):
            own = np.flatnonzero(opened[:, block])
            scores[own, block] += asked[own] @ self.rows[block * BLOCK_DOCS:(block + 1) * BLOCK_DOCS].T
        return scores.reshape(b - a, width)

    def best(self, k: int, limit: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, document and score of the k best documents of each query that beat its limit.

        A document with just the limit as its score must come before the one numbered ``before``.
        """
        q, out = self.queries, []
        times = np.zeros(len(q.terms))
        for a in range(0, len(q.ids), GROUP):
            b = min(a + GROUP, len(q.ids))
            least = (limit[a:b] * (1 - SLACK)).astype(np.float32)
            scores = self._quick_scores(a, b, least)
            passed = (scores >= least[:, None]) & (scores > 0)
            for i in np.flatnonzero(passed.any(axis=1)):
                at = np.flatnonzero(passed[i])
                if len(at) > k:
                    quick = scores[i, at]
                    at = at[quick >= np.partition(quick, -k)[-k] * (1 - SLACK)]
                docs, entries = np.sort(self.order[at]), q.entries[q.start[a + i]:q.start[a + i + 1]]
                np.add.at(times, entries, 1)
                size = self.first[docs + 1] - self.first[docs]
                where = _ranges(self.first[docs], size)
                exact = np.round(np.bincount(np.repeat(np.arange(len(docs)), size),
                                             self.gain[where] * times[self.term[where]], len(docs)), 9)
                times[entries] = 0
                better = (exact > limit[a + i]) | ((exact == limit[a + i]) & (docs < before[a + i]))
                docs, exact = docs[better], exact[better]
                top = np.lexsort((docs, -exact))[:k]
                out.append((np.full(len(top), a + i), docs[top], exact[top]))
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _without_copies(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The batch by id, without copies of a text that k copies with smaller ids precede."""
    batch = batch.take(pc.sort_indices(batch["doc_id"], null_placement="at_start"))
    text = batch["text"].dictionary_encode("encode").indices.to_numpy()
    order = np.argsort(text, kind="stable")
    first = np.searchsorted(text[order], text[order])
    return batch.take(pa.array(np.sort(order[np.arange(len(order)) - first < k])))


def _places(ids: pa.Array, wanted: pa.Array) -> np.ndarray:
    """How many of the sorted ``ids`` are smaller than each wanted one; nulls are the smallest."""
    nulls = ids.null_count
    known, there = ids.slice(nulls).to_numpy(zero_copy_only=False), wanted.is_valid().to_numpy(zero_copy_only=False)
    out = np.zeros(len(wanted), np.int64)
    out[there] = nulls + np.searchsorted(known, wanted.drop_null().to_numpy(zero_copy_only=False))
    return out


def search(docs: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """query_id, doc_id, score and rank of the k best documents for each (query_id, text)."""
    context = docs.sparkSession.sparkContext
    frequency = cut(_frequencies(docs))
    totals = dict(frequency.where("term in (0, 1)").collect())
    count, mean_words = totals.get(0, 0), max(totals.get(1, 0) / max(totals.get(0, 0), 1), 1e-9)
    weight = F.log(1 + (count - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = cut(_query_terms(queries).join(frequency, "term").select("query_id", "term", "n", weight.alias("weight")))
    blocks = max(1, -(-asked.count() // QUERY_TERMS))
    types = {c: t.schema[c].dataType.simpleString() for c, t in (("query_id", queries), ("doc_id", docs))}
    schema = f"query_id {types['query_id']}, doc_id {types['doc_id']}, score double"
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    # Rounds take documents by chance, so that each is a fair picture of the next.
    chance = F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(1 << 30)) / (1 << 30)
    shares = [0.0]
    while shares[-1] < 1:
        shares.append(min(1.0, FIRST_DOCS * GROWTH ** (len(shares) - 1) / max(count, 1)))

    def run(block: int) -> DataFrame:
        own = Queries.gather(asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block))
        best = docs.sparkSession.createDataFrame([], f"{schema}, rank int")
        for low, high in zip(shares, shares[1:]):
            last = best.where(F.col("rank") == k).toArrow()
            shared = context.broadcast((own, last))

            def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                own, last = shared.value
                at = pc.index_in(last["query_id"].combine_chunks(), value_set=own.ids).to_numpy()
                limit = np.zeros(len(own.ids))
                limit[at] = last["score"].to_numpy()
                for batch in batches:
                    if not len(own.ids) or not len(batch):
                        continue
                    batch = _without_copies(batch, k)
                    before = np.zeros(len(own.ids), np.int64)
                    before[at] = _places(batch["doc_id"], last["doc_id"].combine_chunks())
                    query, doc, score = Shard(batch["text"], mean_words, own).best(k, limit, before)
                    yield pa.RecordBatch.from_arrays(
                        [own.ids.take(pa.array(query)), batch["doc_id"].take(pa.array(doc)), pa.array(score)],
                        ["query_id", "doc_id", "score"])

            part = docs.select("doc_id", "text").where((chance >= low) & (chance < high))
            if high < 1:
                # Few documents of every file: gathered, so that they fill their shards.
                part = part.repartition(max(1, round((high - low) * count / FIRST_DOCS)))
            found = part.mapInArrow(look_up, schema).unionByName(best.drop("rank"))
            best = cut(found.withColumn("rank", ranked).where(F.col("rank") <= k))
            shared.destroy()
        return best

    return reduce(DataFrame.union, map(run, range(blocks)))


def similar_documents(spark, tables: str) -> DataFrame:
    """The ten best matches for the whole text of every fiftieth document, among all documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return search(docs, docs.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text"))
