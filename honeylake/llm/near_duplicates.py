"""Near-duplicate documents: an exact similarity join on word shingles.

A document is the set of its distinct five-word shingles (ASCII capitals lowered;
a shorter text is one shingle as a whole). Two documents are linked when the
Jaccard similarity of their sets is at least 0.75, and groups are what links
connect.

1. Documents with equal sets collapse into one signature.
2. Signatures that may be similar are put into one neighbourhood. Every set has 64
   meeting points, each made of its least elements under four random functions. Sets
   at the threshold fail to share a point with a probability of 3 in 10^11, and sets
   that share one are joined only if 128-bit sketches do not rule a likeness out.
3. A neighbourhood is compared in tiles of bounded size. A large one is cut into
   bands by set size, where only equal and next bands can match, and bands into
   cells. In a tile, every set has a bitmap of its hashed shingles. The bits that
   one bitmap has and the other lacks bound the overlap from above, and only pairs
   within the bound have their sorted sets intersected. A document that is already
   linked to a group is not compared with that group again.

Null and empty texts have no shingles and no links. Rows with equal texts are
linked. Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from honeylake.llm.common import cut, with_row_keys
from honeylake.llm.spans import mixed, pieces, span_hashes, text_buffer, word_spans
from honeylake.operators.graph import link_components

WORDS = 5
# Similarity as a fraction: intersection * 4 >= union * 3.
SHARE = (3, 4)
# Shingles of the documents compared in one tile.
TILE_SHINGLES = 2_000_000
# Meeting points of a set, four random functions each.
POINTS = 64
# Bits of 128 that sketches must share. Sets at the threshold share 112 on average, with a
# standard deviation of 4; unrelated sets share 64. Sets that share 121 hardly differ.
LIKE_BITS = 80
SAME_BITS = 121

_draws = np.random.default_rng(11)
_SCALE = _draws.integers(0, 2 ** 31, 4 * POINTS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _draws.integers(0, 2 ** 32, 4 * POINTS, dtype=np.uint32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts in a row, and where each text's set begins."""
    data = _LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    size = np.diff(first)
    count = np.where(size >= WORDS, size - WORDS + 1, np.minimum(size, 1))
    begin = np.concatenate([[0], np.cumsum(count)])
    at = np.repeat(first[:-1] - begin[:-1], count) + np.arange(begin[-1])
    last = np.repeat(first[1:], count)
    shingles = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(WORDS, np.uint64)])
    for k in range(WORDS):
        shingles = mixed(shingles + np.where(at + k < last, padded[at + k], np.uint64(0)))
    for a, b in zip(begin[:-1], begin[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[begin[:-1][count > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return shingles[new], kept[begin]


def _signatures(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(sets ^ np.uint64(0x5851F42D4C957F2D)))])
    return mixed(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _each_piece(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_buffer(texts)
    for a, b in pieces(offsets):
        yield a, b, *shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and the signature of the shingle set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, sets, first in _each_piece(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(np.diff(first)), pa.array(_signatures(sets, first))],
                    ["doc_id", "n_shingles", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n_shingles long, signature long")


def _minima(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The least value of every random function over each (non-empty) set."""
    values = (sets >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first) - 1, len(_SCALE)), np.uint32)
    for k, (scale, shift) in enumerate(zip(_SCALE, _SHIFT)):
        out[:, k] = np.minimum.reduceat(values * scale + shift, first[:-1])
    return out


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many of its 128 bits a sketch agrees with another."""
    return 128 - np.bitwise_count(a ^ b).sum(-1, dtype=np.int64)


def _meeting_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (point, a, sketch) for every set, and links (a, b) to nearly equal sets close by."""
    for batch in batches:
        for _, _, sets, first in _each_piece(batch["text"]):
            filled = np.flatnonzero(np.diff(first))
            if not len(filled):
                continue
            signature = _signatures(sets, first)[filled]
            least = _minima(sets, np.append(first[filled], len(sets)))
            bits = (least[:, ::2] * np.uint32(0x9E3779B1)) >> np.uint32(31)
            sketch = np.packbits(bits.astype(bool), axis=1).view(np.uint64)
            pairs = np.ascontiguousarray(least).view(np.uint64)
            points = mixed(mixed(pairs[:, ::2]) + pairs[:, 1::2]) + np.arange(POINTS, dtype=np.uint64)
            own = np.repeat(np.arange(len(filled)), POINTS)
            points = points.ravel()
            order = np.argsort(points, kind="stable")
            points, own = points[order], own[order]
            lead = np.ones(len(points), bool)
            lead[1:] = points[1:] != points[:-1]
            leader = own[lead][np.cumsum(lead) - 1]
            # A leader stands for sets that hardly differ from it, so a large group is not sent on.
            led = ~lead & (_alike(sketch[own], sketch[leader]) >= SAME_BITS)
            near = np.unique(np.stack([own[led], leader[led]], 1), axis=0)
            own, points = own[~led], points[~led]
            links = signature[near]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([points.view(np.int64), links[:, 0]])),
                pa.array(np.concatenate([signature[own], links[:, 0]])),
                pa.concat_arrays([pa.nulls(len(own), pa.int64()), pa.array(links[:, 1])]),
                *[pa.array(np.concatenate([sketch[own, i].view(np.int64), np.zeros(len(near), np.int64)]))
                  for i in (0, 1)]], ["point", "a", "b", "sketch1", "sketch2"])


def _whole_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key is divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sets that share a point and have like sketches; rows arrive sorted by point."""
    for table in _whole_keys(batches, "point"):
        given = table.filter(table["b"].is_valid())
        table = table.filter(table["b"].is_null())
        point, a = (table[c].to_numpy() for c in ("point", "a"))
        sketch = np.stack([table[c].to_numpy() for c in ("sketch1", "sketch2")], 1).view(np.uint64)
        begin = np.flatnonzero(np.diff(point, prepend=point[0] - 1)) if len(point) else np.zeros(0, int)
        leader = np.repeat(begin, np.diff(np.append(begin, len(point))))
        like = _alike(sketch, sketch[leader]) >= LIKE_BITS
        found = [np.stack([given["a"].to_numpy(), given["b"].to_numpy()], 1), np.stack([a[like], a[leader[like]]], 1)]
        for start in np.unique(leader[~like]):
            end = int(np.searchsorted(leader, start, "right"))
            rest, reached = np.arange(start, end), []
            while len(rest):
                if not reached:
                    reached, rest = [rest[0]], rest[1:]
                x = reached.pop()
                near = _alike(sketch[rest], sketch[x]) >= LIKE_BITS
                found.append(np.stack([np.full(int(near.sum()), a[x]), a[rest[near]]], 1))
                reached += rest[near].tolist()
                rest = rest[~near]
        links = np.concatenate(found)
        links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _neighbour_links(docs: DataFrame) -> DataFrame:
    """Links (a, b) between signatures that may be similar."""
    points = docs.select("text").mapInArrow(
        _meeting_points, "point long, a long, b long, sketch1 long, sketch2 long")
    return points.repartition("point").sortWithinPartitions("point").mapInArrow(_meet, "a long, b long")


def _with_tiles(members: DataFrame) -> DataFrame:
    """Put each (signature, n_shingles, area) into the tiles it is compared in."""
    band = F.floor(F.log("n_shingles") / F.log(F.lit(SHARE[1] / SHARE[0]))).cast("int")
    members = members.withColumn("band", band)
    bands = members.groupBy("area", "band").agg(F.sum("n_shingles").alias("n"))
    of_area = Window.partitionBy("area")
    cells = F.ceil(F.col("n") * 2 / TILE_SHINGLES).cast("int")

    def beside(gap: int):
        value = F.lag("cells", gap) if gap > 0 else F.lead("cells", -gap)
        other = F.lag("band", gap) if gap > 0 else F.lead("band", -gap)
        w = of_area.orderBy("band")
        return F.when(other.over(w) == F.col("band") - gap, value.over(w)).otherwise(0)

    bands = (bands.withColumns({"whole": F.sum("n").over(of_area) <= TILE_SHINGLES, "cells": cells})
             .withColumns({"below": beside(1), "above": beside(-1)}).drop("n"))
    cell = F.pmod(F.xxhash64("signature"), F.col("cells")).cast("int")

    def numbers(n: str):
        return F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))

    def tile(low, i, high, j):
        return F.xxhash64("area", low, i, high, j)

    b, c = F.col("band"), F.col("cell")
    tiles = F.when(F.col("whole"), F.array(F.xxhash64("area"))).otherwise(F.concat(
        F.transform(numbers("cells"), lambda j: tile(b, F.least(c, j), b, F.greatest(c, j))),
        F.transform(numbers("above"), lambda j: tile(b, c, b + 1, j)),
        F.transform(numbers("below"), lambda j: tile(b - 1, j, b, c))))
    return (members.join(bands, ["area", "band"]).withColumn("cell", cell)
            .select("signature", "area", F.explode(tiles).alias("tile")))


def similar_links(sets: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets of similarity at least ``SHARE``, directly or through others."""
    size = np.diff(first)
    bits = 1 << int(np.clip(np.ceil(np.log2(4 * size.mean() + 1)), 9, 20))
    bitmap = np.zeros((len(size), bits), bool)
    bitmap[np.repeat(np.arange(len(size)), size), (sets & np.uint64(bits - 1)).astype(np.int64)] = True
    bitmap = np.packbits(bitmap, axis=1).view(np.uint64)
    links, rest = [], np.arange(len(size))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            small, large = np.minimum(size[x], size[rest]), np.maximum(size[x], size[rest])
            near = np.flatnonzero(small * SHARE[1] >= large * SHARE[0])
            lacking = np.bitwise_count(bitmap[x] & ~bitmap[rest[near]]).sum(1, dtype=np.int64)
            overlap = size[x] - lacking
            near = near[overlap * (SHARE[0] + SHARE[1]) >= SHARE[0] * (size[x] + size[rest[near]])]
            own, found = sets[first[x]:first[x + 1]], []
            for k in near:
                y = rest[k]
                other = sets[first[y]:first[y + 1]]
                at = np.minimum(np.searchsorted(own, other), len(own) - 1)
                both = int((own[at] == other).sum())
                if both * (SHARE[0] + SHARE[1]) >= SHARE[0] * (size[x] + size[y]):
                    found.append(k)
            links += [(x, rest[k]) for k in found]
            reached += rest[found].tolist() if found else []
            rest = np.delete(rest, found)
    return links


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each tile; rows arrive sorted by tile."""
    for table in _whole_keys(batches, "tile"):
        found: list[np.ndarray] = [np.zeros((0, 2), np.int64)]
        tile, signature = (table[c].to_numpy() for c in ("tile", "signature"))
        border = np.append(np.flatnonzero(np.diff(tile, prepend=tile[0] - 1)), len(tile))
        parts = [(s, np.diff(f)) for chunk in table["text"].chunks for _, _, s, f in _each_piece(chunk)]
        sets = np.concatenate([s for s, _ in parts])
        first = np.concatenate([[0], np.cumsum(np.concatenate([n for _, n in parts]))])
        for a, b in zip(border[:-1], border[1:]):
            rows = a + np.unique(signature[a:b], return_index=True)[1]
            if len(rows) > 1:
                part = np.concatenate([sets[first[r]:first[r + 1]] for r in rows])
                pairs = similar_links(part, np.concatenate([[0], np.cumsum(first[rows + 1] - first[rows])]))
                if pairs:
                    found.append(signature[rows[np.array(pairs)]])
        links = np.concatenate(found)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _texts(docs: DataFrame) -> DataFrame:
    """(signature, text): one text per signature and task."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for a, b, sets, first in _each_piece(batch["text"]):
                signature = _signatures(sets, first)
                new = [i for i, s in enumerate(signature.tolist()) if not (s in seen or seen.add(s))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signature[new]), batch["text"].slice(a, b - a).take(pa.array(new, pa.int64()))],
                    ["signature", "text"])

    return docs.select("text").mapInArrow(sign, "signature long, text string")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id of the document's group."""
    signed = cut(signatures(docs))
    sets = signed.where("n_shingles > 0").groupBy("signature").agg(
        F.min("doc_id").alias("least"), F.first("n_shingles").alias("n_shingles"))
    areas = cut(link_components(_neighbour_links(docs)))
    members = cut(_with_tiles(sets.join(areas.select(
        F.col("node").alias("signature"), F.col("component").alias("area")), "signature")))
    tiled = (_texts(docs).join(members.select("signature", "tile"), "signature")
             .repartition("tile").sortWithinPartitions("tile"))
    groups = link_components(tiled.select("tile", "signature", "text").mapInArrow(_compare, "a long, b long"))
    grouped = sets.join(groups.withColumnRenamed("node", "signature"), "signature", "left")
    grouped = grouped.select("signature", "least", F.coalesce("component", "signature").alias("component"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "component").select("signature", "component_id")
    return (signed.join(named, "signature", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group, one with the smallest doc_id, with all its columns.

    Copies that share a doc_id or have none are rows like any other. Texts without
    words are alike if they have the same doc_id.
    """
    rows = with_row_keys(docs)
    # Rows stand in for documents here; those with a doc_id come first.
    key = F.struct(F.col("doc_id").isNull().alias("lost"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))
    groups = near_duplicate_groups(rows.select(key.alias("doc_id"), "text"))
    first = groups.where((F.col("n_shingles") > 0) & (F.col("doc_id.row") == F.col("component_id.row")))
    wordless = groups.where("n_shingles = 0").groupBy("doc_id.id").agg(F.min("doc_id.row").alias("_row"))
    kept = first.select(F.col("doc_id.row").alias("_row")).union(wordless.select("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def document_near_duplicates(spark, tables: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
