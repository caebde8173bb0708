"""Token ids in training order: fixed-stride binary shards that can be read from any slot.

Documents are encoded and follow one another without gaps, cut into sequences of
``length`` ids. So no sequence is padded but the last one of each task, and a short document
shares its sequence with others. Every sequence gets a number, and a keyed Feistel network turns the numbers into slots: a permutation that needs no
table and no sort over all rows. Where the network leaves the range of slots, it is
applied again until it is back (cycle-walking). Slots are dense, so each shard holds
the same number of records, and slot s lies in shard s // shard_rows at a known byte.

A record is the number of ids and then ``length`` ids, all as little-endian 16-bit
numbers, padded with 0. The result tells where each part of a document starts. Each shard
is written by one task under a temporary name and then moved into place, so a repeated task
replaces it by the same bytes. Null and empty texts have no part. Repeated rows are written
each time.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeylake.llm.sentencepiece import PieceModel, encode_texts, load_pieces
from honeylake.llm.spans import mixed
from honeylake.session import new_work_path

LENGTH = 512
SHARD_ROWS = 32_768
KEY = 2027
ROUNDS = 4
# How stored sequences are compressed: ids repeat over long distances, so large pages pay.
DENSE = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9", "parquet.page.size": str(8 << 20)}


def slots(numbers: np.ndarray, count: int, key: int = KEY) -> np.ndarray:
    """Where each of the numbers 0 .. count - 1 comes in training order."""
    half = np.uint64(max(1, math.ceil(max(count - 1, 1).bit_length() / 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mixed(right + np.uint64(key * ROUNDS + turn + 1)) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def _packed(keys: pa.Array, part: np.ndarray, size: np.ndarray, ids: np.ndarray, length: int,
            last: bool) -> tuple[list[pa.Array], tuple]:
    """Cut the ids of consecutive documents into sequences.

    ``part`` is the number of the first part of each document, ``size`` its ids. Returns the
    columns docs and ids of the sequences, and what is left for the next ones in the form
    of the first four arguments; nothing is left after the ``last`` documents.
    """
    count = -(-len(ids) // length) if last else len(ids) // length
    end = np.cumsum(size)
    start = end - size
    pieces = np.where(size > 0, (end - 1) // length - start // length + 1, 0)
    doc = np.repeat(np.arange(len(size)), pieces)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    sequence = start[doc] // length + nth
    first = np.maximum(start[doc], sequence * length)
    own = np.minimum(end[doc], (sequence + 1) * length) - first
    of_doc, whole = keys.take(pa.array(doc)), int(np.searchsorted(sequence, count))
    docs = pa.StructArray.from_arrays(
        [of_doc[:whole], *[pa.array(x[:whole].astype(np.int32)) for x in (part[doc] + nth, first % length, own)]],
        ["doc_id", "part", "start", "n_ids"])
    data = np.ascontiguousarray(ids[:count * length], "<u2")
    stops = np.minimum(np.arange(count + 1) * length, len(data)) * 2
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(sequence[:whole], np.arange(count + 1)), pa.int32()), docs),
            pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(data)])
            ], (of_doc[whole:], (part[doc] + nth)[whole:], own[whole:], ids[count * length:])


def _stored_sequences(docs: DataFrame, model: PieceModel, length: int) -> DataFrame:
    """(task, row, docs, ids as bytes), stored so that the numbering is fixed."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, row, left = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            encoded = encode_texts(shared.value, batch["text"])
            size = encoded.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            new = batch["doc_id"], np.zeros(len(size), np.int64), size, encoded.flatten().to_numpy().astype("<u2")
            if left:
                new = pa.concat_arrays([left[0], new[0]]), *map(np.concatenate, zip(left[1:], new[1:]))
            columns, left = _packed(*new, length, last=False)
            yield numbered(task, row, columns)
            row += len(columns[0])
        if left:
            yield numbered(task, row, _packed(*left, length, last=True)[0])

    def numbered(task: int, row: int, columns: list[pa.Array]) -> pa.RecordBatch:
        count = len(columns[0])
        return pa.RecordBatch.from_arrays([pa.array(np.full(count, task)), pa.array(row + np.arange(count)), *columns],
                                          ["task", "row", "docs", "ids"])

    path = new_work_path(docs.sparkSession, "sequences")
    sequences = docs.select("doc_id", "text").mapInArrow(
        cut_up, f"task long, row long, docs {_parts(docs)}, ids binary")
    sequences.write.options(**DENSE).parquet(path)
    return docs.sparkSession.read.parquet(path)


def _parts(docs: DataFrame) -> str:
    """Type of the list that tells which documents a sequence holds, and from where on."""
    return f"array<struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()},part:int,start:int,n_ids:int>>"


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder as Spark names it, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def write_training_order(docs: DataFrame, folder: str, model: PieceModel, length: int = LENGTH,
                         shard_rows: int = SHARD_ROWS, key: int = KEY) -> DataFrame:
    """Write the shards to ``folder`` when the result is read: where every document went.

    A document has one row for each sequence that holds a part of it: doc_id, part, n_ids,
    slot, file and the offset of its first id in bytes.
    """
    if len(model.texts) > 1 << 16:
        raise ValueError("ids are written as 16-bit numbers; the model has more pieces")
    stored = _stored_sequences(docs, model, length)
    # One number per task of the encoding step.
    sizes = dict(stored.groupBy("task").count().collect())
    before, count = {}, 0
    for task in sorted(sizes):
        before[task], count = count, count + sizes[task]
    shards = max(1, math.ceil(count / shard_rows))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.array([before[t] for t in batch["task"].to_pylist()], np.int64)
            slot = slots(first + batch["row"].to_numpy(), count, key)
            yield pa.RecordBatch.from_arrays(
                [batch["docs"], batch["ids"], pa.array(slot)], ["docs", "ids", "slot"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _file_system(folder)
        out, name, own = None, "", f"{base}/.{uuid.uuid4().hex}"
        for batch in batches:
            if not len(batch):
                continue
            slot = batch["slot"].to_numpy()
            if out is None:
                name = f"shard-{slot[0] // shard_rows:06d}.bin"
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(own)
            size = pa.compute.binary_length(batch["ids"]).to_numpy().astype(np.int64) // 2
            records = np.zeros((len(batch), length + 1), "<u2")
            records[:, 0] = size
            flat = np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u2")
            row = np.repeat(np.arange(len(size)), size)
            records[row, 1 + np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = flat
            out.write(records.tobytes())
            parts = batch["docs"].flatten()
            slot = np.repeat(slot, batch["docs"].value_lengths().to_numpy())
            start = parts.field("start").to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                *[parts.field(c) for c in ("doc_id", "part", "n_ids")], pa.array(slot), pa.array([name] * len(slot)),
                pa.array(slot % shard_rows * (2 * length + 2) + 2 + 2 * start)],
                ["doc_id", "part", "n_ids", "slot", "file", "offset"])
        if out is not None:
            out.close()
            store.move(own, f"{base}/{name}")

    kind = docs.schema["doc_id"].dataType.simpleString()
    placed = stored.mapInArrow(place, f"docs {_parts(docs)}, ids binary, slot long")
    ranged = (placed.repartitionById(shards, F.floor(F.col("slot") / shard_rows).cast("int"))
              .sortWithinPartitions("slot"))
    return ranged.mapInArrow(write, f"doc_id {kind}, part int, n_ids int, slot long, file string, offset long")


def read_sequences(folder: str, first: int, count: int, length: int = LENGTH,
                   shard_rows: int = SHARD_ROWS) -> Iterator[np.ndarray]:
    """The ids of ``count`` sequences from slot ``first`` on, read in order."""
    store, base = _file_system(folder)
    size = 2 * length + 2
    while count > 0:
        with store.open_input_file(f"{base}/shard-{first // shard_rows:06d}.bin") as shard:
            shard.seek(first % shard_rows * size)
            data = shard.read(min(count, shard_rows - first % shard_rows) * size)
        records = np.frombuffer(data, "<u2").reshape(-1, length + 1)
        if not len(records):
            return
        yield from (r[1:1 + r[0]] for r in records)
        first, count = first + len(records), count - len(records)


def documents_in_training_order(spark, tables: str) -> DataFrame:
    """Write all documents as shards to the shared folder; where each part of them went."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return write_training_order(docs, new_work_path(spark, "training-order"), load_pieces())
