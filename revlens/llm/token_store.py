"""A file format for token ids: byte planes of fixed-size blocks, compressed one by one.

A store is a Parquet folder in document order. Each row is a segment of whole
documents. Its ids are cut into blocks of ``BLOCK_IDS``; the four bytes of the
ids of a block are gathered into four planes, and each plane is compressed with
zstandard. ``plane_ends`` is the chunk index: where each plane ends in ``planes``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.vocabulary import token_encoder

BLOCK_IDS = 16_384
SEGMENT_IDS = 262_144

SEGMENTS = (
    "shard int, shard_start long, doc_ids array<long>, doc_tokens array<long>, "
    "plane_ends array<long>, planes binary"
)


def to_planes(ids: bytes) -> tuple[bytes, list[int]]:
    """Compress little-endian 32-bit ids; returns the planes and where each one ends."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    rows = np.frombuffer(ids, "u1").reshape(-1, 4)
    planes = [
        squeeze(np.ascontiguousarray(rows[i : i + BLOCK_IDS, k]).tobytes())
        for i in range(0, len(rows), BLOCK_IDS)
        for k in range(4)
    ]
    return b"".join(planes), np.cumsum([len(p) for p in planes], dtype=np.int64).tolist()


def from_planes(planes: bytes, ends: list[int]) -> bytes:
    """The ids that ``to_planes`` compressed."""
    expand = zstandard.ZstdDecompressor().decompress
    found = [expand(planes[a:b]) for a, b in zip([0, *ends], ends)]
    blocks = [
        np.stack([np.frombuffer(p, "u1") for p in found[i : i + 4]], axis=1).tobytes()
        for i in range(0, len(found), 4)
    ]
    return b"".join(blocks)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode each whole text of (``doc_id``, ``text``), append ``end_id`` and store all ids at ``path``.

    Documents are stored in ascending ``doc_id`` order, those without an id
    first and equal ids by text. A null text counts as empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = token_encoder(tokenizer), TaskContext.get().partitionId()
        schema = pa.schema([
            ("shard", pa.int32()), ("shard_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("doc_tokens", pa.list_(pa.int64())), ("plane_ends", pa.list_(pa.int64())), ("planes", pa.binary()),
        ])
        start, names, parts, held = 0, [], [], 0

        def segment() -> pa.RecordBatch:
            planes, ends = to_planes(b"".join(parts))
            row = [[shard], [start], [names], [[len(p) // 4 for p in parts]], [ends], [planes]]
            return pa.record_batch([pa.array(v, f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                some = batch.slice(i, 1000)
                texts = [t or "" for t in some.column(1).to_pylist()]
                for name, ids in zip(some.column(0).to_pylist(), encoder.encode(texts)):
                    names.append(name)
                    parts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= SEGMENT_IDS:
                        yield segment()
                        start, names, parts, held = start + held, [], [], 0
        if names:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it, and ``ids`` are
    little-endian unsigned 32-bit numbers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: v[0] for k, v in batch.slice(i, 1).to_pydict().items()}
                ids = from_planes(row["planes"], row["plane_ends"])
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["shard_start"], pa.int64()),
                        pa.array(row["doc_tokens"], pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["shard", "doc_id", "shard_start", "n_tokens", "ids"],
                )

    stored = spark.read.parquet(path)
    size = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    shards = stored.groupBy("shard").agg(F.sum(size).alias("shard_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the writing job.
    offsets = shards.select("shard", F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("before"))
    found = stored.mapInArrow(decode, "shard int, doc_id long, shard_start long, n_tokens long, ids binary")
    return found.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids"
    )
