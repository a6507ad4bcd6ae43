"""Token ids of a corpus in compressed bit-plane chunks.

Documents are stored in ascending ``doc_id`` order. A chunk holds whole
documents: their ids, each document closed by an end id, are cut into blocks of
``BLOCK_IDS`` 32-bit integers. A block is transposed into four byte planes, so
that equal high bytes stand together, and each plane is compressed with
zstandard by itself. The chunk's row is its index: where it starts in its shard,
the ids and lengths of its documents, and the compressed size of every plane,
from which a reader finds any block without touching the others.

Chunks are the rows of a Parquet folder, so Spark commits them as a whole and a
lost task leaves nothing behind. Null and empty texts are stored as the end id
alone; a row without ``doc_id`` comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.columns import read
from shelfwise.llm.words import partwise_encoder, tokenizer_path
from shelfwise.llm.worker import small_batches
from shelfwise.session import work_dir

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
PLANES = 4
LEVEL = 3

CHUNK = pa.schema(
    [
        ("shard", pa.int32()),
        ("start", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("plane_sizes", pa.list_(pa.int32())),
        ("planes", pa.binary()),
    ]
)
CHUNK_DDL = (
    "shard int, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "plane_sizes array<int>, planes binary"
)


def pack(ids: bytes) -> tuple[list[int], bytes]:
    """Compress little-endian 32-bit ids; returns the planes' sizes and the planes."""
    import zstandard

    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    planes = []
    for at in range(0, len(ids), PLANES * BLOCK_IDS):
        block = np.frombuffer(ids[at : at + PLANES * BLOCK_IDS], np.uint8).reshape(-1, PLANES)
        planes += [compress(np.ascontiguousarray(plane)) for plane in block.T]
    return [len(plane) for plane in planes], b"".join(planes)


def unpack(plane_sizes: list[int], planes: bytes) -> bytes:
    """The ids that ``pack`` was given."""
    import zstandard

    expand, data = zstandard.ZstdDecompressor().decompress, memoryview(planes)
    ends = np.cumsum([0, *plane_sizes])
    parts = [np.frombuffer(expand(data[a:b]), np.uint8) for a, b in zip(ends[:-1], ends[1:])]
    blocks = [np.stack(parts[i : i + PLANES], axis=1) for i in range(0, len(parts), PLANES)]
    return b"".join(block.tobytes() for block in blocks)


def write_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every document and write the ids to a new folder ``path``."""
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = partwise_encoder(tokenizer_file), TaskContext.get().partitionId()
        start, size, held = 0, 0, []

        def chunk() -> pa.RecordBatch:
            doc_ids, ids = zip(*held)
            lengths = [len(x) // 4 for x in ids]
            sizes, planes = pack(b"".join(ids))
            row = [shard, start, size, doc_ids, lengths, sizes, planes]
            return pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip(row, CHUNK)], schema=CHUNK)

        for batch in small_batches(batches, "text"):
            encoded = encoder.encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                held.append((doc_id, ids + end))
                size += len(held[-1][1]) // 4
                if size >= CHUNK_IDS:
                    yield chunk()
                    start, size, held = start + size, 0, []
        if held:
            yield chunk()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    ordered.mapInArrow(run, CHUNK_DDL).write.option("compression", "none").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``doc_id, start, n_tokens, ids`` of a folder that ``write_ids`` filled.

    ``start`` counts the ids of all documents before; ``ids`` holds the
    document's own as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["shard", "doc_id", "start", "n_tokens", "ids"]
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids, ends = unpack(row["plane_sizes"], row["planes"]), np.cumsum([0, *row["lengths"]])
                columns = [
                    pa.array([row["shard"]] * len(row["lengths"]), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(ends[:-1] + row["start"]),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    chunks = spark.read.parquet(path)
    # One small row for each shard, as many as there were writing tasks, so they can be broadcast.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    docs = chunks.mapInArrow(run, "shard int, doc_id long, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def stored_token_ids_job(spark: SparkSession, folder: str, end_id: int = 0) -> DataFrame:
    """Write the token ids of all documents, read them back and sum them up per document."""
    path = work_dir(spark, "token-ids")
    write_ids(read(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id)
    return read_ids(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
