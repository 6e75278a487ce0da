"""Token ids of a corpus in compact files, in document order.

A file is a Parquet file whose rows are blocks of whole documents. In a block,
ids are replaced by their rank in the block's own frequency order, so common
ids take one byte. Ranks are coded in one to four bytes, least byte first; the
lengths stand apart in control bytes, two bits for each rank, lowest bits
first. A block holds all that its decoding needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendweave.llm.textblocks import list_column, split_words, text_blocks, text_bytes
from spendweave.llm.wordids import word_table

BLOCK_COLUMNS = ("file long, block long, ids_before long, doc_ids array<long>, lengths array<long>, "
                 "ranked array<int>, control binary, data binary")

# Lengths (1-4) of the four ranks that a control byte describes.
LENGTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """The distinct ids by falling frequency, control bytes, and the coded ranks."""
    counts = np.bincount(ids)
    distinct = np.flatnonzero(counts).astype(ids.dtype)
    order = np.argsort(-counts[distinct], kind="stable")
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[distinct[order]] = np.arange(len(order))
    ranks = rank_of[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    padded[:len(ids)] = extra
    control = padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return (distinct[order], np.bitwise_or.reduce(control, axis=1).astype(np.uint8).tobytes(),
            data[np.arange(4) <= extra[:, None]].tobytes())


def unpack(ranked: np.ndarray, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids that pack() was given; `count` is how many."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    coded = np.frombuffer(data, np.uint8)
    ranks = np.zeros(count, np.int64)
    for k in range(4):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= coded[starts[longer] + k].astype(np.int64) << (8 * k)
    return ranked[ranks]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text with a word-level BPE tokenizer file and write the ids to `folder`.

    Documents stand in ascending order of doc_id over all files; rows without
    an id come first, rows with equal ids are ordered by text. Each document
    ends with `end_id`, which is all that a null or empty text has. The folder
    must be new.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, file = 0, TaskContext.get().partitionId()
        for block, (rows, texts) in enumerate(text_blocks(batches)):
            words = split_words(*(read := text_bytes(texts)))
            ids, counts = word_table(tokenizer).encode(read[0], *words[:3])
            ends = np.concatenate([[0], np.cumsum(counts)])[words.first[1:]]
            ids = np.insert(ids, ends, end_id)
            lengths = np.diff(ends, prepend=0) + 1
            ranked, control, data = pack(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([file]), pa.array([block]), pa.array([before]),
                 list_column(rows.column("doc_id"), [len(rows)]), list_column(lengths, [len(rows)]),
                 list_column(ranked, [len(ranked)], pa.int32()), pa.array([control]), pa.array([data])],
                ["file", "block", "ids_before", "doc_ids", "lengths", "ranked", "control", "data"])
            before += len(ids)

    (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, BLOCK_COLUMNS).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks of `folder`, with `start`: how many ids stand before each block in all files."""
    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(folder)
    sizes = blocks.select("file", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    # One row per written file, so the running total is over a few thousand rows at most.
    files = (sizes.groupBy("file").agg(F.sum("n").alias("n"))
             .select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("file_start")))
    return (blocks.join(F.broadcast(files), "file")
            .withColumn("start", F.col("file_start") + F.col("ids_before")))


def token_documents(blocks: DataFrame) -> DataFrame:
    """Per document: doc_id, start, n_tokens and ids_crc32, all decoded from the files."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (batch.slice(i, 1) for i in range(len(batch))):
                lists = {c: block.column(c).flatten() for c in ("doc_ids", "lengths", "ranked")}
                lengths = lists["lengths"].to_numpy(zero_copy_only=False)
                ids = unpack(lists["ranked"].to_numpy(zero_copy_only=False),
                             block.column("control")[0].as_py(), block.column("data")[0].as_py(),
                             int(lengths.sum())).astype("<u4")
                ends = np.cumsum(lengths)
                sums = [crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [lists["doc_ids"], pa.array(ends - lengths + block.column("start")[0].as_py()),
                     lists["lengths"], pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (blocks.select("doc_ids", "lengths", "ranked", "control", "data", "start")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))
