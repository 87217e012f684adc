"""Token ids on disk, bit-packed at a fixed width.

Layout: a Parquet folder ``blocks`` and a small Parquet folder ``parts``. A block
holds whole documents in ascending id order:

* ``part``, ``block``: the sorted part of the corpus and the block's place in it;
* ``part_offset``: ids of the part before this block;
* ``bits``: width of an id, the least that holds the vocabulary;
* ``doc_ids``, ``ends``: the documents and where each one's ids end in the block;
* ``ids``: the packed ids. Every 64 ids fill ``bits`` little-endian 64-bit words, so
  id ``i`` of a block starts at bit ``i * bits``: any run of ids can be read alone,
  and whole columns of ids unpack with one numpy operation.

``parts`` gives the ids before each part, which makes a block's place in the whole
corpus ``first_id + part_offset``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally.llm.text import documents, slices, texts_of
from paytally.llm.tokens import TokenEncoder, tokenizer_file
from paytally.session import work_path

BLOCK_SCHEMA = ("part int, block long, part_offset long, n_ids long, bits int, doc_ids array<long>, "
                "ends array<long>, ids binary")


def bits_for(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2 ** bits`` (at most 32 bits), 64 of them to ``bits`` 64-bit words."""
    rows = np.zeros(-(-len(ids) // 64) * 64, np.uint64)
    rows[:len(ids)] = ids
    columns = np.ascontiguousarray(rows.reshape(-1, 64).T)
    words = np.zeros((bits, columns.shape[1]), "<u8")
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        words[word] |= columns[k] << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= columns[k] >> np.uint64(64 - shift)
    return words.T.tobytes()


def unpack(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block; reads only the words that hold them."""
    first, last = start // 64, -(-stop // 64)
    words = np.ascontiguousarray(np.frombuffer(data, "<u8").reshape(-1, bits)[first:last].T)
    mask = np.uint64((1 << bits) - 1)
    columns = np.empty((64, last - first), "<u4")
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        value = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[word + 1] << np.uint64(64 - shift))
        columns[k] = value & mask
    return columns.T.ravel()[start - first * 64:stop - first * 64]


def write_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encodes every whole text, adds ``end_id`` to each document and writes the folder ``path``.

    A null text gives the end id alone; a null document id sorts first; repeated rows are all kept.
    """
    def run(batches) -> Iterator[pa.RecordBatch]:
        encoder, part, block, before = TokenEncoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        bits = bits_for(max(encoder.vocabulary_size, end_id + 1))
        end = np.array([end_id], "<u4")
        for batch in batches:
            for rows in slices(batch):
                found = [x for t in rows.column("text").to_pylist() for x in (encoder.ids(t), end)]
                ends = np.cumsum([len(x) for x in found])[1::2]
                n = int(ends[-1])
                yield pa.record_batch(
                    [pa.array([part], pa.int32()), pa.array([block], pa.int64()), pa.array([before], pa.int64()),
                     pa.array([n], pa.int64()), pa.array([bits], pa.int32()),
                     pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([ends], pa.list_(pa.int64())),
                     pa.array([pack(np.concatenate(found), bits)], pa.binary())],
                    names=["part", "block", "part_offset", "n_ids", "bits", "doc_ids", "ends", "ids"])
                block, before = block + 1, before + n
    spark = docs.sparkSession
    order = ["doc_id", F.xxhash64("text")]
    texts_of(docs).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, BLOCK_SCHEMA) \
        .write.option("compression", "none").parquet(f"{path}/blocks")
    # One row for each part that Spark wrote, so a window over all of them stays small.
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("first_id")) \
        .write.parquet(f"{path}/parts")


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    blocks, parts = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/parts")
    return blocks.join(F.broadcast(parts), "part").select(
        (F.col("first_id") + F.col("part_offset")).alias("start"), "bits", "doc_ids", "ends", "ids")


def _per_document(batches) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            ends = np.array(row.column("ends")[0].values)
            yield row, row.column("start")[0].as_py(), np.concatenate(([0], ends)), \
                unpack(row.column("ids")[0].as_buffer(), row.column("bits")[0].as_py(), 0, int(ends[-1]))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Per document: its id, the ids of all documents before it, and its own ids."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for row, start, at, ids in _per_document(batches):
            yield pa.record_batch([row.column("doc_ids")[0].values, pa.array(start + at[:-1]),
                                   pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))],
                                  names=["doc_id", "start", "ids"])
    return _blocks(spark, path).mapInArrow(run, "doc_id long, start long, ids array<int>")


def id_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document: where its ids start in the corpus, how many there are, and their CRC-32."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for row, start, at, ids in _per_document(batches):
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.record_batch([row.column("doc_ids")[0].values, pa.array(start + at[:-1]),
                                   pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return _blocks(spark, path).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' ids with the 50k byte-level vocabulary and reads the files back."""
    path = work_path(spark, "token-ids")
    write_ids(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), path)
    return id_checksums(spark, path)
