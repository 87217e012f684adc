"""Lines that stand in many documents, removed from all but one of them, batch by batch.

What is known of all lines lies in sorted runs of line hashes: in how many documents
a line stands, and the largest id among these. A new batch of documents is merged
against the runs: lines that a run already shows to be common, with a larger id than
the batch has, need no further entry. What remains becomes a run of its own. Once a
level holds ``RUNS_A_LEVEL`` runs, they are merged into one run of the next level, so
a batch meets few runs however many came before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.text import Words, documents, per_slice, slices, span_hashes, texts_of
from paytally.operators.joins import saved, small
from paytally.session import work_path

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
BATCHES = 4
RUNS_A_LEVEL = 3
#: Rows of common lines up to which they are broadcast.
BROADCAST_LINES = 500_000

_RUN = "high long, low long, documents long, last long"
#: A second order of the byte values, for a second hash that is independent of the first.
_OTHER = np.random.default_rng(12).permutation(256).astype(np.uint8)


class _Lines:
    """The lines of several texts that have ``least`` characters without the space around them.

    For each: its text, its place among the text's lines, and two hashes of its lower-cased characters."""

    def __init__(self, texts: pa.Array, least: int):
        w = Words(texts, lower=True)
        breaks = np.flatnonzero(w.data == 10)
        number = np.searchsorted(breaks, w.starts)
        first = np.flatnonzero(np.diff(number + w.text, prepend=-1))
        last = np.append(first[1:], len(number))[:len(first)] - 1
        starts, ends = w.starts[first], w.ends[last]
        letters = np.concatenate(([0], np.cumsum((w.data & 0xC0) != 0x80)))
        long = np.flatnonzero(letters[ends] - letters[starts] >= least)
        starts, ends, first = starts[long], ends[long], first[long]
        self.text = w.text[first]
        self.place = number[first] - np.searchsorted(breaks, w.at[self.text])
        self.high = span_hashes(w.data, starts, ends).view(np.int64)
        self.low = span_hashes(_OTHER[w.data], starts, ends).view(np.int64)


class LineRuns:
    """What is known of the lines of all batches so far.

    ``levels`` holds the folders of the runs; give them to a later session to go on from there."""

    def __init__(self, spark: SparkSession, least_documents: int = LEAST_DOCUMENTS, levels: list[list[str]] | None = None):
        self.spark, self.least, self.levels = spark, least_documents, levels or [[]]

    def _read(self, folders: list[str]) -> DataFrame:
        runs = [self.spark.read.schema(_RUN).parquet(f) for f in folders]
        return reduce(DataFrame.union, runs) if runs else self.spark.createDataFrame([], _RUN)

    def _merged(self, folders: list[str]) -> DataFrame:
        return self._read(folders).groupBy("high", "low").agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))

    @staticmethod
    def _run(lines: DataFrame) -> str:
        return saved(lines.select("high", "low", "documents", "last").sortWithinPartitions("high", "low"))

    def add(self, batch: DataFrame) -> None:
        """Add the lines (``doc_id``, ``high``, ``low``) of documents that no earlier batch had."""
        own = batch.groupBy("high", "low").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last"))
        if known := sum(self.levels, []):
            common = self._read(known).filter(F.col("documents") >= self.least).hint("merge").alias("c")
            own = own.alias("o").join(common, (F.col("o.high") == F.col("c.high")) & (F.col("o.low") == F.col("c.low"))
                                      & (F.col("o.last") < F.col("c.last")), "left_anti")
        self.levels[0].append(self._run(own))
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= RUNS_A_LEVEL:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._run(self._merged(self.levels[level])))
                self.levels[level] = []

    def common(self) -> DataFrame:
        """The lines of enough documents, and the largest id (``last``) that has each."""
        return self._merged(sum(self.levels, [])).filter(F.col("documents") >= self.least)


def drop_repeated_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS,
                        batches: int = BATCHES) -> DataFrame:
    """Each row's ``doc_id``, its ``text`` without repeated lines, ``n_lines`` it had and ``n_dropped``.

    A line of at least ``least_chars`` characters that stands in ``least_documents`` documents or more
    stays only in the one with the largest id, there in all its places. Lines are the same if they differ
    only in the space around them and in the case of A to Z. A null text is one empty line. Rows that
    repeat an id are one document; rows without an id neither count nor lose lines."""
    spark = docs.sparkSession

    def keys(part: pa.RecordBatch) -> pa.RecordBatch:
        lines = _Lines(part.column("text"), least_chars)
        return pa.record_batch([part.column("doc_id").take(pa.array(lines.text)), pa.array(lines.high), pa.array(lines.low)],
                               names=["doc_id", "high", "low"])
    folder = work_path(spark, "lines")
    texts_of(docs).filter("doc_id is not null").mapInArrow(per_slice(keys), "doc_id long, high long, low long") \
        .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")).write.partitionBy("batch").parquet(folder)
    lines = spark.read.schema("doc_id long, high long, low long, batch int").parquet(folder)
    runs = LineRuns(spark, least_documents)
    for k in range(batches):
        runs.add(lines.filter(F.col("batch") == k))

    common = spark.read.schema(_RUN).parquet(saved(runs.common()))
    gone = lines.join(small(common, BROADCAST_LINES), ["high", "low"]).filter("doc_id < last") \
        .groupBy("doc_id").agg(F.collect_set("high").alias("gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _without(part, least_chars)
    return texts_of(docs).join(gone, "doc_id", "left").mapInArrow(cut, "doc_id long, text string, n_lines long, n_dropped long")


def _without(part: pa.RecordBatch, least_chars: int) -> pa.RecordBatch:
    """The texts without the lines whose hash is in their list ``gone``."""
    texts, gone = part.column("text").to_pylist(), part.column("gone")
    n_lines, n_dropped = [t.count("\n") + 1 for t in texts], [0] * len(texts)
    some = np.flatnonzero(np.array(gone.is_valid()))
    if len(some):
        lines = _Lines(part.column("text").take(pa.array(some)), least_chars)
        at = np.searchsorted(lines.text, np.arange(len(some) + 1))
        for k, row in enumerate(some):
            a, b = at[k], at[k + 1]
            places = set(lines.place[a:b][np.isin(lines.high[a:b], gone[int(row)].values.to_numpy())].tolist())
            texts[row] = "\n".join(line for i, line in enumerate(texts[row].split("\n")) if i not in places)
            n_dropped[row] = len(places)
    return pa.record_batch([part.column("doc_id"), pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
                            pa.array(n_dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For all documents, how many lines they lose to others and a digest of what they keep."""
    return drop_repeated_lines(documents(spark, folder)) \
        .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
