"""Quality rules: lines repeated across a host's documents, and simple counts per text.

Lines are compared by their words, lower-cased and with every digit read as 0. A
line that stands in more than ``line_percent`` of a host's different documents, and
in more than ``line_limit`` of them, is furniture (menus, notices, licence lines) and
is taken out; a document that has too little left is rejected. A group of copies or near copies counts as one document,
so a page isn't rejected for having been copied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.near_duplicates import find_groups
from paytally.llm.text import LOWER, Words, documents, mix, per_slice, slices, span_hashes, unused
from paytally.operators.joins import materialize, small, working_tables

LINE_LIMIT = 10
LINE_PERCENT = 2
LEAST_WORDS = 20
REPEAT_PERCENT = 30
#: Rows of hosts, lines or texts up to which a side is broadcast.
BROADCAST_ROWS = 1_000_000

_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1
_NORMAL = LOWER.copy()
_NORMAL[48:58] = 48
_STATS = ("row long, doc_id long, host string, content long, n_words long, word_chars long, n_symbols long, "
          "n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<long>")


def _per_text(sums: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(sums)))
    return total[at[1:]] - total[at[:-1]]


class Lines:
    """The lines with a word of several texts: where they lie, their words, and a hash of the words."""

    def __init__(self, texts: pa.Array):
        self.words = w = Words(texts)
        breaks = np.flatnonzero(w.data == 10)
        number = np.searchsorted(breaks, w.starts) + w.text
        first = np.flatnonzero(np.diff(number, prepend=-1))
        self.text = w.text[first]
        self.n_words = np.diff(np.append(first, len(number)))
        place = np.arange(len(number)) - np.repeat(first, self.n_words)
        normal = span_hashes(_NORMAL[w.data], w.starts, w.ends)
        keys = mix(normal + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.hashes = (np.add.reduceat(keys, first) if len(first) else keys).view(np.int64)
        edges = np.concatenate(([-1], breaks, [len(w.data)]))
        before = np.searchsorted(breaks, w.starts[first])
        self.starts = np.maximum(edges[before] + 1, w.at[self.text])
        self.ends = np.minimum(edges[before + 1], w.at[self.text + 1])


def _repeated_words(w: Words, size: int = 8) -> np.ndarray:
    """Per text, the words that lie in a window of ``size`` words found twice or more in it."""
    at, h = w.windows(size)
    keys = mix(h + w.text[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cover = np.zeros(len(w.starts) + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + size, -1)
    return _per_text(np.cumsum(cover)[:-1] > 0, w.first)


def _text_counts(texts: pa.Array) -> tuple[list[np.ndarray], Lines]:
    lines = Lines(texts)
    w, n = lines.words, len(texts)
    letters = np.concatenate(([0], np.cumsum((w.data & 0xC0) != 0x80)))
    raw = mix(span_hashes(w.data, lines.starts, lines.ends) + lines.text.astype(np.uint64))
    distinct = np.bincount(lines.text[np.unique(raw, return_index=True)[1]], minlength=n)
    return [w.counts, _per_text(letters[w.ends] - letters[w.starts], w.first), _per_text(_SYMBOLS[w.data], w.at),
            np.bincount(lines.text, minlength=n) - distinct, _repeated_words(w)], lines


def _sources(docs: DataFrame, host: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       F.xxhash64(text).alias("content"))


def _furniture(sources: DataFrame, rows: DataFrame, lines: DataFrame, line_limit: int, line_percent: float) -> DataFrame:
    """The lines, in all their places, that stand in too many documents of their host.

    Lines that are in too many different texts are counted again by groups of near copies."""
    sizes = materialize(rows.groupBy("host").agg(F.countDistinct("content").alias("size")))
    limit = F.greatest(F.lit(line_limit), F.col("size") * line_percent / 100)
    often = materialize(lines.groupBy("host", "line").agg(F.countDistinct("content").alias("documents"))
                        .filter(F.col("documents") > line_limit).join(small(sizes, BROADCAST_ROWS), "host")
                        .filter(F.col("documents") > limit).select("host", "line", limit.alias("limit")))
    held = materialize(lines.join(small(often, BROADCAST_ROWS), ["host", "line"]))
    contents = materialize(held.select("content").distinct())
    texts = materialize(sources.select("content", "text").join(small(contents, BROADCAST_ROWS), "content", "left_semi")
                        .dropDuplicates(["content"]).withColumnRenamed("content", "doc_id"))
    groups = find_groups(texts).select(F.col("doc_id").alias("content"), "component_id")
    common = materialize(held.join(groups, "content").groupBy("host", "line", "limit")
                         .agg(F.countDistinct("component_id").alias("documents"))
                         .filter(F.col("documents") > F.col("limit")).select("host", "line"))
    return held.join(small(common, BROADCAST_ROWS), ["host", "line"], "left_semi")


def judge(docs: DataFrame, host: str = "source", line_limit: int = LINE_LIMIT, least_words: int = LEAST_WORDS,
          repeat_percent: int = REPEAT_PERCENT, line_percent: float = LINE_PERCENT) -> DataFrame:
    """Counts and verdict for each row, and the hashes of its lines that are furniture.

    ``base_failed``: fewer than ``least_words`` words, or more than ``repeat_percent`` of them in
    repeated passages. ``kept``: passes that, and ``least_words`` words are left without furniture.
    A null text has no words and fails; rows with a null host form a host of their own; every
    repeated row gets its own verdict.
    """
    def run(batches) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in slices(batch):
                counts, lines = _text_counts(part.column("text"))
                at = pa.array(np.searchsorted(lines.text, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.record_batch(
                    [pa.array(np.arange(row, row + part.num_rows)), part.column("doc_id"), part.column("host"),
                     part.column("content"), *map(pa.array, counts),
                     pa.ListArray.from_arrays(at, pa.array(lines.hashes)),
                     pa.ListArray.from_arrays(at, pa.array(lines.n_words))],
                    names=[c.split()[0] for c in _STATS.split(", ")])
                row += part.num_rows
    sources = _sources(docs, host)
    rows = materialize(sources.mapInArrow(run, _STATS))
    lines = rows.select("row", "host", "content", F.explode(F.arrays_zip("lines", "line_words")).alias("l")) \
        .select("row", "host", "content", F.col("l.lines").alias("line"), F.col("l.line_words").alias("n"))
    removed = _furniture(sources, rows, lines, line_limit, line_percent).groupBy("row") \
        .agg(F.sum("n").alias("n_removed_words"), F.collect_set("line").alias("removed_lines"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.col("n_removed_words")
    return rows.drop("lines", "line_words", "host").join(removed, "row", "left").drop("row") \
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0))) \
        .withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= least_words))


def without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the lines whose hash is in its list; other lines stay as they are."""
    lines, out = Lines(texts), texts.to_pylist()
    for k, hashes in enumerate(removed.to_pylist()):
        if hashes:
            a, b = np.searchsorted(lines.text, (k, k + 1))
            gone = np.isin(lines.hashes[a:b], hashes)
            raw, base, keep, at = out[k].encode(), int(lines.words.at[k]), [], 0
            for start, end in zip(lines.starts[a:b][gone] - base, lines.ends[a:b][gone] - base, strict=True):
                keep.append(raw[at:start])
                at = min(end + 1, len(raw))
            out[k] = b"".join([*keep, raw[at:]]).decode()
    return pa.array(out, pa.string())


def keep_good_documents(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that pass ``judge``, without their furniture lines; all columns stay.

    ``n_chars``, where there is one, follows the new text."""
    columns = docs.columns
    own, hashed, gone = (unused(columns, c) for c in ("id", "content", "removed"))
    with working_tables(docs.sparkSession) as keep:
        verdicts = keep(judge(docs, host, **limits).filter("kept")
                        .select(F.col("doc_id").alias(own), F.col("content").alias(hashed), F.col("removed_lines").alias(gone))
                        .dropDuplicates([own, hashed]))
    content = F.xxhash64(F.coalesce("text", F.lit("")))
    found = docs.join(verdicts, docs["doc_id"].eqNullSafe(F.col(own)) & (content == F.col(hashed)))

    def rows(part: pa.RecordBatch) -> pa.RecordBatch:
        text = without_lines(part.column("text"), part.column(gone))
        return pa.record_batch([text if c == "text" else part.column(c) for c in columns], names=columns)
    out = found.select(*[docs[c] for c in columns], gone).mapInArrow(per_slice(rows), docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents, hosts being their sources."""
    return judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_removed_words")
