"""Phrases whose words occur together far more often than apart, per language.

Every word starts a suffix of the text, cut off at the longest phrase's length. Equal
suffixes are counted where they are read, and sent to tasks by their first two words,
so all suffixes that begin with the same phrase meet in one task. There a multikey
quicksort splits them three ways by one word at a time: suffixes with a smaller, the
same or a larger word. The part with the same word is a phrase, and its size the
phrase's count. A part too small to hold a frequent phrase is left unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally.llm.text import LOWER, bytes_of, documents, mix, slices, span_hashes
from paytally.operators.joins import materialize, small

LONGEST = 3
LEAST_COUNT = 10
#: A phrase goes if a longer one that holds it has so many hundredths of its count.
INSIDE_PERCENT = 50
BEST = 2000
#: Words whose suffixes are sorted by one task.
WORDS_A_TASK = 2_000_000
#: Suffixes held in memory before equal ones are counted and passed on.
_HELD = 2_000_000
#: Rows of words up to which they are broadcast.
BROADCAST_WORDS = 500_000

_BREAK, _GAP = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP[list(b" \t.,;:!?\n\x0b\x0c\r")] = True


class _Pieces:
    """The words of several texts, with a key for each word of a language and the piece that it is in."""

    def __init__(self, part: pa.RecordBatch):
        data, at = bytes_of(part.column("text"))
        self.data = LOWER[data]
        inside = np.concatenate(([False], ~_GAP[self.data], [False]))
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.text = np.searchsorted(at, self.starts, side="right") - 1
        self.piece = np.searchsorted(np.flatnonzero(_BREAK[self.data]), self.starts) + self.text
        lang = np.array(part.column("key"), np.int64).view(np.uint64)
        self.keys = mix(span_hashes(self.data, self.starts, self.ends) + lang[self.text]) | np.uint64(1)   # 0 ends a piece


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    return docs.select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("key"))


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``key`` and count ``f`` of every word."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                p = _Pieces(part)
                keys, first, n = np.unique(p.keys, return_index=True, return_counts=True)
                words = [p.data[a:b].tobytes().decode() for a, b in zip(p.starts[first], p.ends[first], strict=True)]
                yield pa.record_batch([part.column("lang").take(pa.array(p.text[first])), pa.array(words, pa.string()),
                                       pa.array(keys.view(np.int64)), pa.array(n)], names=["lang", "word", "key", "n"])
    return texts.mapInArrow(run, "lang string, word string, key long, n long") \
        .groupBy("lang", "word", "key").agg(F.sum("n").alias("f"))


def _suffixes(texts: DataFrame, longest: int) -> DataFrame:
    """Suffixes of two words or more as keys ``w0``, ``w1`` and so on (0 beyond a piece's end), and how often each was met."""
    names = [f"w{k}" for k in range(longest)]

    def run(batches) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def counted() -> pa.RecordBatch:
            rows = np.concatenate(held, axis=1)
            whole = rows[0]
            for more in rows[1:]:
                whole = mix(whole) + more
            _, first, times = np.unique(whole, return_index=True, return_counts=True)
            return pa.record_batch([*(pa.array(r[first].view(np.int64)) for r in rows), pa.array(times)], names=[*names, "n"])
        for batch in batches:
            for part in slices(batch):
                p = _Pieces(part)
                rows = np.zeros((longest, len(p.keys)), np.uint64)
                for k in range(longest):
                    size = max(0, len(p.keys) - k)
                    rows[k, :size] = np.where(p.piece[k:] == p.piece[:size], p.keys[k:], np.uint64(0))
                held.append(rows[:, rows[1] != 0])
                n += held[-1].shape[1]
                if n > _HELD:
                    yield counted()
                    held, n = [], 0
        if n:
            yield counted()
    return texts.mapInArrow(run, ", ".join(f"{c} long" for c in names) + ", n long")


def frequent_prefixes(suffixes: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Length, a row that begins with it, and count of every prefix of two keys or more found ``least`` times.

    ``suffixes`` has one row for each place in the suffix and one column for each suffix."""
    order = np.arange(suffixes.shape[1])
    parts = [(0, len(order), 0)]
    while parts:
        start, end, depth = parts.pop()
        here = order[start:end]
        if counts[here].sum() < least:
            continue
        key = suffixes[depth][here]
        pivot = key[len(key) // 2]
        less, same = key < pivot, key == pivot
        equal = here[same]
        a = start + np.count_nonzero(less)
        b = a + len(equal)
        order[start:end] = np.concatenate((here[less], equal, here[~(less | same)]))
        parts += [(start, a, depth), (b, end, depth)]
        total = counts[equal].sum() if pivot else 0
        if total >= least:
            if depth:
                yield depth + 1, equal[0], total
            if depth + 1 < len(suffixes):
                parts.append((a, b, depth + 1))


def _phrases(suffixes: DataFrame, longest: int, least: int, tasks: int) -> DataFrame:
    """``words`` (their keys) and count ``a`` of all phrases of two words or more found ``least`` times."""
    schema = pa.schema([(c, pa.int64()) for c in suffixes.columns])

    def run(batches) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema)
        *rows, counts = (np.array(c.combine_chunks(), np.int64) for c in table.columns)
        rows = np.stack(rows)
        found = np.array(list(frequent_prefixes(rows, counts, least)), np.int64).reshape(-1, 3)
        for size in range(2, longest + 1):
            _, row, total = found[found[:, 0] == size].T
            at = pa.array(np.arange(len(row) + 1) * size, pa.int32())
            yield pa.record_batch([pa.ListArray.from_arrays(at, pa.array(rows[:size, row].T.ravel())), pa.array(total)],
                                  names=["words", "a"])
    return suffixes.repartition(tasks, "w0", "w1").mapInArrow(run, "words array<long>, a long")


def _parts(words: str, least: int, most: Column) -> Column:
    """All runs of ``least`` up to ``most`` words within a phrase."""
    w = F.col(words)
    return F.flatten(F.transform(F.sequence(F.lit(least), most), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(w) - size + 1), lambda start: F.slice(w, start, size))))


def _standing_alone(phrases: DataFrame, inside_percent: int) -> DataFrame:
    """The phrases without those that mostly occur as part of a longer one."""
    longer = phrases.filter(F.size("words") > 2) \
        .select("a", F.explode(_parts("words", 2, F.size("words") - 1)).alias("words")).groupBy("words").agg(F.max("a").alias("inside"))
    return phrases.join(longer, "words", "left") \
        .filter(F.col("inside").isNull() | (100 * F.col("inside") < inside_percent * F.col("a"))).drop("inside")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with the counts of both parts at its lowest-scoring cut, the first of equal ones.

    The score is a million times the square of the phrase's count over the product of the parts' counts,
    rounded down; in decimals, so exact for counts below 10^13."""
    w = F.col("words")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size(w) - 1)).alias("cut")) \
        .select("*", F.slice(w, F.lit(1), F.col("cut")).alias("first"), F.slice(w, F.col("cut") + 1, F.size(w)).alias("rest"))
    both = cuts.join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")
    a, left, right = (f"cast({c} as decimal(13,0))" for c in "alr")
    score = F.expr(f"({a} * {a} * cast(1000000 as decimal(7,0))) div ({left} * {right})")
    return both.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least")) \
        .select("words", "a", "least.l", "least.r", "least.score")


def find_collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT,
                      inside_percent: int = INSIDE_PERCENT, best: int = BEST) -> DataFrame:
    """Each language's ``best`` phrases: ``lang``, ``rank``, ``phrase``, its count ``a``, those of its parts
    (``l``, ``r``), of all the language's words (``n``), and ``score``.

    Texts are cut at sentence marks and line ends into pieces, and these into words at spaces and tabs; A to Z count in
    lower case. Phrases have two to ``longest`` words and stand ``least`` times within pieces. Equal scores rank by
    count, then by phrase. A null language is ``und``; null texts have no words; repeated rows all count."""
    texts = _texts(docs)
    words = materialize(_word_counts(texts))
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    tasks = (words.agg(F.sum("f")).first()[0] or 0) // WORDS_A_TASK + docs.sparkSession.sparkContext.defaultParallelism
    phrases = materialize(_phrases(_suffixes(texts, longest), longest, least, tasks))
    often = materialize(words.filter(F.col("f") >= least))
    counts = often.select(F.array("key").alias("words"), "f").union(phrases)
    scored = materialize(_scored(_standing_alone(phrases, inside_percent), counts))

    names = small(often.select("key", "lang", "word"), BROADCAST_WORDS)
    order = [F.desc("score"), F.desc("a")]
    top = scored.withColumn("key", F.col("words")[0]).join(names.drop("word"), "key").drop("key") \
        .withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= best).drop("rank")
    spelled = top.select("*", F.posexplode("words").alias("at", "key")).join(names.drop("lang"), "key") \
        .groupBy("lang", "words", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled")) \
        .withColumn("phrase", F.array_join("spelled.word", " "))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return spelled.withColumn("rank", place).filter(F.col("rank") <= best).join(F.broadcast(sizes), "lang") \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language among all documents."""
    return find_collocations(documents(spark, folder))
