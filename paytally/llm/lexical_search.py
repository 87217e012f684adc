"""Ranked search without a document index: documents are read once for all items.

An Aho-Corasick automaton of all items' terms runs over each text. Every term has a
space on both sides, and so has every word of the text, so only whole words match.
That gives the terms' frequencies in each document. Once it is known how many
documents hold each term, a term's matches add to the scores of all items it
belongs to. Every task keeps the best documents of each item; the best of
all tasks are then ranked.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally.llm.text import bytes_of, documents, slices, texts_of
from paytally.operators.joins import materialize

BEST = 20
#: Bytes of item text whose terms share an automaton; more items take another pass over the documents.
BLOCK_BYTES = 8_000_000
#: Cells of the table of scores (documents by items) that a task fills at a time.
_CELLS = 2_000_000

_WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_UPPER = {c: c + 32 for c in range(65, 91)}
#: Each byte as it counts in terms: A to Z in lower case, a space for all that separates terms.
_TERM = np.full(256, 32, np.uint8)
for _first, _last in ((48, 57), (97, 122), (128, 255)):
    _TERM[_first:_last + 1] = np.arange(_first, _last + 1)
_TERM[65:91] = np.arange(97, 123)


def terms(text: str | None) -> list[str]:
    return _WORD.findall((text or "").translate(_UPPER))


class Items:
    """The terms of a block of items, each with the items that it belongs to and how often."""

    def __init__(self, rows: list[tuple]):
        held: dict = {}
        for item, text in rows:
            held.setdefault(item, Counter()).update(terms(text))
        self.ids = list(held)
        self.terms = sorted(set().union(*held.values()))
        number = {t: i for i, t in enumerate(self.terms)}
        links = sorted((number[t], i, n) for i, counts in enumerate(held.values()) for t, n in counts.items())
        term, self.item, self.times = np.array(links, np.int64).reshape(-1, 3).T
        self.at = np.searchsorted(term, np.arange(len(self.terms) + 1))

    def automaton(self):
        import ahocorasick
        found = ahocorasick.Automaton()
        for i, t in enumerate(self.terms):
            found.add_word(f" {t} ", i)
        found.make_automaton()
        return found


def _frequencies(docs: DataFrame, items: Items) -> DataFrame:
    """Per row: its number of terms, and which of the items' terms it holds how often."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        scan = items.automaton()
        for batch in batches:
            for part in slices(batch):
                data, at = bytes_of(part.column("text"))
                data = np.insert(_TERM[data], at[:-1], 32)   # a space before each text
                at = at + np.arange(len(at))
                letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                starts = np.concatenate(([0], np.cumsum((data[1:] != 32) & (data[:-1] == 32)), [0]))
                starts[-1] = starts[-2]
                found = np.fromiter(chain.from_iterable(scan.iter(data.tobytes().decode() + " ")), np.int64).reshape(-1, 2)
                row = np.searchsorted(letters[at], found[:, 0] - 1, side="right") - 1
                pair, tf = np.unique(row * len(items.terms) + found[:, 1], return_counts=True)
                ends = np.searchsorted(pair, np.arange(part.num_rows + 1) * len(items.terms))
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(starts[at[1:] - 1] - starts[at[:-1]]),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pair % max(1, len(items.terms)), pa.int32())),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tf))], names=["doc_id", "n", "term", "tf"])
    return texts_of(docs).mapInArrow(run, "doc_id long, n long, term array<int>, tf array<long>")


class _Best:
    """The best documents of each item among those added so far; equal scores by smaller id."""

    def __init__(self, items: int, most: int):
        self.most, self.least = most, np.ones(items, np.int64)
        self.rows = np.zeros((3, 0), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        item, value, doc = np.concatenate((self.rows, (item, scores[row, item], ids[row])), axis=1)
        order = np.lexsort((doc, -value, item))
        item, value, doc = item[order], value[order], doc[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        full = item[place == self.most - 1]
        self.least[full] = value[place == self.most - 1]
        self.rows = np.stack((item, value, doc))[:, place < self.most]


def _scored(found: DataFrame, items: Items, weights: np.ndarray, n_docs: int, n_terms: int, most: int) -> DataFrame:
    """The best documents of each item in each task."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        best, size = _Best(len(items.ids), most), max(1, _CELLS // max(1, len(items.ids)))
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                n = np.array(part.column("n"), np.int64)
                m = 100 - 25 + (25 * n * n_docs) // n_terms
                term, tf = part.column("term"), np.array(part.column("tf").flatten(), np.int64)
                row = np.repeat(np.arange(part.num_rows), np.array(term.value_lengths()))
                term = np.array(term.flatten(), np.int64)
                value = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 12 * m[row]))
                links = items.at[term + 1] - items.at[term]
                link = np.arange(links.sum()) + np.repeat(items.at[term] - np.cumsum(links) + links, links)
                scores = np.zeros((part.num_rows, len(items.ids)), np.int64)
                np.add.at(scores.ravel(), np.repeat(row, links) * len(items.ids) + items.item[link],
                          np.repeat(value, links) * items.times[link])
                best.add(scores, np.array(part.column("doc_id"), np.int64))
        item, value, doc = best.rows
        yield pa.record_batch([pa.array([items.ids[i] for i in item], pa.int64()), pa.array(doc), pa.array(value)],
                              names=["item_id", "doc_id", "score"])
    return found.mapInArrow(run, "item_id long, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[Items]:
    """The items in blocks of about ``BLOCK_BYTES``, so that an automaton's size is bounded."""
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null").distinct()
    n = math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES)
    for k in range(n):
        block = Items([tuple(r) for r in rows.filter(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k).collect()])
        if block.terms:
            yield block


def rank_documents(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """For each item (``item_id``, ``text``), its ``most`` best documents: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A rare term counts for more than a common one, further occurrences in a document for less and less, and in a
    long document for less than in a short one. Items and documents without terms, null texts included, are in no
    result. Repeated rows of an item count once, different texts under one id make up one item. Every row of
    documents is ranked for itself; rows without an id are left out."""
    docs, out = docs.filter("doc_id is not null"), None
    for block in _blocks(items):
        found = materialize(_frequencies(docs, block))
        total = found.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
        holding = {r["term"]: r["count"] for r in found.select(F.explode("term").alias("term")).groupBy("term").count().collect()}
        weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * holding.get(i, 0) + 1)))
                            for i in range(len(block.terms))], np.int64)
        best = _scored(found.filter(F.size("term") > 0), block, weights, total["docs"], total["terms"] or 1, most)
        out = best if out is None else out.union(best)
    if out is None:
        out = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return out.withColumn("rank", place).filter(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that fit each benchmark item best."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
