"""Benchmark passages in documents, with up to a tenth of their letters changed.

Texts are compared by their letters and digits alone, in lower case. If a passage of
``n`` characters occurs with at most ``e`` edits, the two share at least
``n - q + 1 - q * e`` runs of ``q`` characters, and all of them lie near one diagonal
(place in the document less place in the passage). So shared runs are counted in
overlapping bands of diagonals, bands that reach the bound are kept, and an alignment
within the band decides. Nothing within the edit budget can be missed.

A document may quote only part of a passage. So the same bound and alignment also serve
for excerpts, shorter stretches that start every few letters of each passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.text import bytes_of, documents, per_slice, slices, texts_of

Q = 8
EDIT_RATE = 0.1
#: Characters of a passage; a longer benchmark text is cut into passages that overlap by half.
PASSAGE = 512
#: Characters of an excerpt, and from the start of one to the next; a quotation as long as both together holds a whole one.
EXCERPT = 160
STEP = 40
#: Benchmark text indexed at once, in bytes; more is searched block by block.
BLOCK_BYTES = 2_000_000

_KEPT = np.ones(256, bool)
_KEPT[:128] = [chr(b).isalnum() for b in range(128)]
#: Second bytes of Latin-1 characters that are neither letters nor digits.
_LATIN_SIGNS = np.zeros(256, bool)
_LATIN_SIGNS[[ord(c) for c in "\xa0¡¢£¤¥¦§¨©«¬\xad®¯°±´¶·¸»¿"]] = True
_FILTER_BITS = 22


def _foreign_signs(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to punctuation or spaces beyond ASCII, such as curly quotes, dashes and no-break spaces."""
    out = np.zeros(len(data), bool)
    first, second = data[:-1], data[1:]
    two = np.flatnonzero((first == 0xC2) & _LATIN_SIGNS[second])
    three = np.flatnonzero((first == 0xE2) & ((second == 0x80) | (second == 0x81)) | (first == 0xE3) & (second == 0x80))
    for at in (two, two + 1, three, three + 1, three + 2):
        out[at] = True
    return out


def squeeze(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased letters and digits of all texts, and where each text starts."""
    data, at = bytes_of(pc.utf8_lower(texts))
    kept = _KEPT[data] & ~_foreign_signs(data)
    return data[kept], np.concatenate(([0], np.cumsum(kept)))[at]


def grams(data: np.ndarray) -> np.ndarray:
    """Each run of eight bytes as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    x = data.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | x[step:] << np.uint64(8 * step)
    return x


def edits_in_band(passage: np.ndarray, text: np.ndarray, first: int, last: int) -> int:
    """Fewest edits that turn the passage into a stretch of ``text``, on diagonals ``first`` to ``last``."""
    width = last - first + 1
    far, steps = len(passage) + len(text) + 1, np.arange(width)
    padded = np.full(len(text) + 2 * (width + len(passage)), -1, np.int16)
    shift = width + len(passage)
    padded[shift:shift + len(text)] = text
    cost = np.zeros(width, np.int64)
    where = first + steps
    cost[(where < 0) | (where > len(text))] = far
    for i, letter in enumerate(passage.tolist()):
        at = first + i + shift
        ahead = padded[max(0, at):max(0, at) + width]
        if len(ahead) < width or at < 0:
            ahead = np.array([padded[k] if 0 <= k < len(padded) else -1 for k in range(at, at + width)])
        match = cost + np.where(ahead < 0, far, ahead != letter)
        match[:-1] = np.minimum(match[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(match - steps) + steps
    return int(cost.min())


def edit_budget(lengths: np.ndarray, rate: float) -> np.ndarray:
    """Edits allowed in stretches of these lengths; few enough that a run of letters must be shared."""
    return np.minimum((rate * lengths).astype(np.int64), (lengths - Q) // Q)


def in_bands(text: np.ndarray, passage: np.ndarray, diagonal: np.ndarray, budget: np.ndarray) -> tuple[np.ndarray, ...]:
    """Shared runs by (text, passage, first diagonal of a band): the bands, how many runs each has, and the runs in their order."""
    reach = budget[passage] + 1  # bands are twice as wide and start every ``reach`` diagonals
    number = diagonal // reach
    rows = np.concatenate([np.stack((text, passage, number - k), axis=1) for k in (0, 1)])
    order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(rows, axis=0) != 0).any(axis=1)))[:len(rows)])
    counts = np.diff(np.append(first, len(rows)))
    rows = rows[first]
    rows[:, 2] *= budget[rows[:, 1]] + 1
    return rows, counts, first, order % max(1, len(text))


class Passages:
    """An index of benchmark passages that finds them in texts."""

    def __init__(self, items: list[tuple[int, str]], rate: float = EDIT_RATE):
        self.items, self.letters = [], []
        for item, text in items:
            data, _ = squeeze(pa.array([text or ""], pa.string()))
            last = max(0, len(data) - PASSAGE)
            for start in [*range(0, last, PASSAGE // 2), last]:
                if len(piece := data[start:start + PASSAGE]) >= Q:
                    self.items.append(item)
                    self.letters.append(piece)
        lengths = np.array([len(x) for x in self.letters], np.int64)
        self.budget = edit_budget(lengths, rate)
        self.least = lengths - Q + 1 - Q * self.budget
        self.part_budget = np.full(len(lengths), edit_budget(np.array([EXCERPT]), rate)[0])
        self.part_least = EXCERPT - Q + 1 - Q * int(edit_budget(np.array([EXCERPT]), rate)[0])
        self.long = lengths > EXCERPT
        found = [grams(x) for x in self.letters]
        keys = np.concatenate(found) if found else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.passage = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        self.place = (np.concatenate([np.arange(len(g)) for g in found]) if found else np.zeros(0, np.int64))[order]
        self.may = np.zeros(1 << _FILTER_BITS, bool)
        self.may[self._slot(keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)

    def shared(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, passage, place in the passage and diagonal of every shared run."""
        codes = grams(data)
        where = np.flatnonzero(self.may[self._slot(codes)])
        low, high = (np.searchsorted(self.keys, codes[where], side=s) for s in ("left", "right"))
        n = high - low
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        spot = np.repeat(where, n)
        text = np.searchsorted(at, spot, side="right") - 1
        passage = self.passage[entry]
        return text, passage, self.place[entry], spot - at[text] - self.place[entry]

    def regions(self, text: np.ndarray, passage: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Rows of (text, passage, first diagonal) whose band shares enough runs."""
        rows, counts, _, _ = in_bands(text, passage, diagonal, self.budget)
        return rows[counts >= self.least[rows[:, 1]]]

    def excerpts(self, text: np.ndarray, passage: np.ndarray, place: np.ndarray, diagonal: np.ndarray) -> Iterator[tuple[int, ...]]:
        """(text, passage, first diagonal, start) of the excerpts that share enough runs within a band."""
        some = self.long[passage]
        text, passage, place, diagonal = text[some], passage[some], place[some], diagonal[some]
        rows, counts, first, order = in_bands(text, passage, diagonal, self.part_budget)
        for k in np.flatnonzero(counts >= self.part_least):
            places = np.sort(place[order[first[k]:first[k] + counts[k]]])
            last = len(self.letters[rows[k, 1]]) - EXCERPT
            starts = np.append(np.arange(0, last, STEP), last)
            held = np.searchsorted(places, starts + EXCERPT - Q + 1) - np.searchsorted(places, starts)
            for start in starts[held >= self.part_least].tolist():
                yield (*rows[k].tolist(), start)

    def find(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """(row, item, edits) of every item found, with the fewest edits of its passages in each row.

        Where no whole passage is found, the edits are those of the best excerpt."""
        data, at = squeeze(texts)
        best: dict[tuple[int, int], int] = {}
        parts: dict[tuple[int, int], int] = {}

        def align(found: dict[tuple[int, int], int], text: int, item: int, letters: np.ndarray, diagonal: int, budget: int) -> None:
            if found.get((text, item)) == 0:
                return
            start = max(0, diagonal - budget)
            near = data[at[text] + start:min(at[text + 1], at[text] + max(0, diagonal + len(letters) + 3 * budget + 2))]
            edits = 0 if letters.tobytes() in near.tobytes() else \
                edits_in_band(letters, near, diagonal - budget - start, diagonal + 3 * budget + 1 - start)
            if edits <= budget:
                found[text, item] = min(edits, found.get((text, item), edits))
        text, passage, place, diagonal = self.shared(data, at)
        for row, k, band in self.regions(text, passage, diagonal).tolist():
            align(best, row, self.items[k], self.letters[k], band, int(self.budget[k]))
        for row, k, band, start in self.excerpts(text, passage, place, diagonal):
            if (row, self.items[k]) not in best:
                align(parts, row, self.items[k], self.letters[k][start:start + EXCERPT], band + start, int(self.part_budget[k]))
        return [(*key, edits) for key, edits in (parts | best).items()]


def blocks(benchmark: DataFrame, most: int = BLOCK_BYTES) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's rows in blocks of about ``most`` bytes, one at a time on the driver."""
    rows = benchmark.select("item_id", "text").filter(F.col("text").isNotNull())
    n = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // most)
    for k in range(n):
        part = rows if n == 1 else rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k)
        yield [(r["item_id"], r["text"]) for r in part.collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every (document, benchmark item) pair with a passage in common, and its fewest edits.

    Null texts and items of fewer than eight letters match nothing; each repeated row reports its own.
    """
    def search(items):
        def run(batches) -> Iterator[pa.RecordBatch]:
            index = Passages(items)
            for batch in batches:
                for part in slices(batch):
                    if found := index.find(part.column("text")):
                        row, item, edits = zip(*found, strict=True)
                        yield pa.record_batch([part.column("doc_id").take(pa.array(row)), pa.array(item, pa.int64()),
                                               pa.array(edits, pa.int64())], names=["doc_id", "item_id", "edits"])
        return texts_of(docs).mapInArrow(run, "doc_id long, item_id long, edits long")
    found = [search(items) for items in blocks(benchmark)]
    out = found[0] if found else docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits long")
    for more in found[1:]:
        out = out.union(more)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold a benchmark passage; all columns stay."""
    def clean(items):
        def run(batches) -> Iterator[pa.RecordBatch]:
            index = Passages(items)

            def rows(part: pa.RecordBatch) -> pa.RecordBatch:
                keep = np.ones(part.num_rows, bool)
                keep[[row for row, _, _ in index.find(part.column("text").fill_null(""))]] = False
                return part.filter(pa.array(keep))
            yield from per_slice(rows)(batches)
        return run
    for items in blocks(benchmark):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
