"""Packing documents into training sequences of a fixed length.

Which pieces share a sequence is decided on the histogram of piece lengths, never
on the pieces, so the decision costs the same for any corpus. The configuration
program (how often to use each way of filling a sequence, so that every length is
covered) is solved by multiplicative weights: every length has a price, a knapsack
over all capacities finds the fillings worth most, and lengths that these cover
little get dearer. Any prices bound the number of sequences from below, and the
search ends when the bound stops rising. The program is then rounded with the best
prices: the longest length left, in the company worth most, fills as many sequences
as the counts allow. The pieces then look up their places by length and rank.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally.llm.text import documents, slices, texts_of
from paytally.llm.tokens import TokenEncoder, tokenizer_file
from paytally.operators.joins import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def cut_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 0) -> DataFrame:
    """Each text's ids with ``end_id`` added, cut where longer than ``size``.

    ``part`` and ``place`` number the pieces of each length within their task."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = TokenEncoder(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for rows in slices(batch):
                out = []
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist(), strict=True):
                    ids = np.append(encoder.ids(text), np.uint32(end_id)).astype("<u4", copy=False)
                    for k, start in enumerate(range(0, len(ids), size)):
                        piece = ids[start:start + size]
                        n = len(piece)
                        out.append((doc_id, k, start, n, zlib.crc32(piece), part, seen[n]))
                        seen[n] += 1
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _PIECE_TYPES, strict=True)],
                                      names=[c.split()[0] for c in PIECES.split(", ")])
    return texts_of(docs).mapInArrow(run, PIECES)


_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


def _worth(prices: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to ``size``: what its best filling is worth, and the length (by index) to start it with.

    -1 where the best filling leaves a token free."""
    best, first = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(int(lengths[0]), size + 1):
        n = int(np.searchsorted(lengths, room, side="right"))
        worth = prices[:n] + best[room - lengths[:n]]
        k = int(worth.argmax())
        best[room] = max(worth[k], best[room - 1])
        if worth[k] > best[room - 1]:
            first[room] = k
    return best, first


def _covered(lengths: np.ndarray, first: np.ndarray, uses: np.ndarray, size: int) -> np.ndarray:
    """Pieces of each length in the best fillings around every length, these used ``uses`` times."""
    filled = np.maximum.accumulate(np.where(first >= 0, np.arange(size + 1), 0))
    out, room = uses.copy(), filled[size - lengths]
    while (open_ := room > 0).any():
        uses, room = uses[open_], room[open_]
        out += np.bincount(first[room], uses, len(lengths))
        room = filled[room - lengths[first[room]]]
    return out


def learn_prices(lengths: np.ndarray, want: np.ndarray, size: int, step: float = 1.0, near: float = 0.02,
                 patience: int = 25, gain: float = 1e-3) -> tuple[np.ndarray, float]:
    """Prices at which no filling is worth over 1, and the number of sequences they prove to be needed.

    Ends once ``patience`` turns have raised that number by less than ``gain`` of itself."""
    weights, bounds, prices = np.log(lengths / size), [0.0], lengths / size
    while len(bounds) <= patience or bounds[-1] > bounds[-1 - patience] * (1 + gain):
        now = np.exp(weights - weights.max())
        best, first = _worth(now, lengths, size)
        bound = float(want @ now / best[size])
        if bound > bounds[-1]:
            prices = now / best[size]
        bounds.append(max(bound, bounds[-1]))
        short = 1 - (now + best[size - lengths]) / best[size]
        share = _covered(lengths, first, want * np.exp(-short / near), size) / want
        share /= share.max()
        weights -= step / np.sqrt(1 + len(bounds) / 10) * (share - np.average(share, weights=now * want))
    return prices, bounds[-1]


def plan_fillings(demand: dict[int, int], size: int, slacks: tuple[float, ...] = (4e-3, 0, 2)) -> list[tuple[int, dict[int, int]]]:
    """How often to use which filling, so that every piece in ``demand`` (count by length) has a place.

    The program is rounded with each slack in turn until a plan reaches the proven bound; the shortest stands."""
    lengths = np.array(sorted(demand), np.int64)
    if not len(lengths):
        return []
    want = np.array([demand[n] for n in lengths.tolist()], np.int64)
    prices, bound = learn_prices(lengths, want.astype(float), size)
    plans = []
    for slack in slacks:
        plans.append(_rounded(lengths, want, prices, size, slack))
        if _sequences(plans[-1]) <= np.ceil(bound - 1e-6):
            break
    return min(plans, key=_sequences)


def _sequences(plan: list[tuple[int, dict[int, int]]]) -> int:
    return sum(times for times, _ in plan)


def _rounded(lengths: np.ndarray, want: np.ndarray, prices: np.ndarray, size: int, slack: float,
             renew: int = 32) -> list[tuple[int, dict[int, int]]]:
    """Fillings around the longest length left, with the company worth most, as often as the counts allow.

    Of lengths whose worth differs by ``slack`` of a sequence at most, the longest goes first, as short ones fit in
    later. What rooms are worth is worked out anew every ``renew`` fillings, as lengths run out."""
    left, plan = want.copy(), []
    while left.any():  # each filling uses up one length at least
        some = np.flatnonzero(left)
        if len(plan) % renew == 0:
            best, _ = _worth(prices[some], lengths[some], size)
        spare, filling, room = left[some], defaultdict(int), size
        k = len(some) - 1
        while k >= 0:
            filling[int(some[k])] += 1
            spare[k] -= 1
            room -= int(lengths[some[k]])
            fit = np.flatnonzero((spare > 0) & (lengths[some] <= room))
            worth = prices[some[fit]] + best[room - lengths[some[fit]]]
            k = int(fit[worth >= worth.max() - slack][-1]) if len(fit) else -1
        times = min(int(left[i]) // n for i, n in filling.items())
        for i, n in filling.items():
            left[i] -= times * n
        plan.append((times, {int(lengths[i]): n for i, n in filling.items()}))
    return plan


def _lookup(plan: list[tuple[int, dict[int, int]]]) -> dict[str, np.ndarray]:
    """For each length, runs of ranks that share a filling, in the order of (length, rank)."""
    used, runs, sequence = defaultdict(int), [], 0
    for times, filling in plan:
        offset = 0
        for n, k in filling.items():
            runs.append((n, used[n], sequence, k, offset))
            used[n] += times * k
            offset += n * k
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "each", "offset"), table.T.copy(), strict=True))


def pack_sequences(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Sequences hold at most ``size`` tokens, without gaps. A null text is the end id alone; repeated
    rows are packed each on its own; an empty table gives no rows.
    """
    pieces = materialize(cut_pieces(docs, tokenizer, size, end_id))
    counts = pieces.groupBy("length", "part").agg((F.max("place") + 1).alias("n"))
    # At most ``size`` rows come to the driver: one for each length.
    demand = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = _lookup(plan_fillings(demand, size))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches) -> Iterator[pa.RecordBatch]:
        first = np.searchsorted(runs["length"], np.arange(size + 2))
        for batch in batches:
            if not batch.num_rows:
                continue
            length, rank = (np.asarray(batch.column(c)) for c in ("length", "rank"))
            run = np.empty(len(length), np.int64)
            for n in np.unique(length):
                rows, a, b = length == n, first[n], first[n + 1]
                run[rows] = a + np.searchsorted(runs["rank"][a:b], rank[rows], side="right") - 1
            turn, slot = np.divmod(rank - runs["rank"][run], runs["each"][run])
            yield pa.record_batch([*batch.columns[:5], pa.array(runs["sequence"][run] + turn),
                                   pa.array(runs["offset"][run] + slot * length)],
                                  names=[c.split()[0] for c in PLACED.split(", ")])
    return pieces.join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank")) \
        .mapInArrow(place, PLACED)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the 49k word vocabulary."""
    return pack_sequences(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
