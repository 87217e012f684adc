"""Role repair of conversations, and their rendering as chat text.

A legal conversation opens with at most one system turn, then user and assistant
take turns, the assistant last. Where turns break this, the cheapest repair is found
by dynamic programming over the automaton of legal turns: a turn may keep its role,
take another one, or join the turn before it, and an empty turn may be put in.

A turn's choices form a small table of costs from state to state, and such tables
multiply. So a conversation that is spread over many tasks needs only one table from
each of them to settle the states at the seams; then every task repairs its stretch
alone, and no conversation has to fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.operators.joins import materialize

ROLES = ["system", "user", "assistant"]
#: Cost of each repair of one turn.
RELABEL, NAME_UNKNOWN, JOIN_SAME, JOIN_OTHER, INSERT = 3, 1, 1, 4, 4

#: States: the role of the last turn so far; START before any.
START, FAR = 3, 10 ** 9
_NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}


def _moves(role: int) -> list[tuple[int, int, int, str, int]]:
    """(state before, state after, cost, action, role of an empty turn put in first or -1) for a turn.

    ``role``: index in ROLES, or -1 for an unknown one."""
    out = []
    for state in range(4):
        ways = [(state, -1, 0)] + [(r, r, INSERT) for r in _NEXT[state]]
        for at, put, cost in ways:
            for new in _NEXT[at]:
                change = 0 if new == role else NAME_UNKNOWN if role < 0 else RELABEL
                out.append((state, new, cost + change, "relabel" if change else "keep", put))
        if state != START:
            out.append((state, state, JOIN_SAME if role in (state, -1) else JOIN_OTHER, "join", -1))
    return sorted(out, key=lambda m: m[2])


MOVES = {role: _moves(role) for role in (-1, 0, 1, 2)}
#: Cost of ending in each state; an assistant turn is put in after a user's, both after a system's.
ENDING = np.array([2 * INSERT, INSERT, 0, 0])


def _table(role: int) -> np.ndarray:
    cost = np.full((4, 4), FAR)
    for a, b, c, _, _ in MOVES[role]:
        cost[a, b] = min(cost[a, b], c)
    return cost


TABLES = {role: _table(role) for role in MOVES}


def _after(cost: np.ndarray, role: int) -> np.ndarray:
    """Least costs to each state after one more turn; ``cost`` may hold several rows."""
    return np.minimum((cost[..., :, None] + TABLES[role]).min(axis=-2), FAR)


def repair(roles: list[int], start: int = START, end: int | None = None) -> list[tuple[int, str, int]]:
    """The cheapest legal reading of turns in a row: for each its role, the action, and an empty turn before it.

    ``end``: the state to end in, if a later stretch has settled it."""
    cost = [np.where(np.arange(4) == start, 0, FAR)]
    for role in roles:
        cost.append(_after(cost[-1], role))
    state = int((cost[-1] + ENDING).argmin()) if end is None else end
    out = []
    for role, before in zip(reversed(roles), reversed(cost[:-1]), strict=True):
        a, b, _, action, put = min((m for m in MOVES[role] if m[1] == state), key=lambda m: before[m[0]] + m[2])
        out.append((b, action, put))
        state = a
    return out[::-1]


def _tag(role: int) -> str:
    return f"<|{ROLES[role]}|>\n"


END_TAG = "<|end|>\n"


def _rendered(text: str, role: int, action: str, put: int, first: bool, last: bool) -> str:
    """A turn's part of the chat text; the parts of a conversation in order make up the whole."""
    text = text.replace("<|", "< |")  # a text can't open or close turns
    head = "\n" if action == "join" else ("" if first else END_TAG) + (_tag(put) + END_TAG if put >= 0 else "") + _tag(role)
    tail = "" if not last else END_TAG + "".join(_tag(r) + END_TAG for r in range(role + 1, 3))
    return head + text + tail


def _stretches(batches) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """The rows of each conversation within a part, in order."""
    key, held = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        part, conv = (batch.column(c).to_pylist() for c in ("part", "conv_id"))
        cuts = [0, *(i for i in range(1, len(part)) if (part[i], conv[i]) != (part[i - 1], conv[i - 1])), len(part)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if (part[a], conv[a]) != key:
                if held:
                    yield key, held
                key, held = (part[a], conv[a]), []
            held.append(batch.slice(a, b - a))
    if held:
        yield key, held


def _seams(sorted_turns: DataFrame) -> dict[tuple[int, int | None], tuple[int, int | None]]:
    """States at both ends of each stretch of the conversations that lie in several parts.

    At most two stretches of a part can belong to such conversations, so their number follows the
    number of tasks and not that of the turns."""
    keys = sorted_turns.groupBy("conv_id").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")
    long = sorted_turns.select("part", "place", "conv_id", "role").join(
        F.broadcast(keys.select(F.col("conv_id").alias("_c"))), F.col("conv_id").eqNullSafe(F.col("_c")), "left_semi")

    def tables(batches) -> Iterator[pa.RecordBatch]:
        for (part, conv), rows in _stretches(batches):
            cost = np.where(np.eye(4, dtype=bool), 0, FAR)
            for batch in rows:
                for role in batch.column("role").to_pylist():
                    cost = _after(cost, role)
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([conv], pa.int64()),
                                   pa.array([cost.ravel()], pa.list_(pa.int64()))], names=["part", "conv_id", "cost"])
    found: dict[int | None, list] = {}
    for r in long.repartition("part").sortWithinPartitions("part", "place") \
            .mapInArrow(tables, "part int, conv_id long, cost array<long>").collect():
        found.setdefault(r["conv_id"], []).append((r["part"], np.array(r["cost"]).reshape(4, 4)))
    out = {}
    for conv, parts in found.items():
        parts.sort(key=lambda p: p[0])
        cost = [np.where(np.arange(4) == START, 0, FAR)]
        for _, table in parts:
            cost.append(np.minimum((cost[-1][:, None] + table).min(axis=0), FAR))
        state, last = int((cost[-1] + ENDING).argmin()), True
        for (part, table), before in zip(reversed(parts), reversed(cost[:-1]), strict=True):
            start = int((before + table[:, state]).argmin())
            out[part, conv] = (start, state, last)
            state, last = start, False
    return out


REPAIRED = "conv_id long, turn long, position long, role string, action string, rendered string"


def repair_roles(turns: DataFrame) -> DataFrame:
    """Each turn with its repaired role, what was done, and its part of the rendered chat text.

    The parts of a conversation, joined in the order of ``position``, are its whole chat text.
    Turns go by ``turn``, null first; equal turn numbers go by role and text, and repeated rows are
    turns of their own. Roles count in any case and without outer blanks; others and null are
    unknown. A null text is empty; turns with a null ``conv_id`` make up one conversation.
    """
    role = F.lower(F.trim("role"))
    code = F.coalesce(*(F.when(role == r, F.lit(i)) for i, r in enumerate(ROLES)), F.lit(-1))
    order = ["conv_id", "turn", "role", "key"]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        code.alias("role"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))

    def numbered(batches) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for b in batches:
            yield pa.record_batch([pa.array(np.full(b.num_rows, part, np.int32)), pa.array(np.arange(place, place + b.num_rows)),
                                   *(b.column(c) for c in ("conv_id", "turn", "role", "text"))],
                                  names=["part", "place", "conv_id", "turn", "role", "text"])
            place += b.num_rows
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        numbered, "part int, place long, conv_id long, turn long, role int, text string"))
    seams = _seams(placed)

    def repaired(batches) -> Iterator[pa.RecordBatch]:
        for (part, conv), held in _stretches(batches):
            start, end, closes = seams.get((part, conv), (START, None, True))
            table = pa.Table.from_batches(held)
            steps = repair(table.column("role").to_pylist(), start, end)
            texts = [_rendered(text, *step, first=start == START and k == 0, last=closes and k == len(steps) - 1)
                     for k, (text, step) in enumerate(zip(table.column("text").to_pylist(), steps, strict=True))]
            position = np.array(table.column("place")) + (part << 36)
            yield pa.record_batch([*(table.column(c).combine_chunks() for c in ("conv_id", "turn")), pa.array(position),
                                   pa.array([ROLES[r] for r, _, _ in steps]), pa.array([a for _, a, _ in steps]),
                                   pa.array(texts, pa.string())], names=[c.split()[0] for c in REPAIRED.split(", ")])
    return placed.repartition("part").sortWithinPartitions("part", "place").mapInArrow(repaired, REPAIRED)


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with repaired roles, as chat text."""
    return repair_roles(spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet"))
