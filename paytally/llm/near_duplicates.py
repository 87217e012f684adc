"""Near-duplicate documents: an exact Jaccard join of their word shingles.

Two sets of a Jaccard similarity of ``t`` or more must share tokens early on when
both are sorted from rare to common: a set of ``n`` shingles meets any partner in
``k`` tokens of its first ``n - ceil(t * n) + k``. Each document has its own ``k``: the
more candidates its first tokens bring, the longer its prefix and the more shared
tokens it takes to become a candidate.

Big groups of near copies don't become all pairs. Equal sets are joined first. Then
every document meets one random other in each posting list it is in; where such a pair
is similar, it links. Such rounds go on while long lists still mix many components and
new links appear. In the components that arise, only documents of different
components are still compared, so every link that could join two of them is found.
A 1024-bit sketch of each set gives a lower bound for the difference of two sets, and
drops most pairs before the sets themselves are compared. Long sets fill such a sketch, so
the pairs left are compared by 16 bits of each shingle before whole sets are moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytally.llm.text import Words, documents, mix, slices, texts_of
from paytally.operators.components import components
from paytally.operators.joins import materialize, small, working_tables

SHINGLE = 5
PERCENT = 75
#: Most tokens that a pair must share before it is compared.
MOST_SHARED = 4
#: Shingles whose frequency is told apart when sorting; the choice changes speed, never results.
COMMON_SHINGLES = 1 << 17
#: Rows of ids up to which a side is broadcast.
BROADCAST_IDS = 1_000_000
#: Entries of a list up to which its pairs are formed first and their sketches compared once for each pair.
SHORT_LIST = 16
#: Pairs to compare for each list entry, above which another round of random meetings comes first.
PAIRS_AN_ENTRY = 4
#: Rounds end with one that brings fewer new links than one for so many linked documents.
FEW_LINKS = 5

_BITS = np.uint64(48)
_LOW = np.uint64((1 << 48) - 1)
_SKETCH = [f"s{i}" for i in range(16)]


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as sorted 48-bit hashes, and where each text's begin."""
    w = Words(texts, lower=True)
    at, h = w.windows(size)
    text = w.text[at]
    for n in range(1, size):
        short = np.flatnonzero(w.counts == n)
        whole = w.hashes[w.first[short]]
        for k in range(1, n):
            whole = mix(whole) + w.hashes[w.first[short] + k]
        text, h = np.concatenate((text, short)), np.concatenate((h, mix(whole + np.uint64(n))))
    keys = np.unique(text.astype(np.uint64) << _BITS | h & _LOW)
    return keys & _LOW, np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << _BITS)


def common_shingles(docs: DataFrame, most: int = COMMON_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` most common shingles over all documents, sorted, and the logarithm of their counts.

    Tasks report shingles that they meet repeatedly, so a count may fall short by one for each task."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def counted() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(values[counts > 1].astype(np.int64)), pa.array(counts[counts > 1])],
                                   names=["token", "n"])
        for batch in batches:
            for part in slices(batch):
                held.append(shingles(part.column("text"))[0])
                n += len(held[-1])
                if n > 3_000_000:
                    yield counted()
                    held, n = [], 0
        if held:
            yield counted()
    found = texts_of(docs).mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")) \
        .filter("n > 3").orderBy(F.desc("n"), "token").limit(most).toArrow()
    token, n = (np.array(found.column(c).combine_chunks(), np.int64).astype(np.uint64) for c in ("token", "n"))
    order = np.argsort(token)
    return token[order], np.log2(np.maximum(n[order], 1)).astype(np.uint64)


class _Ranks:
    """How common a shingle is: 0 for all but the most common ones."""

    def __init__(self, tokens: np.ndarray, levels: np.ndarray):
        self.tokens, self.levels = tokens, levels
        self.may = np.zeros(1 << 20, bool)
        self.may[tokens & np.uint64((1 << 20) - 1)] = True

    def __call__(self, shingle: np.ndarray) -> np.ndarray:
        out = np.zeros(len(shingle), np.uint64)
        where = np.flatnonzero(self.may[shingle & np.uint64((1 << 20) - 1)])
        spot = np.searchsorted(self.tokens, shingle[where])
        hit = spot < len(self.tokens)
        where, spot = where[hit], spot[hit]
        same = self.tokens[spot] == shingle[where]
        out[where[same]] = np.minimum(self.levels[spot[same]], np.uint64(31))
        return out


def _summaries(docs: DataFrame, percent: int) -> DataFrame:
    """Per row: size and two checksums of its set, the sketch, and the prefix from rare to common."""
    common = common_shingles(docs)

    def run(batches) -> Iterator[pa.RecordBatch]:
        ranks = _Ranks(*common)
        for batch in batches:
            for part in slices(batch):
                sets, at = shingles(part.column("text"))
                n = np.diff(at)
                text = np.repeat(np.arange(len(n)), n)
                order = np.argsort(text.astype(np.uint64) << _BITS | ranks(sets) << np.uint64(43) | sets >> np.uint64(5))
                keep = np.minimum(n, n - -(-percent * n // 100) + MOST_SHARED)
                first = order[np.arange(len(sets)) - at[text] < keep[text]]
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets + np.uint64(k)), dtype=np.uint64)))
                        for k in (1, 2)]
                bits = np.bincount(text * 1024 + (mix(sets) >> np.uint64(54)).astype(np.int64), minlength=1024 * len(n))
                sketch = np.packbits((bits & 1).astype(np.uint8).reshape(-1, 1024), axis=1).view(np.int64)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(n), *(pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums),
                     *map(pa.array, np.ascontiguousarray(sketch.T)),
                     pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(keep))), pa.int32()),
                                              pa.array(sets[first].astype(np.int64)))],
                    names=["doc_id", "n", "sum1", "sum2", *_SKETCH, "prefix"])
    return texts_of(docs).mapInArrow(run, "doc_id long, n long, sum1 long, sum2 long, "
                                     + ", ".join(f"{s} long" for s in _SKETCH) + ", prefix array<long>")


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """False only for pairs that the sketches or the sizes prove to be less similar."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * _apart(x, y) <= (100 - percent) * (n + m))


def _apart(x: str, y: str) -> Column:
    """So many shingles at least are in only one of the two sets."""
    bits = [F.bit_count(F.col(f"{x}.{s}").bitwiseXOR(F.col(f"{y}.{s}"))) for s in _SKETCH]
    return sum(bits[1:], bits[0])


def _likely(pairs: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that may be similar, with the facts of both as ``x`` and ``y``."""
    x, y = (facts.select(F.col("doc_id").alias(c), *facts.columns[1:]) for c in "ab")
    return pairs.join(x.alias("x"), "a").join(y.alias("y"), "b").filter(_may_be_similar("x", "y", percent))


def _nearest(met: DataFrame, facts: DataFrame, percent: int, most: int = 2) -> DataFrame:
    """For each document the ``most`` likely copies among those it met that have a smaller id.

    These links only save work later on, so pairs too long for their sketches count only if they
    met in several lists."""
    size = F.col("x.n") + F.col("y.n")
    near = Window.partitionBy("b").orderBy(F.col("apart") / F.col("size"), "a")
    return _likely(met, facts, percent).filter((F.col("lists") > 1) | (size < 2000)) \
        .select("a", "b", _apart("x", "y").alias("apart"), size.alias("size")) \
        .withColumn("turn", F.row_number().over(near)).filter(F.col("turn") <= most).select("a", "b")


def _sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sets of all documents in the pairs: ``n``, ``tokens`` and ``short``, 16 bits of each token."""
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets, at = shingles(part.column("text"))
                lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x))
                         for x in (sets.astype(np.uint16).view(np.int16), sets.astype(np.int64))]
                yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(at)), *lists], names=["doc_id", "n", "short", "tokens"])
    return texts_of(docs).join(_ends(pairs), "doc_id", "left_semi") \
        .mapInArrow(run, "doc_id long, n long, short array<short>, tokens array<long>")


def _ends(pairs: DataFrame) -> DataFrame:
    """The ids in the pairs, once each."""
    return small(materialize(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()), BROADCAST_IDS)


def _roughly_similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs without those whose sets differ too much even where tokens of the same 16 bits count as one."""
    x, y = (sets.select(F.col("doc_id").alias(c), F.col("n").alias(f"n{c}"), F.col("short").alias(f"short{c}")) for c in "ab")
    apart = F.size(F.array_union("shorta", "shortb")) - F.size(F.array_intersect("shorta", "shortb"))
    return pairs.join(x, "a").join(y, "b").filter((100 + percent) * apart <= (100 - percent) * (F.col("na") + F.col("nb"))) \
        .select("a", "b").distinct()


def _similar(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose whole sets are similar enough."""
    with working_tables(docs.sparkSession) as keep:
        pairs = materialize(pairs)
        sets = materialize(_sets(docs, pairs))
        pairs = materialize(_roughly_similar(pairs, sets, percent))
        sets = sets.join(_ends(pairs), "doc_id", "left_semi")
        both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("x")), "a") \
            .join(sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("y")), "b") \
            .select("a", "b", (F.size("x") + F.size("y")).alias("n"), F.size(F.array_intersect("x", "y")).alias("shared"))
        return keep(both.filter(100 * F.col("shared") >= percent * (F.col("n") - F.col("shared"))).select("a", "b"))


def find_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Each row's set size and component: the smallest id reachable over links of ``percent`` similarity.

    Texts without words, null ones included, link with nothing. Rows that repeat an id are one
    document with several texts; a row without an id has no component.
    """
    with working_tables(docs.sparkSession) as keep:
        return keep(_groups(docs, percent))


def _groups(docs: DataFrame, percent: int) -> DataFrame:
    rows = materialize(_summaries(docs, percent))
    full = rows.filter("n > 0 and doc_id is not null")
    same = ["n", "sum1", "sum2"]
    classes = materialize(full.groupBy(*same).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last"))
    copies = materialize(full.select("doc_id", *same).join(small(classes, BROADCAST_IDS), same).filter("doc_id > first").select("doc_id", "first"))
    one = full.join(small(copies.select("doc_id"), BROADCAST_IDS), "doc_id", "left_anti")
    facts = one.select("doc_id", "n", *_SKETCH)

    entries = materialize(_entries(one, percent))
    links = _similar(docs, _nearest(_met(entries), facts, percent), percent)
    groups = components(links)
    placed, few = materialize(_placed(entries, groups)), False
    while not few and _mixed(placed):
        links = _similar(docs, _nearest(_met(placed), facts, percent), percent)
        few = FEW_LINKS * links.count() < groups.count()
        groups = components(groups.toDF("a", "b").union(links))
        placed = materialize(_placed(placed, groups))

    pairs = _across_groups(placed, facts, percent)
    more = _similar(docs, pairs, percent)
    ties = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    final = components(groups.toDF("a", "b").union(more))
    whole = ties.join(final, F.col("b") == F.col("node"), "left").select(F.col("a").alias("node"), F.coalesce("component", "b").alias("component")) \
        .union(final).groupBy("node").agg(F.min("component").alias("component"))
    return rows.select("doc_id", F.col("n").alias("n_shingles")).join(whole, F.col("doc_id") == F.col("node"), "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _entries(one: DataFrame, percent: int) -> DataFrame:
    """The lists of documents by prefix token, as far as they hold several, each with the one ``before`` it.

    ``at``: the token's place in the prefix; ``level``: so many shared tokens must be asked for until it counts.
    That most tokens are in one document only shows when all have been moved, so each moves as one number with its
    place. Places too high for that count as the highest that fits, which only lets more pairs be compared."""
    free = F.col("n") - F.ceil(F.col("n") * percent / 100)
    place = F.least(F.col("at"), F.lit((1 << 16) // MOST_SHARED - 1)) * MOST_SHARED + F.greatest(F.lit(0), F.col("at") - F.col("free"))
    token = F.shiftrightunsigned("entry", 16)
    listed = Window.partitionBy("token").orderBy(F.xxhash64("doc_id", "token"), "doc_id")
    return one.select("doc_id", free.alias("free"), F.posexplode("prefix").alias("at", "token")) \
        .select("doc_id", F.shiftleft("token", 16).bitwiseOR(place).alias("entry")).repartition(token) \
        .select(token.alias("token"), "doc_id", F.col("entry").bitwiseAND(F.lit((1 << 16) - 1)).alias("place")) \
        .select("*", F.lag("doc_id").over(listed).alias("before"), F.lead("doc_id").over(listed).alias("after")) \
        .filter("before is not null or after is not null") \
        .select("token", "doc_id", F.floor(F.col("place") / MOST_SHARED).cast("int").alias("at"),
                (F.col("place") % MOST_SHARED + 1).cast("int").alias("level"), "before")


def _shared_tokens(cost: Column) -> Column:
    """How many tokens a document with so many candidates must share with another."""
    return F.least(F.lit(MOST_SHARED), 1 + F.floor(F.log10(F.greatest(F.lit(1), cost)) / 2))


def _met(entries: DataFrame) -> DataFrame:
    """Pairs of a document and the one before it in a list, and in how many lists they met."""
    return entries.filter("before <> doc_id") \
        .groupBy(F.least("before", "doc_id").alias("a"), F.greatest("before", "doc_id").alias("b")) \
        .agg(F.count("*").alias("lists"))


def _placed(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of lists that hold several components, with their component and their list's
    length; ``minor``: not of the list's largest component; ``before``: a random document of
    another component in the list, where the entry's neighbour is one.

    Entries are dealt anew each time, for their order depends on the components. As components only
    grow, lists left out once need not be looked at again."""
    placed = entries.select("token", "doc_id", "at", "level").join(groups, F.col("doc_id") == F.col("node"), "left") \
        .select("token", "doc_id", "at", "level", F.coalesce("component", "doc_id").alias("component"))
    whole = Window.partitionBy("token")
    top = F.max(F.struct("members", "component")).over(whole)
    order = whole.orderBy(F.xxhash64("doc_id", "token", "component", "length", "most"), "doc_id")
    return placed.repartition("token").withColumn("members", F.count("*").over(Window.partitionBy("token", "component"))) \
        .select("*", F.count("*").over(whole).alias("length"), top.alias("top")).filter(F.col("length") > F.col("top.members")) \
        .select("token", "doc_id", "at", "level", "component", "length", F.col("top.members").alias("most"),
                (F.col("component") != F.col("top.component")).alias("minor")) \
        .withColumn("other", F.lag(F.struct("doc_id", "component")).over(order)) \
        .withColumn("before", F.when(F.col("other.component") != F.col("component"), F.col("other.doc_id"))).drop("most", "other")


def _mixed(placed: DataFrame) -> bool:
    """Whether so many documents of different components share lists that meeting at random costs less than comparing all."""
    n = placed.agg(F.count("*").alias("entries"), F.sum(F.when(F.col("minor"), F.col("length"))).alias("pairs")).first()
    return n["entries"] > 0 and n["pairs"] > PAIRS_AN_ENTRY * n["entries"]


def _across_groups(placed: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share enough prefix tokens.

    That is as many as the less costly of the two asks for, and no set asks for more than a similar one
    must share with it. The smaller set of a similar pair shares more of its tokens, so
    it gets by with a shorter prefix; and as similar sets are of similar size, lists are cut into
    classes of size. Of the set whose prefix ends first only the rest can hold more shared tokens,
    so what a similar pair must share beyond the longer of both rests has to be in the prefixes.
    Only entries of long lists carry sketches, which keep their many pairs from being formed."""
    cost = placed.groupBy("doc_id").agg(F.sum(F.when(F.col("level") == 1, F.col("length"))).alias("cost"))
    n, must = F.col("n"), F.ceil(F.col("n") * percent / 100)
    known = materialize(facts.select("doc_id", "n").join(cost, "doc_id").select(
        "doc_id", "n", F.least(_shared_tokens(F.coalesce("cost", F.lit(1))), must).cast("int").alias("asked")))
    side = materialize(placed.select("token", "doc_id", "at", "level", "component", "length", "minor")
                       .join(small(known, BROADCAST_IDS), "doc_id").filter("level <= asked").drop("level"))

    rest = F.ceil(F.col("x.n") * 2 * percent / (100 + percent)) - F.col("x.asked")
    meet = (F.col("x.component") != F.col("y.component")) & (F.struct("x.n", "x.doc_id") < F.struct("y.n", "y.doc_id")) \
        & (100 * F.col("x.n") >= percent * F.col("y.n")) & (F.col("x.at") < F.col("x.n") - rest)
    needed = F.ceil((F.col("x.n") + F.col("y.n")) * percent / (100 + percent)) \
        - F.greatest(rest, F.ceil(F.col("y.n") * percent / 100) - F.col("y.asked"))
    pair = [F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"),
            F.greatest(needed, F.least("x.asked", "y.asked")).alias("asked")]

    short = side.filter(F.col("length") <= SHORT_LIST).groupBy("token") \
        .agg(F.collect_list(F.struct("doc_id", "n", "at", "asked", "component")).alias("list"))
    found = short.select(F.explode("list").alias("x"), "list").select("x", F.explode("list").alias("y")).filter(meet).select(*pair)

    size = F.floor(F.log(n.cast("double")) / math.log(100 / percent) if percent < 100 else n).cast("int")
    larger = materialize(side.filter(F.col("length") > SHORT_LIST).drop("length").join(facts.select("doc_id", *_SKETCH), "doc_id")
                         .withColumn("class", size))
    smaller = larger.withColumn("class", F.explode(F.array(F.col("class"), F.col("class") + 1, F.col("class") + 2)))
    same = (F.col("x.token") == F.col("y.token")) & (F.col("x.class") == F.col("y.class"))
    for x, y in ((smaller.filter("minor"), larger), (smaller.filter("not minor"), larger.filter("minor"))):
        found = found.union(x.alias("x").join(y.alias("y"), same & meet & _may_be_similar("x", "y", percent)).select(*pair))
    shared = materialize(found.groupBy("a", "b").agg(F.count("*").alias("shared"), F.max("asked").alias("asked"))
                         .filter("shared >= asked").select("a", "b"))
    return _likely(shared, facts, percent).select("a", "b").distinct()


def keep_one_of_each_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest id stays, with all columns.

    Of rows that repeat both id and text one stays; rows without an id or without words all stay."""
    groups = find_groups(docs, percent)
    gone = materialize(groups.filter("component_id <> doc_id").select("doc_id").distinct())
    kept = docs.join(small(gone, BROADCAST_IDS), "doc_id", "left_anti").select(*docs.columns)
    again = materialize(groups.filter("n_shingles > 0 and doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    if again.isEmpty():
        return kept
    twice = kept.join(small(again, BROADCAST_IDS), "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(small(again, BROADCAST_IDS), "doc_id", "left_anti").select(*docs.columns).union(twice)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return find_groups(documents(spark, folder))
