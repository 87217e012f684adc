"""Secrets in texts, found through a trigram index.

Each rule's regular expression is turned into a Boolean query over the trigrams
that any match must hold. The texts at hand are indexed by these trigrams, the
postings are intersected and united as the query says, and the expression runs
over the remaining texts alone. A rule without mandatory trigrams, such as a run
of hexadecimal digits, scans every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm import spans as S
from paytally.llm.text import LOWER, bytes_of, documents, per_slice, texts_of

_parser = re._parser
_MOST_STRINGS = 64

#: Trigrams that must all be there; several such sets of which one must hold; a list of which all must.
Query = list[set[frozenset[bytes]]]


def _strings(op, value) -> set[str] | None:
    """All strings an element of an expression can match, if they are few; in lower case."""
    name = str(op)
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
        return {chr(v).lower() for _, v in value}
    if name == "SUBPATTERN":
        return _sequence(value[3])[0]
    if name == "BRANCH":
        parts = [_sequence(v)[0] for v in value[1]]
        return None if None in parts else set().union(*parts)
    if name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and value[1] <= 3:
        one = _sequence(value[2])[0]
        if one is not None and len(one) ** value[1] <= _MOST_STRINGS:
            out, run = set(), {""}
            for times in range(value[1] + 1):
                out |= run if times >= value[0] else set()
                run = {a + b for a in run for b in one}
            return out
    return {""} if name in ("AT", "ASSERT", "ASSERT_NOT") else None


def _clause(strings: set[str]) -> Query:
    """What the presence of one of the strings demands; nothing if one is too short to hold a trigram."""
    coded = [s.encode() for s in strings]
    if min(map(len, coded)) < 3:
        return []
    return [{frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in coded}]


def _sequence(elements) -> tuple[set[str] | None, Query]:
    """All strings that elements in a row can match (None: too many), and the trigrams they demand."""
    exact, run, query = True, {""}, []
    for op, value in elements:
        strings = _strings(op, value)
        if strings is not None and len(run) * len(strings) <= _MOST_STRINGS:
            run = {a + b for a in run for b in strings}
            continue
        exact = False
        query += _clause(run)
        run = strings if strings and len(strings) <= _MOST_STRINGS else {""}
        if strings is None and str(op) == "SUBPATTERN":
            query += _sequence(value[3])[1]
        elif strings is None and str(op).endswith("REPEAT") and value[0] > 0:
            query += _sequence(value[2])[1]
    return (run if exact else None), query + _clause(run)


def trigram_query(pattern: str) -> Query:
    return _sequence(_parser.parse(pattern))[1]


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    group: int = 0       # the part that must have
    least: int = 0       # so many characters; shorter matches are dropped


_KEY_MARK = r"PRIVATE\x20KEY(?:\x20BLOCK)?-----"
#: Between the parts of a key: white space, also written as an escape, and what quotes or indents its lines.
_KEY_GAP = r"""(?:\s|\\[nrt]|["'>,|*#]|\+(?=\s))*+"""
#: A line of its own that holds a single run of base64, however short.
_KEY_LINE = r"""["',\x20]*+(?:\r?\n|\\n)[\x20\t>"'|*#]*+[A-Za-z0-9+/=]++(?=["',\x20]*+(?:\r?\n|\\n|\Z))"""
_KEY_RUN = rf"{_KEY_GAP}[A-Za-z0-9+/=]{{20,}}+"
#: A key up to its last line: headers and base64 alone, so text between the two marks is never taken for a key.
#: Where the last line is missing, long runs and up to two short lines behind them.
_PRIVATE_KEY = (
    rf"-----BEGIN\x20[A-Z0-9\x20]{{0,20}}{_KEY_MARK}"
    rf"(?:{_KEY_GAP}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):[^\n\\]*+)*+"
    rf"(?:(?:{_KEY_RUN}|{_KEY_LINE})*+(?:{_KEY_GAP}[A-Za-z0-9+/=]++)?+{_KEY_GAP}-----END\x20[A-Z0-9\x20]{{0,20}}{_KEY_MARK}"
    rf"|(?:(?:{_KEY_RUN})++(?:{_KEY_LINE}){{0,2}}+)?+)")

BASE = ["assign", "access", "hex"]
RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{20,}"),
]
KINDS = [r.kind for r in RULES]


class Scanner:
    """Finds the spans of all rules; build one per Python worker."""

    def __init__(self, rules: list[Rule] = RULES):
        self.rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
        grams = sorted({g for _, _, q in self.rules for clause in q for some in clause for g in some})
        self.slots = {g: i for i, g in enumerate(grams)}
        self.codes = np.full(1 << 24, -1, np.int16)
        for g, i in self.slots.items():
            self.codes[g[0] << 16 | g[1] << 8 | g[2]] = i

    def postings(self, texts: pa.Array) -> np.ndarray:
        """For each trigram of the rules, which texts hold it (in either case)."""
        data, at = bytes_of(texts)
        found = np.zeros((len(self.slots), len(texts)), bool)
        if len(data) > 2:
            low = LOWER[data].astype(np.int32)
            slot = self.codes[low[:-2] << 16 | low[1:-1] << 8 | low[2:]]
            where = np.flatnonzero(slot >= 0)
            found[slot[where], np.searchsorted(at, where, side="right") - 1] = True
        return found

    def candidates(self, query: Query, postings: np.ndarray) -> np.ndarray:
        keep = np.ones(postings.shape[1], bool)
        for clause in query:
            keep &= np.any([postings[[self.slots[g] for g in some]].all(axis=0) for some in clause], axis=0)
        return np.flatnonzero(keep)

    def __call__(self, texts: pa.Array) -> list[list[S.Span]]:
        words, postings = texts.to_pylist(), self.postings(texts)
        out = [[] for _ in words]
        for rule, pattern, query in self.rules:
            for k in self.candidates(query, postings):
                out[k] += [(rule.kind, *m.span()) for m in pattern.finditer(words[k])
                           if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each whole text as character spans; a null text has none, repeated rows each report theirs."""
    return texts_of(docs).mapInArrow(lambda batches: S.report(Scanner(), BASE, KINDS, batches), S.report_schema(BASE))


def hide_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; all rows and columns stay, null texts too."""
    columns = docs.columns

    def run(batches):
        scan = Scanner()

        def rows(part: pa.RecordBatch) -> pa.RecordBatch:
            texts = part.column("text")
            new = [None if t is None else S.redact(t, found, mark) if found else t
                   for t, found in zip(texts.to_pylist(), scan(texts.fill_null("")), strict=True)]
            return pa.record_batch([pa.array(new, pa.string()) if c == "text" else part.column(c) for c in columns],
                                   names=columns)
        return per_slice(rows)(batches)
    out = docs.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else out


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(documents(spark, folder))
