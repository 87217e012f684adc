"""Spans found in texts, and the columns that report them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

from paytally.llm.text import slices

Span = tuple[str, int, int]


def listed(spans: Iterable[Span], kinds: list[str]) -> list[Span]:
    """By start, then in the order of ``kinds``."""
    return sorted(set(spans), key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def report_schema(base: list[str]) -> str:
    return ", ".join(["doc_id long", *(f"n_{k} long" for k in base), "base_sha256 string", "spans string"])


def report(find: Callable[[pa.Array], list[list[Span]]], base: list[str], kinds: list[str],
           batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row: counts of each base kind, a hash of the base spans, and all spans."""
    for batch in batches:
        for part in slices(batch):
            found = [listed(s, kinds) for s in find(part.column("text"))]
            own = [[s for s in spans if s[0] in base] for spans in found]
            counts = [pa.array([sum(s[0] == k for s in spans) for spans in own], pa.int64()) for k in base]
            sums = [hashlib.sha256(joined(spans).encode()).hexdigest() for spans in own]
            yield pa.record_batch([part.column("doc_id"), *counts, pa.array(sums), pa.array(map(joined, found), pa.string())],
                                  names=["doc_id", *(f"n_{k}" for k in base), "base_sha256", "spans"])


def redact(text: str, spans: Iterable[Span], mark: str) -> str:
    """The text with every stretch that spans cover replaced by ``mark``."""
    out, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])
