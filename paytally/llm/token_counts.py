"""Token counts of whole texts, huge ones in overlapping chunks.

A text longer than ``chunk`` characters is never encoded in one piece. Chunks
that overlap are encoded with offsets, and two neighbours are spliced where both
start a new pre-token at the same character of their overlap. From such a place
on, the tokenizer's split depends on the text ahead alone, so both chunks agree
with the encoding of the whole text there: the left one up to it, the right one
from it. Places near the left chunk's end don't count, since a pre-token or a
special string may be cut there. If an overlap holds no common place, the right
chunk starts earlier, twice as far each time; a stretch without any place to cut
(one endless word) is encoded whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paytally.llm.text import documents, slices, texts_of
from paytally.llm.tokens import TokenEncoder, tokenizer_file

CHUNK = 65_536
OVERLAP = 512
SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def _word_starts(encoding) -> dict[int, int]:
    """Character at which each pre-token starts, with the number of tokens before it.

    Offsets may leave out a pre-token's leading space; both sides of a splice do so alike."""
    starts, last = {}, None
    for i, (word, (start, _)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
        if word != last:
            starts[start] = i
            last = word
    return starts


def count_in_chunks(library, text: str, chunk: int = CHUNK, overlap: int = OVERLAP, guard: int = 32) -> int:
    """Number of tokens of ``text``, encoded ``chunk`` characters at a time.

    ``guard``: characters at a chunk's end where no splice is made; more than any special string has."""
    total, begin, end = 0, 0, min(len(text), chunk)
    left = library.encode(text[begin:end], add_special_tokens=False)
    skip = 0  # tokens of the left chunk that its own left neighbour has counted
    while end < len(text):
        known = _word_starts(left)
        reach, stop = overlap, min(len(text), end + chunk)
        while True:
            start = max(begin, end - reach)
            right = library.encode(text[start:stop], add_special_tokens=False)
            common = [(s + start, n) for s, n in _word_starts(right).items()
                      if s and s + start <= end - guard
                      and known.get(s + start - begin, -1) >= skip]
            if common:
                place, before = max(common)
                total += known[place - begin] - skip
                skip = before
                break
            if start == begin:  # no place to cut: a chunk at least twice as long takes the left one's place
                if 2 * end - begin > stop:
                    stop = min(len(text), 2 * end - begin)
                    right = library.encode(text[begin:stop], add_special_tokens=False)
                break
            reach *= 2
        left, begin, end = right, start, stop
    return total + len(left.ids) - skip


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, chunk: int = CHUNK) -> DataFrame:
    """Bytes and tokens of each whole text; ``over_limit`` marks texts of more than ``limit`` tokens.

    A null text counts as empty: 0 bytes, 0 tokens. Every row gives a row, repeated ones too;
    a null id stays null. ``tokenizer`` is a file that all executors can read.
    """
    def run(batches) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                n = [count_in_chunks(encoder.library, t, chunk) if len(t) > chunk else len(encoder.ids(t))
                     for t in texts]
                yield pa.record_batch([part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                                       pa.array(n, pa.int64()), pa.array([x > limit for x in n], pa.bool_())],
                                      names=["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return texts_of(docs).mapInArrow(run, SCHEMA)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents with the 50k byte-level vocabulary."""
    return count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
