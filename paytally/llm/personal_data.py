"""Personal data in texts: strict patterns, and boosted trees for what they miss.

The strict patterns find e-mail and IP addresses, payment card numbers and phone
numbers in their usual form. High-recall generators also propose looser spans, which
may overlap: phone numbers without a country code, addresses spelled out ("name at
host dot com"), card numbers with other separators. Boosted trees judge these by
their format and the words before them, and a calibrated probability above the
kind's threshold makes a span. Each kind's threshold is the least one that keeps
wrong spans rare among examples that the trees haven't seen.

The trees learn from the corpus itself: each strict match in a bounded sample of
documents is written in looser forms, which are the positive examples; numbers of
other kinds (dates, versions, order numbers, measures) and ends of sentences, put in
the same places, are the negative ones.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm import spans as S
from paytally.llm.boosting import BoostedTrees
from paytally.llm.text import bytes_of, documents, per_slice, sample, texts_of

BASE = ["email", "ip", "card", "phone"]
KINDS = [*BASE, "loose_email", "loose_card", "loose_phone"]
SAMPLE_ROWS = 4000
#: Share of right ones among the accepted spans of each loose kind, on examples held back from the trees.
PRECISION = 0.97

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_GENERATORS = {
    "loose_email": re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|[(\[]at[)\]]|\x20at\x20)\x20?[A-Za-z0-9-]{1,63}"
                              r"(?:(?:\.|\x20?(?:[(\[]dot[)\]]|\x20dot\x20)\x20?)[A-Za-z0-9-]{1,63}){1,4}"),
    "loose_card": re.compile(r"(?<![0-9])[0-9]{4}(?:[\x20./_-]{0,3}[0-9]{2,6}){2,4}(?![0-9])"),
    "loose_phone": re.compile(r"(?<![0-9])\(?[0-9]{2,4}\)?(?:[\x20./-]{1,2}[0-9]{2,5}){2,4}(?![0-9])"),
}
_SIGNS = np.zeros(256, bool)
_SIGNS[[*range(48, 58), ord("@"), ord("["), ord("(")]] = True
_ENDINGS = re.compile(r"(?i)\b(?:com|org|net|edu|gov|info|io|[a-z]{2})$")
_HINTS = re.compile(r"(?i)\b(?:call|phone|tel|mobile|fax|mail|contact|reach|write|card|visa|pay|account)\b")


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_octet(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or 0) < 256


def strict_spans(text: str) -> list[S.Span]:
    """Leftmost matches of the strict patterns; a match that fails its check is passed over."""
    out, free = [], 0
    at = text.find("@")
    while at >= 0:
        local = text[free:at]
        start = at - (len(local) - len(local.rstrip(_LOCAL)))
        host = _HOST.match(text, at + 1)
        free = at + 1
        if start < at and host:
            out.append(("email", start, host.end()))
            free = host.end()
        at = text.find("@", free)
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_octet, m.groups()))]
    out += [("card", *m.span()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return out


def features(text: str, start: int, end: int) -> list[float]:
    """Format of a span and what stands around it."""
    span, before, after = text[start:end], text[max(0, start - 30):start], text[end:end + 10]
    digits, groups = _digits(span), re.findall("[0-9]+", span)
    signs = [c for c in span if not c.isalnum()]
    return [len(span), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
            len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0, len(set(signs)), float("(" in span),
            float("." in span), float(". " in span), float("/" in span), float("-" in span), sum(c.isalpha() for c in span), float("@" in span),
            float(" at " in span or "at]" in span or "at)" in span), float(" dot " in span or "dot]" in span or "dot)" in span),
            float(bool(_ENDINGS.search(span))), float(luhn(digits)) if digits else 0.0, float(digits[:2] in ("19", "20")), float(bool(_HINTS.search(before))),
            float(before[-1:].isalnum() or before[-1:] in tuple("+.-/#$€")), float(after[:1].isalnum() or after[:1] in tuple("-/%"))]


def _loose_forms(kind: str, span: str, rng: random.Random) -> str:
    """A strict match as people also write it."""
    if kind == "email":
        name, host = span.split("@", 1)
        # A corpus may know one form of address only, so names also come without digits and hosts shorter or elsewhere.
        if rng.random() < 0.5:
            name = re.sub("[^A-Za-z]", "", name) or name
        if rng.random() < 0.5:
            host = host.split(".")[-2] + "." + rng.choice(["com", "org", "net", "edu", "info", "io", "de", "fr", "uk"])
        at, dot = rng.choice([(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" @ ", ".")])
        return name + at + host.replace(".", dot)
    digits = _digits(span)
    if kind == "card":
        return rng.choice([". ", "/", "_", "  ", " - ", "."]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    area, mid, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return rng.choice([f"({area}) {mid}-{last}", f"{area}-{mid}-{last}", f"{area}.{mid}.{last}", f"{area} {mid} {last}"])


def _other_number(rng: random.Random) -> str:
    """Numbers and phrases that look alike and are not personal."""
    n = lambda k: "".join(rng.choice(string.digits) for _ in range(k))
    word = lambda: "".join(rng.choice(string.ascii_lowercase) for _ in range(rng.randint(2, 8)))
    day = f"{rng.randint(1, 12):02}", f"{rng.randint(1, 28):02}"
    if rng.random() < 0.25:
        return rng.choice([f"{word()} at {word()}. {word().capitalize()}", f"{word()} at {word()}.{word().capitalize()} {word()}",
                           f"{word()} at {word()} dot {word()}ed"])
    return rng.choice([
        f"{rng.randint(1900, 2099)}-{day[0]}-{day[1]}", f"{day[1]}.{day[0]}.{rng.randint(1900, 2099)}",
        f"{rng.randint(1900, 2099)}/{day[0]}/{day[1]} {n(2)}.{n(2)}", f"{n(2)}.{n(2)}.{n(3)}", f"{n(3)} {n(3)} {n(3)}",
        f"{n(4)}-{n(4)}-{n(4)}", f"{n(4)} {n(4)} {n(4)} {n(4)}", f"{n(2)}-{n(2)}-{n(2)}", f"978-{n(1)}-{n(4)}-{n(4)}",
        f"{n(4)}.{n(4)}.{n(4)}.{n(4)}", "look at page dot two", "meet at noon dot", f"{n(3)}.{n(3)}.{n(3)}",
        f"{n(4)} {n(3)} {n(3)}"])


@dataclass
class Judge:
    """Which proposed spans are personal data; ``measured`` has each kind's recall and precision on held-back examples."""

    trees: BoostedTrees
    thresholds: dict[str, float]
    measured: dict[str, tuple[float, float]] | None = None


def _examples(texts: list[str], rng: random.Random) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, answers and kinds of what the generators propose in loose forms and in other numbers."""
    x, y, kinds = [], [], []
    for text in texts:
        for kind, start, end in strict_spans(text)[:20]:
            if kind == "ip":
                continue
            before, after = text[max(0, start - 40):start], text[end:end + 20]
            for answer, form in ((1, _loose_forms(kind, text[start:end], rng)), (0, _other_number(rng)), (0, _other_number(rng))):
                said = before + form + after
                for name, pattern in _GENERATORS.items():
                    for m in pattern.finditer(said):
                        if m.start() < len(before) + len(form) and m.end() > len(before):
                            x.append(features(said, *m.span()))
                            whole = m.start() >= len(before) - 1 and abs(m.end() - len(before) - len(form)) <= 1
                            y.append(float(answer and whole))
                            kinds.append(name)
    return np.array(x), np.array(y), np.array(kinds)


def _threshold(chance: np.ndarray, right: np.ndarray, precision: float) -> tuple[float, float, float]:
    """The least bound above which ``precision`` of the examples are right, with recall and precision there.

    It lies midway to the next chance below. Above 1, which accepts nothing, where no chance will do."""
    order = np.argsort(-chance, kind="stable")
    chance, hits = chance[order], np.cumsum(right[order])
    share = hits / np.arange(1, len(hits) + 1)
    last = np.append(chance[1:] != chance[:-1], True)[:len(chance)]
    fits = np.flatnonzero(last & (share >= precision))
    if not len(fits):
        return 2.0, 0.0, 1.0
    k = fits[-1]
    below = chance[k + 1] if k + 1 < len(chance) else chance[k]
    return float((chance[k] + below) / 2), float(hits[k] / hits[-1]), float(share[k])


def train(texts: list[str], precision: float = PRECISION, seed: int = 5) -> Judge | None:
    """Trees fitted on loose forms of the strict matches in ``texts``, thresholds on every fourth text; None if there are too few."""
    rng = random.Random(seed)
    x, y, _ = _examples([t for i, t in enumerate(texts) if i % 4], rng)
    if sum(y) < 20 or len(y) - sum(y) < 20:
        return None
    trees = BoostedTrees().fit(x, y)
    x, y, kinds = _examples(texts[::4], rng)
    chance = trees.probabilities(x) if len(x) else np.zeros(0)
    found = {kind: _threshold(chance[kinds == kind], y[kinds == kind], precision) for kind in _GENERATORS}
    return Judge(trees, {k: v[0] for k, v in found.items()}, {k: v[1:] for k, v in found.items()})


class _Covered:
    """Stretches of a text that don't overlap, in order, so that each question takes one search."""

    def __init__(self, spans: list[S.Span]):
        self.starts, self.ends = [], []
        for _, start, end in sorted(spans, key=lambda s: s[1:]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        k = bisect_left(self.starts, end) - 1
        return k >= 0 and self.ends[k] > start

    def add(self, start: int, end: int) -> None:
        k = bisect_left(self.starts, start)
        self.starts.insert(k, start)
        self.ends.insert(k, end)


def loose_spans(text: str, known: list[S.Span], model: Judge) -> list[S.Span]:
    """Proposed spans that the trees accept; those that a strict span covers in part are left out."""
    strict = _Covered(known)
    found = [(kind, *m.span()) for kind, pattern in _GENERATORS.items() for m in pattern.finditer(text) if not strict.meets(*m.span())]
    if not found:
        return []
    chances = model.trees.probabilities(np.array([features(text, a, b) for _, a, b in found]))
    best, taken = [], _Covered([])
    for chance, span in sorted(zip(chances.tolist(), found, strict=True), reverse=True):
        if chance >= model.thresholds[span[0]] and not taken.meets(*span[1:]):
            best.append(span)
            taken.add(*span[1:])
    return best


def personal_spans(texts: pa.Array, model: Judge | None) -> list[list[S.Span]]:
    data, at = bytes_of(texts)
    signs = np.concatenate(([0], np.cumsum(_SIGNS[data])))
    some = signs[at[1:]] > signs[at[:-1]]
    out = []
    for text, may, spelled in zip(texts.to_pylist(), some, [" at " in t for t in texts.to_pylist()], strict=True):
        strict = strict_spans(text) if may else []
        out.append(strict + (loose_spans(text, strict, model) if model and (may or spelled) else []))
    return out


def fit_model(docs: DataFrame, rows: int = SAMPLE_ROWS) -> Judge | None:
    """Trees for this corpus, from about ``rows`` documents with an e-mail address or a phone number."""
    some = sample(texts_of(docs).filter(F.col("text").rlike(r"@|\+[0-9]")), rows)

    def surroundings(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [t[max(0, a - 40):b + 20] for t in part.column("text").to_pylist() for _, a, b in strict_spans(t)[:5]]
        return pa.record_batch([pa.array(found, pa.string())], names=["said"])
    return train(sorted(r["said"] for r in some.mapInArrow(per_slice(surroundings), "said string").collect()))


def find_personal_data(docs: DataFrame, model: Judge | None) -> DataFrame:
    """Personal data of each whole text as character spans; a null text has none, repeated rows each report theirs."""
    return texts_of(docs).mapInArrow(
        lambda batches: S.report(lambda texts: personal_spans(texts, model), BASE, KINDS, batches), S.report_schema(BASE))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    docs = documents(spark, folder)
    return find_personal_data(docs, fit_model(docs))
