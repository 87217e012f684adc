"""Language identification by averaged subword embeddings.

Every run of 2, 3 and 4 bytes of a text is hashed to a bucket that has an embedding;
a linear softmax over the average of these embeddings gives the language. Both are
trained together by stochastic gradient descent on a bounded sample of labelled
documents. Since the average and the last layer are both linear, a trained model
folds into one table of bucket scores, which makes a whole text cheap to judge.
The sample holds as many documents of a rare language as of a common one, as far as
there are any, and only bucket counts of its texts are gathered.

A temperature fitted on held-back rows calibrates the probabilities, and the least
probability that keeps errors among them rare marks the answers not to rely on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.text import bytes_of, documents, per_slice, slices, texts_of

BUCKETS = 1 << 16
DIMENSIONS = 16
#: Bounds of what the model learns from: documents, languages (the most common ones), and buckets of one document.
SAMPLE_ROWS, SAMPLE_LANGUAGES, SAMPLE_BUCKETS = 4000, 500, 2048
UNKNOWN = "und"


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's byte runs, text after text, and where each text starts."""
    data, at = bytes_of(texts)
    x = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.uint32)
    two = x[:-1] | x[1:] << np.uint32(8)
    runs = (two[:-2], two[:-2] | x[2:-1] << np.uint32(16), two[:-2] | two[2:] << np.uint32(16))
    mixed = [(r * np.uint32(2654435761) + np.uint32(k * 40503)) >> np.uint32(16) for k, r in enumerate(runs)]
    return np.stack(mixed, axis=1).ravel(), at * 3


@dataclass
class LanguageModel:
    """``table``: what each bucket adds to each language's score, before averaging."""

    languages: list[str]
    table: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        buckets, at = subwords(texts)
        score = np.zeros((len(texts), len(self.languages)))
        some = np.flatnonzero(np.diff(at))
        if len(some):
            score[some] = np.add.reduceat(self.table[buckets], at[some], axis=0) / np.diff(at)[some, None]
        return _softmax(score * self.temperature)


def _softmax(score: np.ndarray) -> np.ndarray:
    e = np.exp(score - score.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


Bag = tuple[np.ndarray, np.ndarray]


def bag(text: str, most: int = SAMPLE_BUCKETS) -> Bag:
    """The text's most frequent buckets and their shares of all its byte runs."""
    bucket, n = np.unique(subwords(pa.array([text], pa.string()))[0], return_counts=True)
    top = np.sort(np.argsort(-n, kind="stable")[:most])
    return bucket[top].astype(np.uint16), (n[top] / max(1, n.sum())).astype(np.float32)


def train(bags: list[Bag], labels: list[str], epochs: int = 4, rate: float = 20.0, errors: float = 0.01,
          seed: int = 3) -> LanguageModel:
    """Fits on nine tenths of the texts' bags and calibrates on the rest."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    y = np.array([languages.index(x) for x in labels])
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    held = rng.random(len(y)) < 0.1
    order = np.flatnonzero(~held)
    for epoch in range(epochs):
        for i in rng.permutation(order):
            bucket, share = bags[i]
            mean = share @ embedding[bucket]
            slope = _softmax((mean @ layer)[None])[0]
            slope[y[i]] -= 1
            step = rate / (1 + epoch)
            back = layer @ slope
            layer -= 0.05 * step * np.outer(mean, slope)
            embedding[bucket] -= step * share[:, None] * back
    model = LanguageModel(languages, (embedding @ layer).astype(np.float32))
    rows = np.flatnonzero(held)
    if len(rows):
        score = np.stack([bags[i][1] @ model.table[bags[i][0]] for i in rows])
        loss = {t: -np.log(_softmax(score * t)[np.arange(len(rows)), y[rows]] + 1e-12).mean() for t in 2.0 ** np.arange(-3, 5)}
        model.temperature = min(loss, key=loss.get)
        chance = _softmax(score * model.temperature)
        wrong, sure = chance.argmax(axis=1) != y[rows], chance.max(axis=1)
        fits = [p for p in np.unique(sure) if wrong[sure >= p].mean() <= errors]
        model.least = float(min(fits, default=1.0))
    return model


def _held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learning_rows(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Labelled documents outside the held-out third: about ``rows``, shared evenly among the languages.

    All documents of a language with fewer than its share are taken; the same ones each time."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~_held_out())
    known = labelled.groupBy("lang").agg(F.count("*").alias("_n")).orderBy(F.desc("_n"), "lang").limit(SAMPLE_LANGUAGES)
    share = known.agg((F.lit(float(rows)) / F.count("*")).alias("_share"))
    limits = known.join(F.broadcast(share)).select("lang", (F.col("_share") / F.col("_n")).alias("_part"))
    at = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return labelled.select("text", "lang", at.alias("_at")).join(F.broadcast(limits), "lang") \
        .filter(F.col("_at") < F.col("_part")).select("text", "lang")


def fit_model(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """A model from ``learning_rows``; None without any. Whole texts stay where they are read."""
    def counted(part: pa.RecordBatch) -> pa.RecordBatch:
        bags = [bag(t) for t in part.column("text").to_pylist()]
        return pa.record_batch([part.column("lang"), *(pa.array([b[k].tobytes() for b in bags], pa.binary()) for k in (0, 1))],
                               names=["lang", "buckets", "shares"])
    found = learning_rows(docs, rows).mapInArrow(per_slice(counted), "lang string, buckets binary, shares binary").collect()
    found = sorted((r["lang"], bytes(r["buckets"]), bytes(r["shares"])) for r in found)
    bags = [(np.frombuffer(b, np.uint16), np.frombuffer(s, np.float32)) for _, b, s in found]
    return train(bags, [lang for lang, _, _ in found]) if found else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of each whole text with its probability.

    ``und`` with score 0 where the text is null or has no letter, or there is no model. ``sure`` is
    false where the probability is below the calibrated bound. Repeated rows each get an answer.
    """
    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                letters = np.array([model is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
                names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if letters.any():
                    chance = model.probabilities(texts)
                    names[letters] = np.array(model.languages, object)[chance.argmax(axis=1)][letters]
                    score[letters] = np.clip(chance.max(axis=1), 0, 1)[letters]
                yield pa.record_batch([part.column("doc_id"), part.column("held_out"), pa.array(names, pa.string()),
                                       pa.array(score), pa.array(letters & (score >= (model.least if model else 0)))],
                                      names=["doc_id", "held_out", "lang_pred", "score", "sure"])
    return texts_of(docs, _held_out().alias("held_out")).mapInArrow(
        run, "doc_id long, held_out boolean, lang_pred string, score double, sure boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from the labelled ones outside the held-out third."""
    docs = documents(spark, folder)
    return identify(docs, fit_model(docs))
