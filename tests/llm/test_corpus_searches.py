"""Repeated lines, ranked search and collocations against plain versions of the same rules, on made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from paytally.llm import collocations, lexical_search, line_runs

FIELDS = "doc_id long, text string, lang string, words string, score long, gone string, high string, term string, rank int"
LOWER = {c: c + 32 for c in range(65, 91)}


def table(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else "en", "own", 1, "own", "own", "own", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, FIELDS)


@pytest.fixture(scope="module")
def texts():
    """Few words, so that lines, terms and phrases repeat; odd separators, case, accents and blank texts among them."""
    rng = random.Random(5)
    words = ["the", "The", "of", "été", "ÉTÉ", "a1", "x", "naïve", "red", "panda", "lamp", "日本", "stone-wall", "o'clock"]
    gaps = [" ", " ", " ", "\t", ", ", ". ", "\n", "  ", "\r\n", "\x0b", "; "]
    lines = ["  This line stands in many places. ", "this line stands in MANY places.", "short line", "Été: a line with accents, twice",
             "twenty characters ab", "nineteen characters", "\x0cone more line that repeats\t", ""]
    made = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))
            + "\n" + "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 6))) for _ in range(150)]
    return [None, "", " \n ", "...", "x" * 70_000, *made, "the red panda " * 9000, made[3], made[3]]


def kept_lines(texts):
    """Text without repeated lines, lines and dropped lines of each document."""
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    out = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        keep = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = ("\n".join(keep), len(lines), len(lines) - len(keep))
    return out


def test_repeated_lines_stay_in_one_document(spark, texts):
    got = line_runs.drop_repeated_lines(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in got} == kept_lines(texts)
    assert sum(r["n_dropped"] for r in got) > 100


def test_runs_are_merged_and_know_all_batches(spark):
    runs, want = line_runs.LineRuns(spark), Counter()
    for k in range(2 * line_runs.RUNS_A_LEVEL + 1):
        rows = [(10 * k + i, line, line) for i in range(3) for line in range(k, 3 * k + i)]
        want.update(line for _, line, _ in rows)
        last = {line: 10 * k + i for i in range(3) for line in range(k, 3 * k + i)} if k == 0 else last | {
            line: doc for doc, line, _ in sorted(rows)}
        runs.add(spark.createDataFrame(rows, "doc_id long, high long, low long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    again = line_runs.LineRuns(spark, levels=runs.levels)
    assert {r["high"]: r["last"] for r in again.common().collect()} == {line: last[line] for line, n in want.items() if n >= 3}


def ranking(texts, items, most):
    """Item, rank, document and score by the plain formula."""
    found = [Counter(lexical_search.terms(t)) for t in texts]
    n_docs, n_terms = sum(map(bool, found)), sum(sum(f.values()) for f in found)
    df = Counter(t for f in found for t in f)
    out = set()
    for item, text in items:
        scores = []
        for doc, f in enumerate(found):
            m = 100 - 25 + (25 * sum(f.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10 ** 9 * f[t]) // (1000 * f[t] + 12 * m))
                        for t in lexical_search.terms(text) if f[t])
            scores += [(-score, doc)] if score else []
        out |= {(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:most])}
    return out


def test_ranked_documents(spark, texts, monkeypatch):
    items = [(1, "The red panda, the lamp"), (2, "ÉTÉ naïve 日本"), (3, None), (4, "absent words"), (5, "o'clock-stone"), (6, "..."), (7, "of of of a1")]
    rows = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    monkeypatch.setattr(lexical_search, "_CELLS", 40)
    for limit in (lexical_search.BLOCK_BYTES, 30):
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", limit)
        got = lexical_search.rank_documents(table(spark, texts), rows, 7).collect()
        assert {tuple(r) for r in got} == ranking(texts, items, 7)
        assert len(got) > 20


def phrases(texts, langs, least, inside, best):
    """The collocations by plain counting."""
    n, counts = Counter(), defaultdict(Counter)
    for text, lang in zip(texts, langs, strict=True):
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= inside * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, _, left, right = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, n[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(rows)[:best])]
    return out


@pytest.mark.parametrize("best", [2000, 7])
def test_collocations(spark, texts, best):
    langs = [["en", "fr", None][i % 3] for i in range(len(texts))]
    got = [tuple(r) for r in collocations.find_collocations(table(spark, texts, langs), least=4, best=best).collect()]
    assert sorted(got) == sorted(phrases(texts, langs, 4, 50, best))
    assert len(got) > 15


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_001, 3_000_000_000_007, 9_000_000_000_011
    rows = spark.createDataFrame([([1, 2], a)], "words array<long>, a long")
    counts = spark.createDataFrame([([1], left), ([2], right)], "words array<long>, f long")
    assert collocations._scored(rows, counts).first()["score"] == 10 ** 6 * a * a // (left * right)


def test_empty_tables(spark, texts):
    none, items = table(spark, texts).limit(0), spark.createDataFrame([(1, "lamp")], "item_id long, text string")
    assert line_runs.drop_repeated_lines(none).count() == 0
    assert collocations.find_collocations(none).count() == 0
    assert lexical_search.rank_documents(none, items).count() == 0
    assert lexical_search.rank_documents(table(spark, texts), items.limit(0)).count() == 0


def test_digest_of_kept_lines(spark, tmp_path):
    table(spark, ["a\nb", None]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["n_lines"], r["kept_sha256"]) for r in line_runs.document_lines(spark, str(tmp_path)).collect()}
    assert got == {0: (2, hashlib.sha256(b"a\nb").hexdigest()), 1: (1, hashlib.sha256(b"").hexdigest())}
