"""The text operators on small made-up rows, against plain versions of the same rules."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paytally.llm import (chats, contamination, language, near_duplicates, packed_ids, personal_data, quality, secrets,
                          sequence_packing, token_counts)
from paytally.llm.text import SPACE
from paytally.llm.tokens import TokenEncoder, tokenizer_file
from paytally.session import checkpoint_dir, work_path

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, spans string, row long"
WORDS = re.compile("[^\x20\x09-\x0D]+")


def table(spark, texts, langs=None, first=0):
    rows = [(first + i, t, (langs or ["en"] * len(texts))[i], "host", len(t or ""), "own column", i)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, FIELDS)


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeghiou") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rng():
    return random.Random(11)


@pytest.fixture(scope="module")
def odd(spark, rng):
    """Null, empty, blank and very long texts, repeated rows, null ids, and columns with the operators' own names."""
    long = prose(rng, 30_000)
    docs = table(spark, [None, "", "  \n\t ", "é", long, "x" * 70_000, "one two", "one two"])
    extra = spark.createDataFrame([(None, "no id", None, None, None, None, None), (6, "one two", "en", "host", 7, "own column", 6)], FIELDS)
    return docs.union(extra)


PER_ROW = {
    "tokens": lambda d: token_counts.count_tokens(d, tokenizer_file("byte_bpe_50k.json")),
    "quality": quality.judge,
    "secrets": secrets.find_secrets,
    "personal": lambda d: personal_data.find_personal_data(d, personal_data.fit_model(d)),
    "language": lambda d: language.identify(d, language.fit_model(d)),
    "groups": near_duplicates.find_groups,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_every_row_gets_a_row(odd, name):
    assert PER_ROW[name](odd).count() == odd.count()
    assert PER_ROW[name](odd.limit(0)).count() == 0


@pytest.mark.parametrize("change", [secrets.hide_secrets, quality.keep_good_documents, near_duplicates.keep_one_of_each_group])
def test_filters_keep_the_columns(odd, change):
    assert change(odd).columns == odd.columns
    assert change(odd).count() <= odd.count()
    assert change(odd.limit(0)).count() == 0


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_spliced_counts_equal_the_library(file, rng):
    path = tokenizer_file(file)
    own, library = TokenEncoder(path), Tokenizer.from_file(path)
    parts = ["a", "The", " ", "  ", "\n", "é", "ÄB", "日本", "'s", "!", "<|endoftext|>", "12", "²", " ", "x" * 50, "\t", "İ"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 150)))
        want = library.encode(text, add_special_tokens=False).ids
        assert own.ids(text).tolist() == want
        assert token_counts.count_in_chunks(library, text, rng.randint(70, 200), 40) == len(want)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_read_back_from_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype("<u4")
    data = packed_ids.pack(ids, bits)
    assert len(data) == 8 * bits * -(-1000 // 64)
    for start, stop in ((0, 1000), (63, 65), (130, 131), (500, 500), (999, 1000)):
        assert (packed_ids.unpack(data, bits, start, stop) == ids[start:stop]).all()


def test_id_files_hold_all_documents_in_order(spark, odd):
    path, file = work_path(spark, "ids"), tokenizer_file("byte_bpe_50k.json")
    packed_ids.write_ids(odd, file, path)
    got = packed_ids.read_ids(spark, path).orderBy("start").collect()
    library = Tokenizer.from_file(file)
    texts = sorted(((r["doc_id"] if r["doc_id"] is not None else -1, r["text"] or "") for r in odd.collect()))
    want = [library.encode(t, add_special_tokens=False).ids + [0] for _, t in texts]
    assert [r["ids"] for r in got] == want
    assert [r["start"] for r in got] == [sum(map(len, want[:i])) for i in range(len(want))]
    sums = packed_ids.id_checksums(spark, path).orderBy("start").collect()
    assert [r["ids_crc32"] for r in sums] == [zlib.crc32(np.array(w, "<u4").tobytes()) for w in want]


def _best_fit(lengths, size):
    """Sequences that best-fit decreasing takes."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits)[1]] -= n
        else:
            rooms.append(size - n)
    return len(rooms)


def test_sequences_are_full_and_gapless(spark, rng):
    docs = table(spark, [prose(rng, rng.randint(0, 90)) for _ in range(300)] + [None, "", prose(rng, 900)])
    rows = sequence_packing.pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), size=256).toPandas()
    filled = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, pieces in filled:
        assert (pieces.offset == pieces.length.cumsum() - pieces.length).all() and pieces.length.sum() <= 256
    assert filled.ngroups <= _best_fit(rows.length, 256)
    assert set(rows.doc_id) == set(range(303))
    assert sequence_packing.pack_sequences(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_quality_counts(spark, rng):
    texts = [" ".join(rng.choice(["a", "b#", "é\n", "\n", "c\v", "a b a b a b a b"]) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    got = {r["doc_id"]: r for r in quality.judge(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, seen, twice = WORDS.findall(text), set(), 0
        for line in text.split("\n"):
            if WORDS.search(line):
                twice += line in seen
                seen.add(line)
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)}
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == \
            (len(words), sum(map(len, words)), text.count("#"), twice, len(covered))


def test_furniture_goes_and_copies_stay(spark, rng):
    notice = "All of this site is furniture that stands below each page number 7"
    pages = [prose(rng, 30) + "\n" + notice.replace("7", str(i % 10)) for i in range(15)]
    thin = [prose(rng, 8) + "\n" + notice]
    copies = [prose(rng, 40)] * 30
    kept = quality.keep_good_documents(table(spark, pages + thin + copies)).toPandas()
    assert set(kept.doc_id) == {*range(15), *range(16, 46)} and not kept[kept.doc_id < 15].text.str.contains("furniture").any()
    assert (kept.text.str.len() == kept.n_chars).all()


def test_furniture_is_a_share_of_the_host(spark, rng):
    pages = [prose(rng, 30) + "\nThanks a lot" * (i < 15) + "\nAll pages of the site" * (i >= 960) for i in range(1000)]
    kept = quality.keep_good_documents(table(spark, pages)).toPandas()
    assert len(kept) == 1000
    assert kept.text.str.contains("Thanks").sum() == 15 and not kept.text.str.contains("site").any()


def test_one_of_many_near_copies_stays(spark, rng):
    lines, texts = [prose(rng, 8) for _ in range(8)], []
    for i in range(60):
        copy = [line.split() for line in lines]
        copy[i % 8][i // 8] = f"edited{'abcdefgh'[i % 8]}{'abcdefgh'[i // 8]}"
        texts.append("\n".join(map(" ".join, copy)))
    good = quality.keep_good_documents(table(spark, texts))
    assert sorted(r["text"] for r in good.collect()) == sorted(texts)
    assert near_duplicates.keep_one_of_each_group(good).count() == 1


def test_no_key_material_is_left(spark, rng):
    # Made-up keys.
    body = ["".join(rng.choice("ABCDwxyz0189+/") for _ in range(64)) for _ in range(5)] + ["Zx81+/Qw=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n"
    keys = ["\n".join([begin, *body, end]), "\r\n".join([begin, *body, end]), "\\n".join([begin, *body, end]), " ".join([begin, *body, end]),
            begin + "\n" + head + "\n".join([*body, end]), "\n".join([begin, *body]), begin + "\n" + head + "\n".join(body),
            "\\n".join([begin, *body]), "\n".join(f"    '{x}'" for x in [begin, *body, end])]
    hidden = secrets.hide_secrets(table(spark, [f"My key:\n{k}\n\nThat was it" for k in keys])).toPandas().text.tolist()
    assert [re.sub(r"[\s']", "", t) for t in hidden] == ["Mykey:[secret]Thatwasit"] * len(keys)


def test_trigram_queries_never_miss(spark):
    # Made-up credentials.
    said = ['API_KEY = "abcdef123"', "apikey:short", "Passwd='x1y2z3w4'", "AKIA" + "Z9" * 10, "0123456789abcdef01234567", "secret: token: abcdef99",
            "xoxb-1234567890-abc", "nothing here", "ghp_" + "Zx" * 20]
    texts = pa.array(said)
    scan = secrets.Scanner()
    for rule, pattern, query in scan.rules:
        may = set(scan.candidates(query, scan.postings(texts)).tolist())
        assert {i for i, t in enumerate(said) if pattern.search(t)} <= may, rule.kind
    kinds = [{k for k, _, _ in spans} for spans in scan(texts)]
    assert kinds == [{"assign"}, set(), {"assign"}, {"access"}, {"hex"}, set(), {"slack"}, set(), {"github"}]
    hidden = secrets.hide_secrets(table(spark, said)).toPandas().text.tolist()
    assert hidden[3] == "[secret]" and hidden[7] == "nothing here"


def test_strict_personal_data(rng):
    digits = lambda t: re.sub("[^0-9]", "", t)
    for _ in range(3000):
        text = "".join(rng.choice(["1", "22", "333", ".", " ", "-", "+", "@", "a", "b.c", "(", "4111111111111111", "0"]) for _ in range(rng.randint(1, 30)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        want += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
        assert sorted(personal_data.strict_spans(text)) == sorted(want)


def test_trees_find_loose_forms():
    # Made-up people and numbers.
    rng = random.Random(2)
    said = [f"please call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} or write to ann{i}@mail.example.com today" for i in range(300)]
    model = personal_data.train(said)
    find = lambda t: [k for k, _, _ in personal_data.personal_spans(pa.array([t]), model)[0]]
    assert find("call (415) 555-0132 today") == ["loose_phone"]
    assert find("we met on 2024-05-12 there") == []
    assert find("write to jane at example dot com today") == ["loose_email"]
    assert find("we met at home. It rained") == []
    assert all(precision >= personal_data.PRECISION for _, precision in model.measured.values())


def test_thresholds_equal_a_full_search(rng):
    for _ in range(300):
        n = rng.randint(0, 12)
        chance, right = (np.array([rng.choice(v) for _ in range(n)], float) for v in ((0.1, 0.5, 0.8, 0.9), (0, 1, 1)))
        bound, _, _ = personal_data._threshold(chance, right, 0.7)
        least = min((p for p in chance if right[chance >= p].mean() >= 0.7), default=2.0)
        assert (chance >= bound).tolist() == (chance >= least).tolist()


def test_spelled_addresses_are_proposed_without_digits():
    # Made-up addresses.
    class Willing:
        def probabilities(self, x):
            return np.ones(len(x))
    willing = personal_data.Judge(Willing(), dict.fromkeys(personal_data.KINDS, 0.5))
    for said in ("jane at example.com", "jane at example dot com"):
        assert personal_data.personal_spans(pa.array([said]), willing) == [[("loose_email", 0, len(said))]]


def test_languages(rng):
    letters = {"aa": "abcdefg", "bb": "hijklmn", "cc": "opqrstu"}
    made = [(k, " ".join("".join(rng.choice(v) for _ in range(5)) for _ in range(20))) for k, v in letters.items() for _ in range(60)]
    model = language.train([language.bag(t) for _, t in made], [k for k, _ in made])
    tests = pa.array(["gab fed cab", "him jkl", "pots tour"])
    assert [model.languages[i] for i in model.probabilities(tests).argmax(axis=1)] == ["aa", "bb", "cc"]


def _distance(part, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(part, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_within_the_edit_budget(spark, rng):
    items = [(i, prose(rng, 20)) for i in range(5)]
    index = contamination.Passages(items)
    texts, want = [], []
    for _ in range(60):
        item, text = rng.choice(items)
        letters = list(text)
        for _ in range(int(rng.random() * 0.14 * len(letters))):
            at = rng.randrange(len(letters))
            letters[at:at + rng.choice([0, 1])] = rng.choice(["", "z", "q"])
        texts.append(prose(rng, 10) + "".join(letters) + prose(rng, rng.choice([0, 10])))
        flat = [contamination.squeeze(pa.array([t]))[0].tolist() for t in (text, texts[-1])]
        edits = _distance(*flat)
        want.append({(item, edits)} if edits <= index.budget[index.items.index(item)] else set())
    got = [set() for _ in texts]
    for row, item, edits in index.find(pa.array(texts)):
        got[row].add((item, edits))
    assert got == want
    bench = spark.createDataFrame([*items, (9, None), (10, "ab")], "item_id long, text string")
    docs = table(spark, [*texts, None, ""])
    assert contamination.find_leaks(docs, bench).count() == sum(map(len, want))
    assert contamination.drop_leaks(docs, bench).count() == docs.count() - sum(map(bool, want))
    assert contamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_leaks_of_excerpts(rng):
    items = [(1, prose(rng, 75)), (2, prose(rng, 400))]
    index = contamination.Passages(items)
    for item, text in items:
        letters = contamination.squeeze(pa.array([text]))[0].tobytes().decode()
        for start in (0, 77, len(letters) // 2, len(letters) - 200):
            part = letters[start:start + 200]
            worn = "".join("Z" if i % 20 == 9 else c for i, c in enumerate(part))
            found = index.find(pa.array([part, prose(rng, 90) + part + prose(rng, 20), prose(rng, 9) + worn, prose(rng, 200)]))
            assert [f[:2] for f in sorted(found)] == [(0, item), (1, item), (2, item)]
            assert [f[2] for f in sorted(found)][:2] == [0, 0]


def test_leaks_in_capital_letters():
    passage = "Été déjà où l'œuvre naît, ça brûle à Noël; Über größere Bäume, niño, señal y árbol"
    index = contamination.Passages([(1, passage)])
    assert index.find(pa.array([passage.upper().replace("SS", "ß"), passage.lower(), "Other words"])) == [(0, 1, 0), (1, 1, 0)]


def test_groups_equal_brute_force(spark, rng):
    texts = []
    for _ in range(12):
        base = prose(rng, rng.choice([3, 30, 60])).split()
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper() if rng.random() < 0.3 else "  ".join(copy))
    texts += [None, "", "one two", "One two"]
    sets = []
    for t in texts:
        w = WORDS.findall((t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.find_groups(table(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    assert near_duplicates.keep_one_of_each_group(table(spark, texts)).count() == len(set(group))


def test_short_sets_link_however_common_their_words(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_shared_tokens", lambda cost: F.lit(near_duplicates.MOST_SHARED))
    monkeypatch.setattr(near_duplicates, "_nearest", lambda met, *_: met.select("a", "b").limit(0))
    docs = table(spark, ["a b c d e f g", "a b c d e f g h"])
    assert {(r["n_shingles"], r["component_id"]) for r in near_duplicates.find_groups(docs).collect()} == {(3, 0), (4, 0)}


@pytest.mark.parametrize("short", [0, 3, 1000])
def test_groups_do_not_depend_on_how_lists_are_compared(spark, rng, monkeypatch, short):
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", short)
    monkeypatch.setattr(near_duplicates, "_nearest", lambda met, *_: met.select("a", "b").limit(0))
    shared, texts, group = prose(rng, 12), [], []
    for k in range(6):
        base = prose(rng, 60).split()
        for n in range(k + 1):
            group.append(len(texts) - n)
            texts.append(" ".join([*base[:20 + n], "changed", *base[21 + n:], shared]))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.find_groups(table(spark, texts)).collect()}
    assert got == dict(enumerate(group))


def test_whole_sets_of_unlike_long_texts_stay_where_they_are(spark, rng):
    words = [f"w{rng.randrange(10**9)}" for _ in range(6000)]
    texts = [words[:4000], [*words[:2000], "changed", *words[2001:4000]], words[1000:5000]]
    docs = table(spark, [" ".join(t) for t in texts])
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    sets = near_duplicates._sets(docs, pairs)
    assert [tuple(r) for r in near_duplicates._roughly_similar(pairs, sets, 75).collect()] == [(0, 1)]
    assert near_duplicates._roughly_similar(pairs, sets, 55).count() == 3


def test_groups_do_not_depend_on_further_meetings(spark, rng, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIRS_AN_ENTRY", 0)
    monkeypatch.setattr(near_duplicates, "FEW_LINKS", 1)
    shared, texts, group = prose(rng, 12), [], []
    for k in range(1, 9):
        base = prose(rng, 60).split()
        group += [len(texts)] * k
        texts += [" ".join([*base[:20 + n], "changed", *base[21 + n:], shared]) for n in range(k)]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.find_groups(table(spark, texts)).collect()}
    assert got == dict(enumerate(group))


@pytest.mark.parametrize("search", [near_duplicates.find_groups, quality.keep_good_documents])
def test_searches_leave_one_table_behind(spark, rng, search):
    folder = f"{checkpoint_dir(spark).removeprefix('file:')}/paytally"
    docs = table(spark, [prose(rng, 40)] * 3 + [prose(rng, 40)])
    os.makedirs(folder, exist_ok=True)
    before = set(os.listdir(folder))
    assert search(docs).count() == 4
    assert len(set(os.listdir(folder)) - before) == 1


def _legal(text):
    roles = re.findall(r"<\|(system|user|assistant)\|>\n", text)
    roles = roles[roles[:1] == ["system"]:]
    return roles == ["user", "assistant"] * (len(roles) // 2) and text.count(chats.END_TAG) == len(re.findall(r"<\|(?:system|user|assistant)\|>", text))


def test_repaired_chats_are_legal_and_cheapest(spark, rng):
    # Made-up turns with roles in disorder.
    turns = [(c, t, rng.choice(["system", "user", "Assistant ", "bot", None]), rng.choice(["hi", None, "<|user|>\n"])) for c in range(30) for t in range(rng.randint(1, 7))]
    turns += [(99, t, rng.choice(["user", "assistant", "user"]), "t") for t in range(3000)] + [(None, None, None, None)] * 2
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = chats.repair_roles(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(rows) == len(turns)
    assert (rows[rows.conv_id == 99].position // 2 ** 36).nunique() > 1
    for _, part in rows.sort_values("position").groupby("conv_id", dropna=False):
        assert _legal("".join(part.rendered))
    steps = chats.repair([chats.ROLES.index(r) for c, _, r, _ in turns if c == 99])
    assert sorted(a for _, a, _ in steps) == sorted(rows[rows.conv_id == 99].action)


def test_separators():
    assert {chr(i) for i in np.flatnonzero(SPACE)} == set(" \t\n\v\f\r")
