"""Text operators against searches through all answers, and their reported columns against plain recounts.

All turns, credentials and texts are made up for the tests."""

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from paytally.llm import chats, language, secrets, sequence_packing
from paytally.llm.tokens import tokenizer_file


@pytest.fixture
def rng():
    return random.Random(17)


def _cheapest(roles):
    """Least cost over all legal conversations and all ways to deal the turns to their places in order."""
    best = 10 ** 9
    for pairs, system in itertools.product(range(1, len(roles) + 2), (0, 1)):
        places = [0] * system + [1, 2] * pairs
        for dealt in itertools.combinations_with_replacement(range(len(places)), len(roles)):
            cost = chats.INSERT * (len(places) - len(set(dealt)))
            for k, (role, place) in enumerate(zip(roles, dealt, strict=True)):
                known, same = role >= 0, role == places[place]
                if k and dealt[k - 1] == place:
                    cost += chats.JOIN_OTHER if known and not same else chats.JOIN_SAME
                else:
                    cost += 0 if same else chats.RELABEL if known else chats.NAME_UNKNOWN
            best = min(best, cost)
    return best


def test_no_repair_is_cheaper():
    for n in range(1, 5):
        for roles in itertools.product((-1, 0, 1, 2), repeat=n):
            cost, state = 0, chats.START
            for role, (new, action, put) in zip(roles, chats.repair(list(roles)), strict=True):
                if action == "join":
                    assert new == state
                    cost += chats.JOIN_SAME if role in (state, -1) else chats.JOIN_OTHER
                else:
                    cost += (put >= 0) * chats.INSERT + (0 if new == role else chats.NAME_UNKNOWN if role < 0 else chats.RELABEL)
                state = new
            assert cost + chats.ENDING[state] == _cheapest(roles), roles


def test_reported_secrets_equal_plain_patterns(spark, rng):
    parts = ["password", "API_key", "apikey", "toKen", "'", '"', " ", "=", ":", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef",
             "x", "é", "\n", "abc.def", "AKIAQ", "secret: ", "🙂"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(1500)]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, want = texts[row.doc_id], []
        for m in re.finditer(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text):
            want += [(m.start(), 0, f"assign:{m.start()}:{m.end()}")] * (len(m[1]) >= 6)
        want += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(k == n for _, k, _ in want) for n in range(3))
        spans = [s for _, _, s in sorted(want)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_languages_are_learned_outside_the_held_out_third(spark, rng):
    letters = {"aa": "abcdefg", "bb": "hijklmn", "cc": "opqrstu"}
    held = lambda i: zlib.crc32(str(i).encode()) % 3 == 1
    docs = []
    for i in range(3000):
        own = "cc" if i % 100 == 0 else rng.choice(["aa", "bb"])  # few documents are in the third language
        text = " ".join("".join(rng.choice(letters[own]) for _ in range(5)) for _ in range(12))
        docs.append((i, text, "wrong" if held(i) else own, own))
    docs += [(5000, None, "aa", "und"), (5001, "12 34 -", "aa", "und"), (5002, "", None, "und")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, own string")
    learned = language.learning_rows(table, 90).groupBy("lang").count().collect()
    assert {r.lang for r in learned} == set(letters) and min(r["count"] for r in learned) >= 10
    rows = language.identify(table, language.fit_model(table, 600)).collect()
    assert len(rows) == len(docs)
    own = {d[0]: d[3] for d in docs}
    assert all(r.held_out == held(r.doc_id) and 0 <= r.score <= 1 for r in rows)
    assert all(r.lang_pred == own[r.doc_id] for r in rows)


def _largest_first(demand, size):
    rooms = []
    for n in sorted((n for n, k in demand.items() for _ in range(k)), reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= n), None)
        if at is None:
            rooms.append(size - n)
        else:
            rooms[at] -= n
    return len(rooms)


def test_plans_take_no_more_sequences_than_largest_first(rng):
    for _ in range(25):
        size = rng.choice([50, 200])
        low, high = sorted(rng.sample(range(1, size + 1), 2))
        demand = {rng.randint(low, high): rng.randint(1, 40) for _ in range(rng.randint(1, 30))}
        plan = sequence_packing.plan_fillings(demand, size)
        assert all(sum(n * k for n, k in filling.items()) <= size for _, filling in plan)
        assert {n: sum(t * f.get(n, 0) for t, f in plan) for n in demand} == demand
        lengths = np.array(sorted(demand))
        _, bound = sequence_packing.learn_prices(lengths, np.array([demand[n] for n in lengths.tolist()], float), size)
        assert bound - 1e-6 <= sum(t for t, _ in plan) <= _largest_first(demand, size)


def test_plans_reach_the_best_where_largest_first_does_not():
    demand = {1034: 600, 532: 600, 522: 600, 492: 1200}
    assert sum(t for t, _ in sequence_packing.plan_fillings(demand, 2048)) == 900 < _largest_first(demand, 2048)
    assert sequence_packing.plan_fillings({}, 2048) == []


def test_reported_pieces(spark, rng):
    texts = [None, "", "one two", *(" ".join(rng.choice(["river", "stone", "é", "42"]) for _ in range(rng.randint(1, 90))) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = {}
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want |= {(i, k): (a, len(ids[a:a + 16]), zlib.crc32(ids[a:a + 16].tobytes())) for k, a in enumerate(range(0, len(ids), 16))}
    rows = sequence_packing.pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), 16).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
