"""Searches and conversation repair against brute force, on small rows built here, odd ones included."""

import hashlib
import math
import random
import re
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from creditlake.llm import conversations, lexical_search, vector_search

DOCS = "doc_id long, text string, item_id string, score string, n string"
VECTORS = "vec_id long, embedding array<double>, score string, dim string, vector string"
TURNS = "conv_id long, turn long, role string, text string, chunk string, key string"


def test_lexical_search_matches_plain_python(spark):
    pick = random.Random(1)
    words = ["The", "ÉTÉ", "été", "a1", "x", "ß-z", "zeta", "beta", "gamma", "delta", "I'm"]
    texts = [None, "", " .,!", "the", "THE the", "x" * 30_000, "beta " * 20_000, *(" ".join(pick.choices(words, k=pick.randint(1, 12))) for _ in range(300))]
    texts += ["gamma delta"] * 40
    items = [(1, "the beta, the GAMMA"), (2, None), (3, "nowhere"), (4, "été a1 x Zeta"), (4, "été a1 x Zeta"), (None, "delta"), (6, "")]
    tokens = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    n, total = sum(map(bool, tokens)), sum(map(len, tokens))
    df = Counter(t for ts in tokens for t in set(ts))
    want = []
    for item, text in set(items):
        asked = set(re.findall(r"[a-z0-9é]+", (text or "").lower()))
        scores = []
        for doc, ts in enumerate(tokens):
            m = 10 + 90 * len(ts) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * ts.count(t) // (1000 * ts.count(t) + 8 * m)) for t in asked)
            scores += [(-score, doc)] * (score > 0)
        want += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:10], 1)]
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], DOCS).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for characters in (10, 2_000_000):  # several blocks of items, and one
        assert sorted(map(tuple, lexical_search.rank_documents(docs, asked, block_characters=characters).collect()), key=str) == sorted(want, key=str)
    assert len(want) == 30
    assert lexical_search.rank_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(docs, asked.limit(0)).count() == 0


def test_vector_search_matches_all_pairs(spark):
    pick = random.Random(2)
    rows = [[pick.gauss(0, 0.3) for _ in range(8)] for _ in range(600)]
    rows += [rows[0]] * 60 + [[x + pick.random() / 50 for x in rows[1]] for _ in range(100)]
    rows += [None, [], [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7, [0.0] * 8, [1.0] * 3, [2.0] * 3, [1e300] * 8, [30_000.0] * 8]
    whole = {i: [math.floor(64 * x) for x in v] for i, v in enumerate(rows) if v and all(x is not None and abs(x) < 1e6 for x in v)}
    want = set()
    for q in whole:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)}
    vectors = spark.createDataFrame([(i, v, "clash", "clash", "clash") for i, v in enumerate(rows)] + [(3, rows[3], "", "", "")], VECTORS)
    got = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 5 = 0"), shard_size=50)
    got = list(map(tuple, got.collect()))
    assert len(got) == len(want) and set(got) == want
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert vector_search.nearest_vectors(vectors, vectors.limit(0)).count() == 0


def cheapest(turns):
    """(cost, audit, repaired lines) of the cheapest edits: every way is tried."""
    seen, kinds = set(), []
    for _, role, text in turns:
        kinds.append("gone" if not text.strip() or (role, text) in seen else "" if re.search(r"[.!?]\s*\Z", text) else "cut")
        seen.add((role, text))

    @cache
    def rest(at, before, inserts):  # before: the last role's initial
        ways = [(0, "", ())] if at == len(turns) and before in ("", "a") else []
        following = {"": "u", "s": "u", "u": "a", "a": "u"}[before]
        name = {"u": "user", "a": "assistant"}[following]
        add = lambda cost, initial, line, then: ways.append((cost + then[0], initial + then[1], line + then[2]))
        if inserts < 2:
            add(5, "I", (name + ":",), rest(at, following, inserts + 1))
        if at < len(turns):
            _, role, text = turns[at]
            add(2, "D", (), rest(at + 1, before, 0))
            if kinds[at] != "gone":
                cut = 5 * (kinds[at] == "cut")
                if role[:1] == following or (role[:1], before) == ("s", ""):
                    add(cut, "K", (f"{role}:{text}",), rest(at + 1, role[0], 0))
                add(1 + cut, "R", (f"{name}:{text}",), rest(at + 1, following, 0))
        return min(ways, default=(10 ** 6, "", ()))

    return rest(0, "", 0), Counter(kinds)


@pytest.mark.parametrize("bits", [2, 16])
def test_repairs_are_the_cheapest(spark, monkeypatch, bits):
    # Turns made up for this test: damaged, cut off, repeated and out of order.
    monkeypatch.setattr(conversations, "CHUNK_BITS", bits)
    pick = random.Random(3)
    talks = {c: [(t, pick.choice(["user", "assistant", "system", "tool", ""]), pick.choice(["Yes.", "No", "", " ", f"{c} {t}!", f"{t}? ", "x"])) for t in range(pick.randint(1, 9))]
             for c in range(80)}
    talks[90] = [(t, "user", f"{t}.") for t in range(60)]  # never settles which of two costs is the lesser
    talks[91] = [(t, "user" if t % 2 else "assistant", f"{t}.") for t in range(70)]
    talks[92] = [(t, "user", "Same.") for t in range(50)]
    talks[None] = [(0, "user", "Lost."), (1, "assistant", "x" * 50_000 + ".")]
    rows = [(c, t, r, x, "clash", "clash") for c, turns in talks.items() for t, r, x in turns]
    rows += [(93, None, None, None, "", ""), (93, None, "user", "Hm?", "", ""), (93, 4, "assistant", "So.", "", ""), (93, 4, "assistant", "So.", "", "")]
    talks[93] = [(None, " ", " "), (None, "user", "Hm?"), (4, "assistant", "So."), (4, "assistant", "So.")]
    turns = spark.createDataFrame(rows, TURNS).repartition(7)
    ids = turns.select("conv_id").union(spark.range(99, 100).toDF("conv_id"))
    got = {r.conv_id: r for r in conversations.repair_report(turns, ids).collect()}
    assert len(got) == len(talks) + 1
    assert (got[99].gaps, got[99].cost, got[99].audit, got[99].repaired_sha256) == (0, 0, "", hashlib.sha256(b"").hexdigest())
    for c, turns_ in talks.items():
        (cost, audit, lines), kinds = cheapest(tuple(turns_))
        r, initials = got[c], [role[:1] for _, role, _ in turns_]
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert (r.blank + r.duplicate, r.truncated) == (kinds["gone"], kinds["cut"])
        assert r.blank == sum(not x.strip() for _, _, x in turns_)
    assert got[93].gaps == 0 and conversations.repair_report(turns.where(F.lit(False)), ids).where("cost > 0").count() == 0
