"""The corpus operators against brute force, on small rows built here, odd ones included."""

import hashlib
import math
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlake.llm import (language_model, license_texts, licenses, mixing, ngram_join, packing, quality_classifier, quality_rules,
                            secrets, url_filter, vector_groups)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, component string"
WORDS = [f"w{k}" for k in range(3000)]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choices(WORDS, k=n)) + "."


def edited(text: str, seed: int, share: float) -> str:
    pick = random.Random(seed)
    return " ".join(f"new{pick.random()}" if pick.random() < share else w for w in text.split())


@pytest.fixture(scope="module")
def texts() -> list:
    """Odd texts, and a group of near copies that all resemble one text but not always each other."""
    base = prose(0, 200)
    return [None, "", " \n\t", "One", "one", "a b c", "A  b\nc", "x" * 50_000, "la " * 20_000, prose(1, 20_000), base, base,
            *(edited(base, k, share) for k, share in enumerate([0.01, 0.02, 0.03, 0.05] * 15)),
            *(prose(k, 80) for k in range(100, 130))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    places = [("en", "s1"), ("de", "s2"), (None, "s1"), ("en", None)]
    rows = [(k, t, *places[k % 4], "clash", "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)  # the last row comes twice


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_similar_documents_match_all_pairs(spark, docs, texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 4]) for k in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()})
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = components(len(sets), links)
    assert len(links) > 100
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.group_similar(docs).collect()}
    assert got == {k: (len(s), want[k]) for k, s in enumerate(sets)}
    assert ngram_join.group_similar(empty(spark)).count() == 0


def test_quality_measures_match_plain_python(spark, docs, texts):
    rows = quality_rules.judge_quality(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        w = (texts[r.doc_id] or "").split()
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge_quality(empty(spark)).count() == 0


def test_quality_thresholds_follow_the_group(spark):
    rows = [(k, prose(k, 60) if k % 10 else re.sub(" ", "## ", prose(k, 60)), "en", "s") for k in range(300)]
    got = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(0, 300, 10))


# The credentials below are made up for these tests.
KEY, PLAIN = "AKIA" + "Q7" * 8, "zX9" * 9


def test_secret_spans_match_plain_regular_expressions(spark):
    texts = [None, "", f"é😀 id {KEY} and password = 'hunter2hunter2' x", "token: short", "secret=abc token=abcdefgh1 " * 40,
             "API-KEY apikey:" + "0a" * 20, "f" * 31 + " " + "e" * 5000, f"{KEY} near {PLAIN}", f"only {PLAIN} here"]
    got = secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    patterns = [("assign", r"""(?a:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
                ("access", r"(AKIA[A-Z0-9]+)", 1, 16), ("hex", r"([0-9a-f]+)", 1, 32)]
    for r in got:
        spans = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p, g, least) in enumerate(patterns)
                       for m in re.finditer(p, texts[r.doc_id] or "", re.I if kind == "assign" else 0) if len(m[g]) >= least)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert r.base_sha256 == hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest()
    spans = {r.doc_id: r.spans for r in got}
    assert "random:" in spans[7] and spans[8] == ""  # a weak secret counts only beside an identifier


def test_long_secrets_are_linked_with_what_follows_them(spark):
    # Both values are made up for this test.
    key = "aB3" * 700
    text = f"{key} client_id=made-up-name"
    df = spark.createDataFrame([(1, text), (2, f"{key} {'x ' * 300}client_id=made-up-name")], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secrets.scan_secrets(df).collect()}
    assert got == {1: f"random:0:{len(key)},client:{len(key) + 1}:{len(text)}", 2: ""}


def test_redaction_leaves_no_credential(spark):
    text = f"é a {KEY} b password={PLAIN} c"
    df = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (None, "plain", "z")], "doc_id long, text string, cut string")
    assert sorted(r.text or "" for r in secrets.redact_secrets(df).collect()) == ["", "plain", "é a [secret] b [secret] c"]


def test_secrets_of_rows_that_repeat_or_lack_ids(spark):
    texts = [f"a {KEY} b {KEY}", f"a {KEY} b {KEY}", "no secret in here, and as long as others", f"{KEY}"]
    for ids in ([7, 7, 7, 7], [None] * 4):
        df = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
        assert sorted(r.n_access for r in secrets.scan_secrets(df).collect()) == [0, 1, 2, 2]
        assert sorted(r.text for r in secrets.redact_secrets(df).collect()) == ["[secret]", "a [secret] b [secret]", "a [secret] b [secret]", texts[2]]


def test_addresses_take_the_longest_rule(spark):
    urls = {"http://A.example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://b.net/x?y#z": ("b.net", "/x", "net/", "block"),
            "http://notnet/": ("notnet", "/", None, None), None: ("", "", None, None), "no address": ("", "", None, None), "x://example.com/de/": ("example.com", "/de/", "example.com/de/", "block")}
    df = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    for r, want in zip(url_filter.judge_addresses(df).orderBy("page_id").collect(), urls.values()):
        assert (r.host, r.path, r.rule) == want[:3] and r.verdict in (want[3] or r.verdict, want[3] or "allow")
    assert url_filter.judge_addresses(df.limit(0)).count() == 0


def test_trees_learn_from_the_rules(spark):
    rows = [(k, f"http://{'ads' if k % 2 else 'site'}{k}.{'net' if k % 2 else 'org'}/{'q?' + 'a=1&' * 9 if k % 2 else 'fr/'}") for k in range(200)]
    odd = [(1000, "http://ads7.info/q?" + "a=1&" * 9), (1001, "http://site4.info/fr/")]
    got = {r.page_id: r.verdict for r in url_filter.judge_addresses(spark.createDataFrame(rows + odd, "page_id long, url string")).collect()}
    assert (got[1000], got[1001]) == ("block", "allow")


def test_vector_graph_finds_the_links_of_a_large_shard(spark):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(1500, 24))
    rows = np.concatenate([centres + pick.normal(size=centres.shape) * 0.2 for _ in range(4)])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    got = vector_groups.group_vectors(vectors, least_shards=1).orderBy("vec_id").toPandas()["n_links"].to_numpy()
    assert links.sum() > 5000 and (got <= links).all() and got.sum() >= 0.99 * links.sum()


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    v = np.concatenate([centres.repeat(30, 0) + rng.normal(size=(1200, 16)) * rng.choice([0.05, 0.2], (1200, 1)), centres[:5], centres[:5] * 2.0])
    rows = [*map(list, v.astype(np.float32).tolist()), None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    got = vector_groups.group_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")).orderBy("vec_id").collect()
    unit = v.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    alike = unit @ unit.T >= 0.95
    assert sum(r.n_links for r in got) >= 0.98 * (alike.sum() - len(v))
    assert all(r.n_links <= alike[r.vec_id].sum() - 1 for r in got[:len(v)])
    label = np.arange(len(v))
    for _ in range(50):
        label = np.where(alike, label[None, :], len(v)).min(axis=1)
    assert np.mean([r.component_id == label[r.vec_id] for r in got[:len(v)]]) > 0.98
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in got[len(v):])


def test_licences_are_found_in_any_typography(spark):
    rows = [(1, "Copyright 2020 A. Person\n" + license_texts.ISC.upper().replace(" ", "  ")), (2, "words\nreleased under the mit licence!\nmore"),
            (3, "under the MIT"), (4, None), (5, "")]
    got = {r.doc_id: (r.license, r.notices) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("ISC", ["ISC"]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_whole_licences_are_found_however_they_are_wrapped(spark):
    wrap = lambda text, width: "\n\n".join(textwrap.fill(p, width) for p in text.split("\n\n"))
    known = {"MIT": license_texts.MIT, "BSD-2-Clause": license_texts.BSD_2_CLAUSE, "BSD-3-Clause": license_texts.BSD_3_CLAUSE, "Zlib": license_texts.ZLIB}
    rows = [(None, f"Copyright (c) 2019 A. Person\n\n{wrap(text, width)}") for text in known.values() for width in (40, 60, 72, 79)]
    got = licenses.find_licenses(spark.createDataFrame([*rows, (None, "other words")], "doc_id long, text string")).collect()
    assert Counter(r.license for r in got) == {**dict.fromkeys(known, 4), None: 1}


def test_long_licences_and_file_headers_are_found(spark):
    def refilled(text, width):
        return "\n\n".join(p if "Copyright (" in p else textwrap.fill(p, width) for p in re.split(r"\n\s*\n", text))

    whole = [(f"{name} {width}", refilled(text, width)) for name, text in license_texts.WHOLE.items() for width in (60, 71, 90)]
    rows = whole + [(f"{name} header", "/*\n * A tool.\n * Copyright 2019 A. Person\n *\n * " + text.strip().replace("\n", "\n * ") + "\n */\nint x;")
                    for name, own in license_texts.HEADERS.items() for text in own]
    rows += [("GPL-2.0 terms", license_texts.WHOLE["GPL-2.0"].partition("END OF TERMS")[0].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"))]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(got) == len(rows)
    assert not [r for r in got if r.doc_id.split()[0] not in r.notices]
    assert not [r for r in got if not r.doc_id.endswith("header") and r.license != r.doc_id.split()[0]]


def test_a_notice_is_found_under_a_long_list_of_holders(spark):
    holders = "".join(f"# Copyright 2019 Person {k} of a company with a long name\n" for k in range(3000))
    df = spark.createDataFrame([(1, f"import os\n\n{holders}# Released under the\n# MIT License.\n\nx = 1")], "doc_id long, text string")
    assert licenses.find_licenses(df, {"MIT": ["Released under the MIT License."]}).first().notices == ["MIT"]


def test_mixing_meets_its_targets(spark):
    rows = [(k, prose(k, 50), "en" if k % 3 else "de", "big" if k % 4 else "small") for k in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"source": spark.createDataFrame([("big", 0.6), ("small", 0.4)], "source string, target double")}
    kept = mixing.mix_documents(df, targets, keep=0.5).where("kept").toPandas()
    assert abs(kept[kept.source == "small"].tokens.sum() / kept.tokens.sum() - 0.4) < 0.04
    assert abs(len(kept) / 4000 - 0.5) < 0.05


def test_mixing_goes_on_until_all_targets_hold(spark):
    tokens = {("a", "x"): 9000, ("a", "y"): 10, ("b", "x"): 50, ("b", "y"): 3000, ("c", "x"): 700, ("c", "y"): 800}
    cells = spark.createDataFrame([(s, g, "", n) for (s, g), n in tokens.items()], "source string, lang string, topic string, tokens long")
    targets = {c: mixing.tempered_targets(cells, c, 0.5).cache() for c in mixing.CELL}
    got = mixing.rake(cells, targets, keep=0.4, tolerance=1e-6).collect()
    for column, target in targets.items():
        for value, share in target.collect():
            assert sum(r.tokens * r.probability for r in got if r[column] == value) / (0.4 * sum(tokens.values())) == pytest.approx(share, abs=1e-5)


def test_groups_too_small_for_their_target_are_taken_whole(spark):
    assert mixing.reachable(np.array([0.5, 0.3, 0.2]), np.array([10.0, 100.0, 100.0]), 60.0) == pytest.approx([10, 30, 20])
    cells = spark.createDataFrame([("a", g, "", n) for g, n in (("x", 10), ("y", 500), ("z", 490))], "source string, lang string, topic string, tokens long")
    targets = {c: mixing.tempered_targets(cells, c, 0.0) for c in mixing.CELL}
    got = {r.lang: r.tokens * r.probability for r in mixing.rake(cells, targets, keep=0.5, tolerance=1e-6).collect()}
    assert got == pytest.approx({"x": 10, "y": 245, "z": 245}, rel=1e-4)


def test_documents_without_a_target_are_returned_but_not_kept(spark):
    df = spark.createDataFrame([(k, prose(k, 20), "en", f"s{k % 3}") for k in range(90)], "doc_id long, text string, lang string, source string")
    targets = {"source": spark.createDataFrame([("s0", 0.5), ("s1", 0.5)], "source string, target double")}
    got = mixing.mix_documents(df, targets, keep=0.5).collect()
    assert len(got) == 90 and {r.source for r in got if r.kept} == {"s0", "s1"}
    assert {r.probability for r in got if r.source == "s2"} == {0.0}


def test_mixing_and_classifier_take_odd_rows(spark, docs, texts):
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)] + [(1, None), (2, 1)], "doc_id long, quality int")
    assert mixing.mix_documents(docs).count() == len(texts) + 1
    assert quality_classifier.classify_quality(docs, labels).count() == len(texts) + 1
    assert quality_classifier.classify_quality(docs, labels.limit(0)).where("kept").count() == len(texts) + 1
    assert mixing.mix_documents(empty(spark)).count() == 0
    assert quality_classifier.classify_quality(empty(spark), labels).count() == 0


def test_classifier_separates_held_out_rows(spark):
    rows = [(k, prose(k, 60) if k % 3 else prose(k, 60).upper().replace(" ", "!! "), "en", f"s{k % 7}") for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)], "doc_id long, quality int")
    got = quality_classifier.classify_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), labels)
    assert all(r.kept == (r.doc_id % 3 > 0) for r in got.collect())


def test_language_model_matches_word_counts_and_beats_them(spark, docs, texts):
    held = F.col("doc_id") % 5 == 1
    got = language_model.score_texts(docs, held, frequent=50).collect()
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for k, t in enumerate(tokens) if k % 5 != 1 for w in t * (1 + (k == len(texts) - 1)))
    total = sum(counts.values())
    for r in got:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)
    assert language_model.score_texts(empty(spark), held).count() == 0


def test_language_model_learns_which_words_follow(spark):
    pairs = [("red", "apple"), ("blue", "sky"), ("green", "leaf"), ("white", "snow")]
    texts = [" ".join(w for j in range(40) for w in pairs[(k * 7 + j * j + j // 3) % 4]) for k in range(60)]
    swapped = " ".join(w for j in range(40) for w in (pairs[j % 4][0], pairs[(j + 1) % 4][1]))
    rows = spark.createDataFrame([*enumerate(texts), (1001, texts[1]), (1002, swapped), (1003, "unseen words only")], "doc_id long, text string")
    for frequent in (0, 1000):
        got = {r.doc_id: r for r in language_model.score_texts(rows, F.col("doc_id") > 1000, frequent=frequent).collect()}
        assert got[1001].score > 0.8 * got[1001].base_score
        assert got[1002].score < got[1001].score - 20
        assert got[1003].n_known == 1 and got[1003].score < 0


def test_language_model_probabilities_stay_below_one(spark):
    known = [prose(k, 30) for k in range(20)] + WORDS[:10]
    words = sorted({w for t in known for w in t.lower().split()})
    rows = [*enumerate(known), *((100 + k, w) for k, w in enumerate(["", "neverseenbefore", *words]))]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).where("held_out").collect()
    assert len(got) == len(words) + 2
    assert 0.1 < sum(10 ** r.score for r in got) <= 1 + 1e-5


def test_packing_is_a_round_trip(spark, docs, texts):
    pieces = packing.pack_documents(docs.repartition(5), size=256, open_windows=4, group=2).toPandas()
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        encode = packing.encoder(file.read())
    for doc_id, own in pieces[pieces.doc_id < len(texts) - 1].groupby("doc_id"):
        ids, own = np.array([*encode(texts[doc_id] or ""), 0], "<u4"), own.sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == c for s, n, c in zip(own.start, own.length, own.ids_crc32))
    for _, window in pieces.groupby("sequence_id"):
        window = window.sort_values("offset")
        assert window.offset.tolist() == [0, *window.length.cumsum()[:-1]] and window.length.sum() <= 256
    assert pieces.doc_id.nunique() == len(texts)
    assert packing.pack_documents(empty(spark)).count() == 0


def test_fast_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        spec = file.read()
    encode, exact = packing.encoder(spec), Tokenizer.from_str(spec)
    for text in ["", "a<|endoftext|>b", "don't  I'LL\n\n x", "é́ ñ 12٣½ 😀_-", " " * 999, prose(3, 500)]:
        assert encode(text) == exact.encode(text, add_special_tokens=False).ids
