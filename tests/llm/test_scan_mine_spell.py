"""Secret scan, hard negatives and spelling variants against plain computations over small rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from furrow.llm import hard_negatives, secret_scan, spelling
from furrow.llm.frequent import most_frequent
from furrow.llm.store import Store

# Every secret in this file is made up for the test.
RANDOM_KEY = "q7Zp0LxV3mTfR9sKwB2e"


def found_secrets(spark, texts: list[str | None]) -> list[list[tuple]]:
    docs = spark.createDataFrame([(i, t, ["x"], "y") for i, t in enumerate(texts)], "doc_id long, text string, secrets array<string>, kind string")
    rows = sorted(secret_scan.find_secrets(spark, docs).collect(), key=lambda r: r.doc_id)
    return [[(s.kind, s.start, s.end, s.secret) for s in r.secrets] for r in rows]


def test_known_secrets_by_pattern(spark):
    hex_run = "0123456789abcdef" * 2
    texts = [
        "éa PassWord = 'abcdefgh' and token:short and api-key: abcdefghij",
        "password=token:abcdefgh",
        f"AKIA{'A' * 11} AKIA{'B' * 12}c x{hex_run}g {hex_run[:-1]}",
        f"secret={hex_run}",
        "ſecret=abcdefghi toKen=abcdefghi",
        None,
        "",
        "token" * 50_000,
    ]
    found = found_secrets(spark, texts)
    assert found[0] == [("assign", 3, 23, "PassWord = 'abcdefgh")]
    assert found[1] == []
    assert [f[0] for f in found[2]] == ["access", "hex"] and found[2][0][3] == "AKIA" + "B" * 12
    assert found[3] == [("assign", 0, 39, texts[3]), ("hex", 7, 39, hex_run)]
    assert found[4:] == [[], [], [], []]


def test_strings_their_surroundings_do_not_explain(spark):
    prose = "the customer session handler reads request headers and writes response buffers for every customer session "
    code = "customer_session_handler_request"
    texts = [
        f"{prose} bearer {RANDOM_KEY} {prose}",
        f"{prose} bearer {RANDOM_KEY} {prose} {RANDOM_KEY}",
        f"{prose} bearer {code} {prose}",
        f"{prose} {RANDOM_KEY} {prose}",
        f"{prose} bearer Unbekannteswort {prose}",
        f"{prose} bearer {'x ' * 40}{RANDOM_KEY}",
    ]
    found = found_secrets(spark, texts)
    assert [[(k, s) for k, _, _, s in f] for f in found] == [[("novel", RANDOM_KEY)]] * 2 + [[]] * 4


def test_strings_are_reported_once_and_never_inside_known_ones():
    novelty = secret_scan.Novelty([])
    text = f"secret token bearer {RANDOM_KEY} password: {RANDOM_KEY}"
    at = text.index(RANDOM_KEY)
    assert secret_scan.scan(text, novelty) == [(at, 3, at + 20), (text.index("password"), 0, len(text))]
    long = "Aa0" * 500
    assert secret_scan.scan(f"bearer {long}", novelty) in ([], [(7, 3, 7 + len(long))])


def test_most_frequent_words_keep_to_the_bound(spark):
    words = spark.createDataFrame([(w,) for w, n in (("a", 900), ("b", 300), ("c", 100), ("d", 100), ("e", 1)) for _ in range(n)], "word string")
    for most, want in ((10, "abcd"), (3, "ab"), (1, "a"), (0, "")):
        assert sorted(r.word for r in most_frequent(Store(spark, "test"), words, most).collect()) == list(want)


@pytest.mark.parametrize("shape", [(1, 1, 1), (37, 33, 70), (64, 64, 64), (130, 65, 51)])
def test_recursive_product_is_exact(shape):
    r = np.random.default_rng(1)
    a, b = r.integers(-(2**28), 2**28, shape[:2]), r.integers(-(2**28), 2**28, shape[1:])
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_highest_takes_the_first_of_equal_scores():
    scores = np.array([[5, 7, 5, 5, 9], [1, 1, 1, 1, 1]])
    allowed = np.array([[True, True, True, True, False], [False, True, False, True, True]])
    assert hard_negatives.highest(scores, allowed, 2).tolist() == [[True, True, False, False, False], [False, True, False, True, False]]
    assert (hard_negatives.highest(scores, allowed, 9) == allowed).all()


def plain_negatives(ids, labels, whole) -> set[tuple]:
    out = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out |= {(ids[a], ids[p], k + 1, ids[n], scores[p], scores[n]) for k, n in enumerate(fit[:10])}
    return out


@pytest.mark.parametrize("tile", [hard_negatives.TILE_ROWS, 23])
def test_hard_negatives(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", tile)
    r = np.random.default_rng(5)
    vectors = r.standard_normal((240, 9)) * 0.2 + 0.1
    vectors[60:100] = vectors[3]
    vectors[7] = 0
    labels = r.integers(0, 4, 240)
    labels[50] = 99
    odd = [(900, None, 1), (901, [None] * 9, 1), (902, [float("nan")] * 9, 1), (903, vectors[0].tolist(), None), (None, [1.0] * 9, 1), (904, [], 1)]
    rows = [(i, v, int(n)) for i, (v, n) in enumerate(zip(vectors.tolist(), labels))]
    table = spark.createDataFrame([*rows, rows[0], *odd], "vec_id long, embedding array<double>, label int")
    want = plain_negatives(np.arange(240), labels, np.floor(vectors * 256).astype(int))
    found = [tuple(x) for x in hard_negatives.mine(spark, table, "vec_id % 10 = 0").collect()]
    assert len(found) == len(want) > 500 and set(found) == want
    assert hard_negatives.mine(spark, table.limit(0), "vec_id % 10 = 0").count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_composition_accepts_exactly_the_pairs_one_edit_apart():
    r = random.Random(2)
    for _ in range(300):
        words = ["".join(r.choice("abc") for _ in range(r.randrange(5))) for _ in range(r.randrange(12))]
        found = list(spelling.one_edit_pairs(spelling.acceptor(words)))
        want = {tuple(sorted((a, b))) for a in words for b in words if one_edit(a, b)}
        assert len(found) == len(want) and {tuple(sorted(p)) for p in found} == want


def test_words_with_the_same_endings_share_states():
    start = spelling.acceptor(["tapping", "topping", "tops"])
    assert start.arcs["t"].arcs["a"].arcs["p"].arcs["p"] is start.arcs["t"].arcs["o"].arcs["p"].arcs["p"]


def test_spelling_variants(spark):
    r = random.Random(6)
    common = ["".join(r.choice("abé") for _ in range(r.choice([5, 6, 7, 8, 13]))) for _ in range(60)]
    rare = [w[:i] + r.choice(["", "b", w[i] + "a"]) + w[i + 1 :] for w in common * 3 for i in [r.randrange(len(w))]]
    texts = [None, "", "ab " * 9, " ".join(["q" * 30_000] * 5 + ["q" * 29_999] * 40)]
    texts += [" ".join(random.Random(i).choices(common + rare, [20] * 60 + [1] * 180, k=400)).replace("é", "É" if i % 2 else "é") for i in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        top = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = top if top and counts[top] >= 5 * n else None
    found = {x.word: x for x in spelling.group_variants(spark, spelling.word_runs(docs)).collect()}
    assert found.keys() == counts.keys() and sum(f is not None for f in form.values()) > 20
    for w, x in found.items():
        root = w
        while form[root]:
            root = form[root]
        assert (x.form, x.root, x.n, x.n_near, x.form_n) == (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    assert spelling.group_variants(spark, spelling.word_runs(docs.limit(0))).count() == 0
