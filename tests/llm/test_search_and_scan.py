"""Run detection, ranked search and the secret scan against brute-force
versions on small rows. All texts and credentials are made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re
import string

import pytest

from playerscope.llm import periodic_runs, queries, ranked_search, secret_scan

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, score string, terms int, known int, runs int"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2, 3) for i, t in rows], SCHEMA).repartition(4)


def brute_runs(words, shortest, times):
    out = set()
    for q in range(1, len(words) // times + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + q - start
                own = words[start:start + length]
                if length >= max(shortest, times * q) and not any(own[p:] == own[:-p] for p in range(1, q)):
                    out.add((start, length, q))
                start = None
    return sorted(out, key=lambda r: (r[0], r[2]))


def repeating_words(rng):
    words = []
    for _ in range(rng.randint(0, 8)):
        words += [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 9))] * rng.randint(1, 9)
    return words[:rng.randint(0, len(words))]


@pytest.mark.parametrize("shortest, times", [(24, 3), (5, 2), (12, 4)])
def test_runs_of_word_lists(shortest, times):
    rng = random.Random(shortest)
    for _ in range(400):
        words = repeating_words(rng)
        got = periodic_runs.text_runs([w.encode() for w in words], shortest, times).tolist()
        assert [tuple(r) for r in got] == brute_runs(words, shortest, times)


def test_runs_of_documents(spark):
    rng = random.Random(2)
    rows = [(None, "a " * 30), (1, None), (2, ""), (3, " \t\n"), (4, "a b " * 12 + "A"), (4, "a b " * 12 + "A"),
            (5, "é\x0bü " * 40_000), (6, "a b " * 23)] + [(i, " ".join(repeating_words(rng))) for i in range(10, 60)]
    got = sorted(((r.doc_id or 0, r.n_words, r.collapsed, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest))
                  for r in periodic_runs.periodic_runs(frame(spark, rows)).collect()), key=str)
    expected = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words, 24, 3) if len(words) < 10_000 else [(0, len(words), 2)]
        gone = {k for a, n, q in runs for k in range(a + q, a + n)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        expected.append((i or 0, len(words), " ".join(w for k, w in enumerate(words) if k not in gone), runs, best))
    assert got == sorted(expected, key=str)
    assert periodic_runs.periodic_runs(frame(spark, rows).where("doc_id < 0")).count() == 0


def test_run_digests_have_no_run_to_tell_of(spark):
    row = queries.run_digests(frame(spark, [(1, None)])).first()
    nothing = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert tuple(row) == (1, 0, None, None, None, None, nothing, nothing)


def brute_search(docs, items, top):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    held = [(i, collections.Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    out = []
    for item, text in set(items):
        found = []
        for i, c in held:
            score = 0
            for w in terms(text):
                if c[w]:
                    df = sum(w in other for _, other in held)
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    m = 75 + 25 * c.total() * n_docs // n_terms
                    score += weight * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m))
            if score > 0:
                found.append((-score, i is None, i or 0))
        out += [(item, k, None if null else i, -s) for k, (s, null, i) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("leaf, segment", [(64, 500_000), (1, 60), (2, 500_000)])
def test_ranked_search(spark, monkeypatch, leaf, segment):
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    monkeypatch.setattr(ranked_search, "SEGMENT", segment)
    rng = random.Random(leaf)
    words = [*"abcdefgh", "É", "é", "x1", "rare", "B"]

    def text(most):
        return rng.choice([" ", ", ", "_"]).join(rng.choice(words) for _ in range(int(most ** rng.random())))

    docs = [(i, text(90)) for i in range(150)] + [(i, "a b rare") for i in range(200, 230)] + [
        (None, "a b rare"), (7, None), (8, ""), (9, "--"), (10, "c " * 50_000)]
    items = [(i, text(12)) for i in range(12)] + [(20, "rare rare a"), (20, "rare rare a"), (21, None), (22, "absent"),
                                                  (None, "b")]
    asked = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, rank int")
    got = sorted((tuple(r) for r in ranked_search.ranked_search(frame(spark, docs), asked, 5).collect()), key=str)
    assert got == brute_search(docs, items, 5)


def test_ranked_search_in_several_passes(spark, monkeypatch):
    docs, items = [(1, "a b c"), (2, "b c d")], [(i, w) for i, w in enumerate("abcdef")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(ranked_search, "PASS_BYTES", 3)
    got = sorted((tuple(r) for r in ranked_search.ranked_search(frame(spark, docs), asked).collect()), key=str)
    assert got == brute_search(docs, items, 20)
    assert ranked_search.ranked_search(frame(spark, docs).where("doc_id < 0"), asked).count() == 0
    assert ranked_search.ranked_search(frame(spark, docs), asked.where("item_id < 0")).count() == 0


def test_known_credential_forms(spark):
    rows = [(1, 'é password = "abcdefghijkl" API-key: x'), (2, "Api_Key:'ABCdef123456' apikey=short"),
            (3, "AKIA" + "B7" * 7 + " AKIASHORT AKIA" + "Z" * 13), (4, "0123456789abcdef 0123456789abcde 0123456789ABCDEF"),
            (5, None), (6, ""), (None, "token=" + "a" * 12), (6, "toKen=" + "a" * 12)]
    got = sorted(((r.doc_id or 0, [tuple(s) for s in r.known]) for r in secret_scan.find_secrets(frame(spark, rows)).collect()),
                 key=str)
    assert got == sorted([(1, [(2, 0, 26)]), (2, [(0, 0, 21)]), (3, [(0, 1, 18)]), (4, [(0, 2, 16)]), (5, []), (6, []),
                          (0, [(0, 0, 18)]), (6, [])], key=str)
    assert secret_scan.find_secrets(frame(spark, rows).where("doc_id < 0")).count() == 0


def test_random_strings_are_told_from_ordinary_ones(spark):
    """Keys drawn at random among long words, names, paths and numbers."""
    rng = random.Random(4)
    syllables = ["ver", "an", "stalt", "ung", "er", "house", "in", "con", "ti", "nen", "tal", "re", "de", "face", "bead"]

    def word(n):
        out = ""
        while len(out) < n:
            out += rng.choice(syllables)
        return out

    def ordinary():
        return rng.choice([word(20), word(30).capitalize(), f"{word(8)}/{word(9)}/{word(5)}", f"{word(9)}_{word(9)}",
                           str(rng.randrange(10 ** 17, 10 ** 18)), "ab" * 12, "0123456789abcdef" * 2])

    base62 = string.ascii_letters + string.digits
    rows, planted = [], set()
    for i in range(400):
        words = [word(rng.randint(2, 9)) for _ in range(60)] + [ordinary() for _ in range(3)]
        rng.shuffle(words)
        if i % 4 == 0:
            key = "".join(rng.choice(base62 if i % 8 else "0123456789ABCDEF") for _ in range(40))
            words.append(key)
            planted.add((i, key))
        rows.append((i, " ".join(words)))
    texts = dict(rows)
    found = {(r.doc_id, texts[r.doc_id][s.begin:s.end]) for r in secret_scan.find_secrets(frame(spark, rows)).collect()
             for s in r.spans if s.kind == len(secret_scan.FORMS)}
    assert len(found & planted) >= 0.95 * len(planted)
    assert len(found - planted) <= 0.02 * len(found), found - planted
