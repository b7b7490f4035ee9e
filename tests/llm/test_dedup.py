"""Deduplication operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import random
import string

import pytest
from pyspark.sql import functions as F

from playerscope.llm import exact_dedup, hashing, near_dedup, substring_dedup
from playerscope.llm.components import connected_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, hash string, key int"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(4)


def test_exact_groups(spark):
    rows = [(1, "A b"), (2, "a B"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "a b"), (7, "a b"), (8, "x" * 200_000),
            (9, "X" * 200_000), (None, "alone")]
    got = exact_dedup.duplicate_groups(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    by_row = sorted(((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in got), key=str)
    assert by_row == [(0, None, 1, True), (1, 7, 4, False), (2, 7, 4, False), (3, 3, 1, True), (4, 4, 1, True),
                      (5, 6, 2, False), (6, 6, 2, True), (7, 7, 4, False), (7, 7, 4, True), (8, 9, 2, False),
                      (9, 9, 2, True)]
    assert {r.text_sha256 for r in got if r.doc_id == 1} == {hashlib.sha256(b"a b").hexdigest()}
    assert exact_dedup.duplicate_groups(frame(spark, rows).where("doc_id < 0")).count() == 0


def test_one_row_of_each_text_stays(spark):
    rows = [(None, "alone"), (None, "twice"), (None, "Twice"), (1, "resent"), (1, "resent"), (2, "known"), (None, "known"),
            (3, "one id"), (3, "two texts"), (4, "two texts")]
    got = exact_dedup.drop_duplicates(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text.lower(), r.hash, r.key) for r in got) == [
        (0, "alone", "x", 1), (0, "twice", "x", 1), (1, "resent", "x", 1), (2, "known", "x", 1), (3, "one id", "x", 1),
        (4, "two texts", "x", 1)]


def test_columns_may_have_any_name(spark):
    docs = frame(spark, [(1, "a"), (2, "A"), (3, "b")]).withColumns({"row": F.lit(7), "_row": F.lit(8), "doc": F.lit(9)})
    got = exact_dedup.drop_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(2, "A", "x", 1, 7, 8, 9), (3, "b", "x", 1, 7, 8, 9)]


def test_directory_splits_overfull_buckets(spark):
    docs = frame(spark, [(i, f"text {i}") for i in range(500)])
    index = exact_dedup.build_index(docs, min_capacity=40)
    held = {r.bucket: r["count"] for r in index.entries.groupBy("bucket").count().collect()}
    assert sum(held.values()) == 500 and max(held.values()) <= 40
    assert held == {r.bucket: r.n_entries for r in index.directory.collect()}


def test_equal_texts_are_found_in_their_bucket(spark, monkeypatch):
    """With a directory that files nothing, there is nothing to find."""
    monkeypatch.setattr(exact_dedup, "_directory", lambda hashes, capacity: [])
    assert exact_dedup.build_index(frame(spark, [(1, "a"), (2, "a")])).entries.count() == 0


def brute_cut(rows, length):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    seen = collections.Counter(tuple(w[j:j + length]) for _, w in words for j in range(len(w) - length + 1))
    out = []
    for i, w in words:
        cut = [False] * len(w)
        for j in range(len(w) - length + 1):
            if seen[tuple(w[j:j + length])] > 1:
                cut[j:j + length] = [True] * length
        out.append((i, len(w), sum(cut), b" ".join(x for x, c in zip(w, cut) if not c).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [4, 35, 70])
def test_repeated_windows_are_cut(spark, length):
    rng = random.Random(3)
    base = [f"w{k}" for k in range(300)]
    rows = [(i, None if i % 17 == 0 else " ".join(rng.choice(["a", "b", "é", "dd"]) for _ in range(rng.randint(0, 50)))
             + rng.choice(["", "\n", " \t"])) for i in range(80)]
    for i in range(40):
        a = rng.randint(0, 200)
        rows.append((100 + i, " ".join([f"x{i}", *base[a:a + rng.randint(10, 90)], f"y{i}"])))
    rows += [(7, rows[7][1]), (None, "p q r")]
    got = sorted((tuple(r) for r in substring_dedup.remove_repeats(frame(spark, rows), length).collect()), key=str)
    assert got == brute_cut(rows, length)


def test_window_hashes_depend_on_words_alone(monkeypatch):
    import pyarrow as pa
    texts = [b"a b c", None, b"", b" b  c\td ", b"B C"]
    for portion in (1, 1_000_000):
        monkeypatch.setattr(hashing, "PORTION", portion)
        words = [(k + j, w.hashes[w.first[j]:w.first[j + 1]]) for k, w in hashing.batch_words(pa.array(texts), lower=True)
                 for j in range(len(w.first) - 1)]
        assert [len(h) for _, h in words] == [3, 0, 0, 3, 2]
        pair = {k: hashing.windows(h, 2).tolist() for k, h in words}
        assert pair[0][1] == pair[3][0] == pair[4][0] and len(set(pair[3])) == 2


def brute_groups(rows, size, percent):
    sets = {}
    for i, t in rows:
        w = (t or "").translate(LOWER).encode().split()
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            shared, either = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if either and 100 * shared >= percent * either and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(spark, size, monkeypatch):
    monkeypatch.setattr(near_dedup, "LEAF", 8)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1000)
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "one two")]
    for family in range(12):
        text = [f"f{family}w{k}" for k in range(rng.randint(20, 120))]
        for _ in range(rng.randint(1, 25)):
            copy = [w if rng.random() > 0.02 else "edited" for w in text]
            rows.append((len(rows), " ".join(copy)))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_dedup.near_duplicates(frame(spark, rows), size).collect()}
    assert got == brute_groups(rows, size, 80)
    assert near_dedup.near_duplicates(frame(spark, rows).where("doc_id < 0"), size).count() == 0


def test_near_duplicates_in_nodes_larger_than_a_leaf(spark, monkeypatch):
    """Forty pairs at a similarity of 0.82, all made from one text, so that
    each is at 0.78 to the other pairs."""
    monkeypatch.setattr(near_dedup, "LEAF", 2)
    monkeypatch.setattr(near_dedup, "BLOCK", 2)
    text = [f"w{k}" for k in range(200)]
    rows = [(i + 40 * copy, " ".join(text + [f"pair{i}x{k}" for k in range(5)]
                                     + [f"own{i}x{copy}x{k}" for k in range(23)]))
            for i in range(40) for copy in range(2)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_dedup.near_duplicates(frame(spark, rows), 1).collect()}
    assert got == brute_groups(rows, 1, 80)
    assert sum(kept for _, _, kept in got.values()) == 40


def test_a_linked_group_goes_through_no_further_trees(spark, monkeypatch):
    """One large group, all of it linked by the first comparison."""
    monkeypatch.setattr(near_dedup, "LEAF", 8)
    written, write = [], near_dedup.written_once

    def counted(df, purpose):
        table = write(df, purpose)
        written.append((purpose, table.count()))
        return table

    monkeypatch.setattr(near_dedup, "written_once", counted)
    text = " ".join(f"w{k}" for k in range(300))
    got = near_dedup.near_duplicates(frame(spark, [(i, f"{text} own{i}") for i in range(60)]), 2).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 60
    linked = [purpose for purpose, _ in written].index("near-links")
    assert sum(n for purpose, n in written[:linked] if purpose == "near-nodes") > 0
    assert [n for purpose, n in written[linked:] if purpose == "near-nodes"] == [0]


def test_each_branched_node_of_a_document_costs_four_further_trees(spark, monkeypatch):
    """Documents that are similar, but not enough to be linked."""
    monkeypatch.setattr(near_dedup, "LEAF", 8)
    written, write = {}, near_dedup.written_once

    def kept(df, purpose):
        table = write(df, purpose)
        written.setdefault(purpose, []).append(table)
        return table

    monkeypatch.setattr(near_dedup, "written_once", kept)
    text = [f"w{k}" for k in range(200)]
    rows = [(i, " ".join(text[:200 - 3 * i] + [f"own{i}x{k}" for k in range(60 + i)])) for i in range(40)]
    near_dedup.near_duplicates(frame(spark, rows), 1).collect()
    branched = collections.Counter(r.id for r in written["near-nodes"][0].where("held > 8").collect())
    assert 0 < min(branched.values()) < 16
    through = {r.id: len(r.path) // (2 * near_dedup.LAST_LEVEL) for r in written["near-sets"][1].collect()}
    assert through == {i: 4 * nodes for i, nodes in branched.items()}


def test_one_row_of_each_near_copy_stays(spark):
    """Also where ids are null or belong to several texts."""
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(None, text), (None, text + " more"), (5, text + " else"), (5, "quite another text"), (None, "alone"), (6, None),
            (6, "")]
    got = near_dedup.drop_near_duplicates(frame(spark, rows)).collect()
    assert len([r for r in got if (r.text or "").startswith(text)]) == 1
    assert sorted((r.text or "" for r in got), key=len)[:4] == ["", "", "alone", "quite another text"] and len(got) == 5
    assert {(r.hash, r.key) for r in got} == {("x", 1)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(70, 80), (80, 70), (90, 90)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(2, 61)}, 80: 70}
