"""Filtering, extraction, tokenisation, licences and sharding on small made-up rows."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from playerscope.llm import bpe, decontaminate, license_scan, main_text, sharding, toxicity, url_rules


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string").repartition(3)


def test_bpe_matches_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs, rng = Tokenizer.from_file(path), random.Random(5)
    letters = [*"abcdefgst''  \n0123.,!-ÉßÄΣσİ한日😀́½Ⅷ\x1c\x85", "<|endoftext|>", "aaaa", "'re", "THE", "ing"]
    rows = [(i, "".join(rng.choice(letters) for _ in range(rng.randint(0, 60)))) for i in range(1500)]
    rows += [(-1, None), (-2, ""), (-3, "long " * 30_000), (None, "no id")]
    got = bpe.decode(bpe.encode(frame(spark, rows), path), path).collect()
    texts = dict(rows)
    assert len(got) == len(rows)
    both = bpe.encode_and_decode(frame(spark, rows), path).collect()
    assert sorted(map(str, both)) == sorted(map(str, got))
    for r in got:
        ids = theirs.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == theirs.decode(ids, skip_special_tokens=False)


def test_pipeline_decodes_its_tokens(spark):
    got = corpus_pipeline.tokenize(spark, frame(spark, [(1, "The  Cat")]), "").collect()
    assert [(r.doc_id, r.n_tokens > 0, r.decoded.startswith("the")) for r in got] == [(1, True, True)]


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[:], i
        for j, b in enumerate(text, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b))
    return min(row)


def test_benchmark_items_are_found_despite_edits(spark):
    rng = random.Random(2)
    for _ in range(60):
        item, text = ("".join(rng.choice("abc") for _ in range(n)) for n in (rng.randint(1, 90), rng.randint(0, 120)))
        assert decontaminate.best_match(item, text)[0] == plain_distance(item, text)
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from the hill"
    rows = [(1, f"before {item} after"), (2, f"x {item.upper().replace('FOX', 'FIX')}\n"), (3, "nothing here"), (4, None),
            (5, item.replace("quick", "very slow").replace("wizards", "old witches")), (6, item), (6, item)]
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "short")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.edits) for r in decontaminate.benchmark_matches(frame(spark, rows), benchmark)
                 .collect())
    assert got == [(1, 10, 0), (2, 10, 1), (6, 10, 0), (6, 10, 0)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(frame(spark, rows), benchmark).collect()) == [3, 4, 5]


def test_lexicon_sees_through_disguises_and_spares_exceptions(spark):
    rows = [(1, "You are an 1D10T and a l0ser"), (2, "put it in the trash can please"), (3, "a calm and kind text"),
            (4, None), (5, ""), (6, "such ѕtupid trаsh")]  # the last has Cyrillic letters
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(frame(spark, rows), toxicity.Lexicon()).collect()}
    assert [i for i, s in sorted(scores.items()) if s >= 0.5] == [1, 6]
    assert sorted(r.doc_id for r in toxicity.drop_toxic(frame(spark, rows), toxicity.Lexicon()).collect()) == [2, 3, 4, 5]


def test_learned_lexicon_generalises(spark):
    rng = random.Random(1)  # "blarg..." and "snork..." are the made-up language's insults
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choice(["ka", "lo", "mi", "ten", "sur"]) for _ in range(3)) for _ in range(60)]
        if i % 5 == 0:
            words[10], words[30] = (rng.choice(["blarg", "snork"]) + rng.choice(["a", "en", "ist"]) for _ in range(2))
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    labelled = spark.createDataFrame(labels, "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(frame(spark, rows), labelled.where("doc_id < 400"))
    scored = toxicity.toxicity_scores(frame(spark, rows), lexicon).where("doc_id >= 400").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in scored)


def test_short_benchmark_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Who is  Ada?"), (2, "art"), (3, " ")], "item_id long, text string")
    rows = [(1, "Quiz: who is ada? Art"), (2, "a party"), (3, "who was ada?"), (4, "party art")]
    got = decontaminate.benchmark_matches(frame(spark, rows), benchmark).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 0, 17, 11), (1, 2, 0, 21, 3), (4, 2, 0, 9, 3)]


def test_main_text(spark):
    frame_ = "<nav><a href=/>Home</a></nav><div class='x box'>About   this site</div>"
    pages = [(i, "http://a.org/", f"<html><head><title>t</title></head><body>{frame_}<article><h1>T&amp;{i}</h1><p>one\n two"
              f"<br>three<p>f&ouml;ur <b>{i}</b></article><div class=comments>me too</div><footer>&copy;</footer>")
             for i in range(6)]
    pages += [(10, None, None), (11, "http://a.org/x", ""), (12, "http://b.org", "<p>kept</p><script>if (a<b) {}</script>")]
    got = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"T&{i}\none two three\nföur {i}" for i in range(6)},
                   10: "", 11: "", 12: "kept"}


def test_main_text_is_judged_by_the_whole_site(spark):
    """A notice inside every article goes, and a telling name on an element
    around the article does not remove it. One article under many addresses stays."""
    pages = [(i, "http://c.org/", "<body class='has-sidebar'><form><article><p>Call us today</p><div>" + f"Story {i} " * 9
              + "</div></article></form><div class=sidebar>More</div>") for i in range(8)]
    pages += [(10 + i, "http://d.org/", "<div class='page menu'><p>The same story</p></div><footer>End</footer>"
               if i == 0 else "<main><p>The same story</p><p>told twice</p></main>") for i in range(8)]
    got = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: " ".join([f"Story {i}"] * 9) for i in range(8)}, 10: "The same story",
                   **{10 + i: "The same story\ntold twice" for i in range(1, 8)}}


def test_shared_headings_of_articles_stay(spark):
    """Frames without telling names go by the tree alone; what articles share
    among their own texts stays."""
    pages = [(i, "http://e.org/", f"<div class=a><p>Start</p><p>Contact us</p></div><div class=b><h2>Summary</h2><p>Tale {i}</p>"
              f"<h3>Sources</h3><p>None known.</p><table><tr><th>Born<td>{1900 + i}</table></div><div class=c>Imprint</div>")
             for i in range(20)]
    pages += [(30 + i, "http://f.org/", "<div><p>Copy</p></div>") for i in range(9)]
    got = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Summary\nTale {i}\nSources\nNone known.\nBorn\n{1900 + i}" for i in range(20)},
                   **{30 + i: "Copy" for i in range(9)}}


@pytest.mark.parametrize("page", ["<a " * 300_000 + '"', "<a x='" * 160_000, "<div>" * 200_000 + "deep", "<" * 1_000_000,
                                  "<p>" + "</b></i></q></div>" * 60_000, "<nav>" * 100_000 + "</ul>" * 100_000,
                                  "<a x=" + " " * 1_000_000, "<!--" * 250_000])
def test_malformed_pages_are_read_in_one_pass(page):
    # Made-up broken markup of about 1 MB.
    start = time.process_time()
    main_text.blocks(page)
    assert time.process_time() - start < 10


def test_url_rules_nest(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")]
    urls = {1: "http://www.Example.net/en/1?x", 2: "http://example.net/de", 3: "http://a.org/fr/2", 4: "http://a.org/en",
            5: "no address", 6: None, 7: "http://notexample.net/en/", 8: "http://x.net", 9: "a://b.net/#://c.org/fr/"}
    pages = spark.createDataFrame(list(urls.items()) * 2, "page_id long, url string").repartition(4)
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == 18
    assert {r.page_id: (r.host, r.rule, r.verdict) for r in got} == {
        1: ("www.example.net", "example.net/en/", "allow"), 2: ("example.net", "net/", "block"),
        3: ("a.org", "org/fr/", "allow"), 4: ("a.org", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"),
        7: ("notexample.net", "net/", "block"), 8: ("x.net", None, "allow"), 9: ("b.net", "net/", "block")}


def test_licenses(spark):
    far = "word " * 61
    rows = [(1, "Released under the MIT\nLicense. " * 2), (2, far + "Apache-License, version 2.0"), (3, None), (4, "mit"),
            (5, "This work is licensed under the GNU General Public License, version 3."), (5, "CC BY-NC 4.0")]
    got = {(r.doc_id, r.n_words): (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
           for r in license_scan.license_labels(frame(spark, rows)).collect()}
    assert got == {(1, 10): (2, 1, 6, "mit", "mit"), (2, 66): (1, 61, 61, "apache-2", "apache-2"),
                   (3, 0): (0, None, None, "", ""), (4, 1): (0, None, None, "", ""),
                   (5, 12): (0, None, None, "", "gpl-3"), (5, 5): (1, 0, 0, "cc-by-nc", "cc-by-nc")}


def test_copies_beside_a_very_frequent_text_share_a_shard(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGES_PER_SHARD", 4)
    rows = [(i, "copy " * 40) for i in range(3000)] + [(3000 + i, f"text {i % 300} " * 5) for i in range(1800)]
    got = sharding.shard_by_bytes(frame(spark, rows), 4).groupBy("text_crc32").agg(
        F.count("*").alias("n"), F.countDistinct("shard").alias("shards")).collect()
    assert {(r.n, r.shards) for r in got} == {(3000, 4), (6, 1)}


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(4)
    rows = [(i, "x" * rng.randint(0, 300)) for i in range(2000)] + [(i, "copy " * 40) for i in range(2000, 3000)]
    rows += [(None, None), (5, "again")]
    got = sharding.shard_by_bytes(frame(spark, rows), 8)
    shards = got.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.min("slot").alias("lo"),
                                      F.max("slot").alias("hi"), F.countDistinct("slot").alias("slots")).collect()
    assert len(shards) == 8 and sum(r.n for r in shards) == len(rows)
    assert all(r.lo == 0 and r.hi == r.n - 1 and r.slots == r.n for r in shards)
    assert max(r.bytes for r in shards) < 1.03 * min(r.bytes for r in shards)
    assert sharding.shard_by_bytes(frame(spark, rows).where("doc_id < 0"), 8).count() == 0


def test_insults_are_seen_through_disguise(spark):
    """Invented insults in look-alike letters, with signs between letters or
    invisible characters in them."""
    rows = list(enumerate(["you 1oser", "you id\u200biot", "you i.d.i.o.t", "you \uff49\uff44\uff49\uff4f\uff54", "you \u00eddiot",
                           "you idi\u03bft", "you STUP1D", "you i\u0301diot", "a trash can", "e.g. the U.S. sent it", "idle talk", ""]))
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.toxicity_scores(frame(spark, rows), toxicity.Lexicon()).collect()}
    assert got == {i: i < 8 for i, _ in rows}


def test_labels_meet_documents_with_clashing_columns(spark):
    docs = frame(spark, [(i, f"zonk w{i}" if i % 2 else f"fine w{i}") for i in range(40)]).withColumn("toxic", F.lit("x"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    assert {r.text for r in toxicity.drop_toxic(docs, lexicon).collect()} == {f"fine w{i}" for i in range(0, 40, 2)}


def test_leaks_are_dropped_by_text(spark):
    item = "which of the seven wizards watched the lazy dog from the hill that night"
    rows = [(None, f"so: {item}?"), (1, item), (1, "clean"), (None, None), (2, "")]
    benchmark = spark.createDataFrame([(10, item)], "item_id long, text string")
    got = decontaminate.drop_contaminated(frame(spark, rows), benchmark).collect()
    assert sorted(((r.doc_id, r.text, r.key) for r in got), key=str) == [(1, "clean", "x"), (2, "", "x"), (None, None, "x")]
