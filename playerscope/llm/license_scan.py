"""Licence scan as an exact set-similarity join.

Texts are cut into overlapping blocks of words. A block matches a licence
template when it holds at least the required share of the template's words.
Template words are ordered by their frequency in the corpus, rarest first;
a matching pair must share one of the template's first few words (prefix
filter), the block must hold enough template words (length filter) and
enough of them must follow the shared one (positional filter). Pairs that
pass are verified on their whole sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerscope.llm.common import ascii_lower
from playerscope.session import written_once

# Words are runs of digits, letters a-z and characters beyond ASCII; this is
# what lies between them.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words per block, and from one block's start to the next one's.
BLOCK, STRIDE = 64, 32


@dataclass(frozen=True)
class Template:
    """A licence notice. ``phrase`` templates must stand in a text word for
    word; others match at ``share`` of their distinct words."""
    label: str
    text: str
    share: float = 0.8
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


PHRASES = (
    Template("mit", "under the mit license", 1.0, True),
    Template("apache-2", "apache license version 2", 1.0, True),
    Template("cc-by-nc", "cc by nc", 1.0, True),
)
NOTICES = (
    Template("apache-2", "licensed under the apache license version 2 0 you may not use this file except in "
                         "compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international "
                         "license"),
    Template("gpl-2", "licensed under the gnu general public license version 2", 1.0),
    Template("gpl-3", "licensed under the gnu general public license version 3", 1.0),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)


def _literal(words: list[str]) -> Column:
    return F.array(*(F.lit(w) for w in words)) if words else F.array().cast("array<string>")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BETWEEN), "")


def _need(template: Template) -> int:
    """Distinct words of the template that a block must hold."""
    return max(1, math.ceil(template.share * len(set(template.words)) - 1e-9))


def _profile(docs: DataFrame, templates: tuple[Template, ...], id_col: str, text_col: str) -> DataFrame:
    """The one pass over the texts, written to the shared folder: their word
    count, the template words in them and, for the few texts that hold enough
    words of some template, all their words."""
    vocabulary = sorted({w for t in templates for w in t.words})
    possible = F.lit(False)
    for t in templates:
        possible |= F.size(F.array_intersect(_literal(sorted(set(t.words))), F.col("known"))) >= _need(t)
    return written_once(
        docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                    words_of(F.col(text_col)).alias("all_words"))
        .withColumn("known", F.array_intersect(_literal(vocabulary), F.col("all_words")))
        .select("doc_id", "text_hash", F.size("all_words").cast("long").alias("n_words"), "known",
                F.when(possible, F.col("all_words")).alias("words")), "license-words")


def _ranked(profile: DataFrame, templates: tuple[Template, ...]) -> list[str]:
    """The templates' words (a few hundred at most), those in the fewest texts first."""
    counts = {r.word: r.n for r in profile.select(F.explode("known").alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")).collect()}
    return sorted({w for t in templates for w in t.words}, key=lambda w: (counts.get(w, 0), w))


def scan(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place where a text of ``docs`` matches a template.

    One row per text, template and block (for phrases: per place): doc_id,
    text_hash, label, template (its position in ``templates``), phrase,
    start (in words, from 0) and containment. Null and empty texts match
    nothing, repeated rows give their places once, and other columns of
    ``docs`` are not read.
    """
    return _join(_profile(docs, templates, id_col, text_col), templates)


def _join(profile: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    ranked = _ranked(profile, templates)
    rank = {w: i for i, w in enumerate(ranked)}
    sets = [sorted({rank[w] for w in t.words}) for t in templates]
    need = [_need(t) for t in templates]
    # (word, its place in the template's order, ...) of every template's prefix.
    index = [(ranked[r], i, at, len(s), n) for i, (s, n) in enumerate(zip(sets, need))
             for at, r in enumerate(s[:len(s) - n + 1])]
    prefix = profile.sparkSession.createDataFrame(index, "word string, template int, at int, size int, need int")
    about = profile.sparkSession.createDataFrame(
        [(i, t.label, t.phrase, [ranked[r] for r in s], t.words) for i, (t, s) in enumerate(zip(templates, sets))],
        "template int, label string, phrase boolean, word_set array<string>, in_order array<string>")

    blocks = (profile.where(F.arrays_overlap("words", _literal(sorted({w for w, *_ in index}))))
              .select("doc_id", "text_hash", F.explode(F.transform(
                  F.sequence(F.lit(0), F.size("words") - 1, F.lit(STRIDE)),
                  lambda i: F.struct(i.alias("first"), F.slice("words", i + 1, F.lit(BLOCK)).alias("block"))))
                  .alias("b"))
              .select("doc_id", "text_hash", "b.first", "b.block")
              # array_intersect keeps the order of its first argument: rarest first.
              .withColumn("known", F.array_intersect(_literal(ranked), F.col("block"))))
    n_known = F.size("known")
    pairs = (blocks.select("*", F.posexplode("known").alias("pos", "word"))
             .join(F.broadcast(prefix), "word")
             .where((n_known >= F.col("need"))
                    & (1 + F.least(n_known - F.col("pos") - 1, F.col("size") - F.col("at") - 1) >= F.col("need")))
             .join(F.broadcast(about), "template")
             .withColumn("shared", F.size(F.array_intersect("known", "word_set")))
             .where(F.col("shared") >= F.col("need")))
    n = F.size("in_order")
    # A place belongs to the block that starts last at or before it.
    places = F.filter(F.sequence(F.lit(0), F.least(F.lit(STRIDE) - 1, F.greatest(F.size("block") - n, F.lit(0)))),
                      lambda i: F.slice("block", i + 1, n) == F.col("in_order"))
    starts = F.when(F.col("phrase"), places).otherwise(F.array(F.lit(0)))
    return (pairs.select("doc_id", "text_hash", "label", "template", "phrase", "first",
                         (F.col("shared") / F.col("size")).alias("containment"), F.explode(starts).alias("i"))
            .select("doc_id", "text_hash", "label", "template", "phrase",
                    (F.col("first") + F.col("i")).cast("long").alias("start"), "containment").distinct())


def license_labels(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the licences its text names.

    Columns: doc_id, n_words, n_base (places of the exact phrases),
    first_word and last_word (their smallest and largest start), base_labels,
    labels (also from the notices; both distinct, sorted, comma-joined) and
    score (largest containment of a matched template, 0 without one).
    """
    profile = _profile(docs, templates, id_col, text_col)
    found = _join(profile, templates)
    exact = F.col("phrase")
    per_text = found.groupBy(F.col("doc_id").alias("id"), "text_hash").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).alias("first_word"),
        F.max(F.when(exact, F.col("start"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("containment").alias("score"))
    rows = profile.select("doc_id", F.col("text_hash").alias("h"), "n_words")
    match = rows["doc_id"].eqNullSafe(per_text["id"]) & (rows["h"] == per_text["text_hash"])
    return rows.join(per_text, match, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
