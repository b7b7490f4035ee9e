"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits used as letters replaced, everything but letters turned into spaces. The
lexicon's entries are beginnings of words. They are searched with an
Aho-Corasick automaton, hits inside an exception phrase do not count, and the sum
of the weights is set against the length of the text.
"""

from __future__ import annotations

import math
import string
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerscope.session import written_once

# Cyrillic and Greek letters and the digits and signs that pass for Latin ones.
# As 1 stands for both i and l, these two are one letter.
_LOOKS = "авеіјкмнорстухѕ" "αεικνορτυχ" "013457@$" "l"
_LIKE = "abeijkmhopctyxs" "aeikvoptux" "oieastas" "i"


def _dressed_letters() -> dict[str, str]:
    """Accented, full-width and otherwise dressed small letters a-z."""
    plain = {c: unicodedata.normalize("NFKD", c)[0] for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00),
                                                                       *range(0x249C, 0x24EA), *range(0xFF41, 0xFF5B)])}
    return {c: like.translate(str.maketrans(_LOOKS, _LIKE)) for c, like in plain.items()
            if like in string.ascii_lowercase and c not in string.ascii_lowercase}


_DRESSED = _dressed_letters()
# Plain insults, known without any labels.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
EXCEPTIONS = ("trash bag", "trash bin", "trash can")


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, phrases in which they are harmless, and the
    length-normalised sum from which a text is toxic."""
    weights: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, 3.0))
    exceptions: tuple[str, ...] = EXCEPTIONS
    cut: float = 0.15


def _as_folded(term: str) -> str:
    """A plain lower-case term as :func:`folded` writes it."""
    return term.translate(str.maketrans(_LOOKS, _LIKE))


def folded(text: Column) -> Column:
    """Words of letters, each after one space, and a space at the end. Marks and
    invisible characters go, and letters set apart by signs (a.b.c) are a word."""
    plain = F.translate(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\p{M}\p{Cf}]+", ""),
                        _LOOKS + "".join(_DRESSED), _LIKE + "".join(_DRESSED.values()))
    together = F.regexp_replace(plain, r"(?<=(?<!\p{L})\p{L})[^\p{L}\s]+(?=\p{L}(?!\p{L}))", "")
    return F.regexp_replace(F.concat(F.lit(" "), together, F.lit(" ")), r"\P{L}+", " ")


def _matcher(lexicon: Lexicon) -> Callable[[str], float]:
    search = ahocorasick.Automaton()
    for term, weight in lexicon.weights.items():
        search.add_word(f" {_as_folded(term)}", (len(term) + 1, weight))
    for phrase in lexicon.exceptions:
        search.add_word(f" {_as_folded(phrase)} ", (len(phrase) + 2, None))
    search.make_automaton()

    def density(text: str) -> float:
        hits = [(end + 1 - size, end + 1, weight) for end, (size, weight) in search.iter(text)]
        spared = [(a, b) for a, b, weight in hits if weight is None]
        total = sum(weight for a, b, weight in hits
                    if weight is not None and not any(x <= a and b <= y for x, y in spared))
        return total / math.sqrt(text.count(" ") + 20)
    return density if len(search) else lambda text: 0.0


def _score(lexicon: Lexicon) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        density = _matcher(lexicon)
        for batch in batches:
            x = np.array([density(t.as_py()) for t in batch["folded"]], float)
            score = 1 / (1 + np.exp(-4 * np.clip(x / lexicon.cut - 1, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])
    return run


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, toxic from 0.5) of every row of ``docs``.

    Null and empty texts score as texts without a hit, repeated rows score
    alike, a null doc_id is passed on, an empty table gives an empty result,
    and other columns are not read."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), folded(F.col(text_col)).alias("folded")) \
        .mapInArrow(_score(lexicon), "doc_id long, score double")


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = 20_000,
                  id_col: str = "doc_id", text_col: str = "text") -> Lexicon:
    """Fit a lexicon to labelled rows (``labels``: doc_id, toxic 0 or 1).

    Fits on about ``sample`` labelled rows at most, drawn by a hash of the id;
    only word beginnings of these reach the driver. A
    beginning qualifies when at least four in five texts that have it are toxic. Of those,
    the ones that explain most toxic texts are taken until each text has two,
    which leaves out words that only stand beside toxic ones. Without toxic
    rows, the plain insults remain.
    """
    labelled = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy(
        F.col("doc_id").alias("label_id")).agg(F.max("toxic").alias("toxic"))
    n = labelled.count()
    drawn = labelled.where(F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) < 1_000_000 * sample // max(n, 1))
    texts = written_once(
        docs.select(F.col(id_col).alias("doc_id"), folded(F.col(text_col)).alias("folded"))
        .join(F.broadcast(drawn), F.col("doc_id") == F.col("label_id"))
        .groupBy("folded").agg(F.max("toxic").alias("toxic"))
        .select(F.xxhash64("folded").alias("text_id"), "folded", "toxic"), "toxicity-sample")
    words = texts.select("text_id", "toxic", F.explode(F.array_distinct(F.split(F.trim("folded"), " "))).alias("word"))
    counts = written_once(words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic"))
                                                    .alias("clean")), "toxicity-words")
    starts = F.array_distinct(F.transform(F.sequence(F.lit(3), F.greatest(F.lit(3), F.least(F.length("word"),
                                                                                          F.lit(12)))),
                                          lambda k: F.substring("word", 1, k)))
    pool = written_once(counts.where("toxic > 0 OR clean > 0").select(F.explode(starts).alias("term"), "toxic", "clean")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where("toxic >= 3 AND clean * 4 <= toxic AND length(term) >= 3"), "toxicity-terms")
    support = {r.term: (r.toxic, r.clean) for r in pool.collect()}

    # Which toxic texts of the sample have which candidates.
    found = (words.where("toxic = 1").select("text_id", F.explode(starts).alias("term"))
             .join(F.broadcast(pool.select("term")), "term", "left_semi")
             .groupBy("term").agg(F.collect_set("text_id").alias("texts")).collect())
    texts_of = {r.term: set(r.texts) for r in found}
    covered, chosen = Counter(), []
    for known in map(_as_folded, INSULTS):
        covered.update(texts_of.get(known, ()))
        texts_of = {t: ids for t, ids in texts_of.items() if not (t.startswith(known) or known.startswith(t))}
    while texts_of:
        gain = {t: sum(covered[i] < 2 for i in ids) for t, ids in texts_of.items()}
        best = max(gain, key=lambda t: (gain[t], len(t), t))
        if gain[best] < 3:
            break
        chosen.append(best)
        covered.update(texts_of[best])
        texts_of = {t: ids for t, ids in texts_of.items() if not (t.startswith(best) or best.startswith(t))}
    weights = dict.fromkeys(INSULTS, 3.0) | {t: math.log((support[t][0] + 0.5) / (support[t][1] + 0.5)) for t in chosen}

    # Words that begin like an entry and stand in clean texts only.
    begins = F.lit(False)
    for t in weights:
        begins |= F.col("word").startswith(_as_folded(t))
    harmless = [r.word for r in counts.where("toxic = 0 AND clean >= 2").where(begins).select("word").collect()]
    lexicon = Lexicon(weights, (*EXCEPTIONS, *sorted(harmless)))
    return Lexicon(weights, lexicon.exceptions, _cut(texts, lexicon))


def _cut(texts: DataFrame, lexicon: Lexicon) -> float:
    """The length-normalised sum that separates the sample's toxic and clean
    texts with the fewest errors, half-way between its neighbours."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        density = _matcher(lexicon)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int32()), pa.array(
                [density(t.as_py()) for t in batch["folded"]], pa.float64())], ["toxic", "x"])

    rows = texts.select("toxic", "folded").mapInArrow(run, "toxic int, x double").groupBy("x").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy("x").collect()
    if not any(r.toxic for r in rows):
        return Lexicon().cut
    x = np.array([0.0, *(r.x for r in rows)])
    toxic, n = np.array([0, *(r.toxic for r in rows)]), np.array([0, *(r.n for r in rows)])
    # Errors when all texts up to i pass as clean.
    errors = np.cumsum(toxic) + (n - toxic).sum() - np.cumsum(n - toxic)
    i = int(errors[:-1].argmin())
    return max(1e-6, float(x[i] + x[i + 1]) / 2)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score 0.5 or more, in one pass and
    without a shuffle."""
    @F.pandas_udf("double")
    def density(texts: pd.Series) -> pd.Series:
        return texts.map(_matcher(lexicon))
    return docs.where(density(folded(F.col(text_col))) < lexicon.cut)
