"""Near-duplicate documents by a chosen-path set similarity join.

Every document is a set of word shingles. In each of several independent
trees, documents branch by the shingle of theirs that a hash function ranks
first, one function per level, so that similar documents tend to take the same
path. A node that is small enough is a leaf, whose documents are compared with
each other; a larger one branches further. Since similar documents part more
often on longer paths, a document goes through more trees for each of its nodes
that has branched. Links are confirmed on the whole shingle sets, and linked
documents form a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerscope.llm.common import join_heavy_apart
from playerscope.llm.components import connected_components
from playerscope.llm.hashing import Words, batch_words, mix, windows, within
from playerscope.session import written_once

# Two documents of similarity s share a leaf's path in one tree with chance
# s^3 or more where few documents meet. With 16 trees, a pair at 0.8 is missed
# about once in 100,000 times.
TREES, FIRST_LEVEL, LAST_LEVEL = 16, 3, 8
# Down to the last level that chance is s^8. A pair at 0.8 is missed in a node
# at the first level with chance 1 - 0.8^3 = 0.488, and in the last level's nodes
# of four trees with chance (1 - 0.8^8)^4 = 0.479. So these further trees for each
# branched node of a document make up for it.
MORE_TREES = 4
# Documents in a leaf.
LEAF = 256
# Documents, and shingles of theirs, in a block of a larger node.
BLOCK, BLOCK_SHINGLES = 2048, 2_000_000
# Shingles that are counted together.
_ELEMENTS = 4096
# Members of a node whose blocks one task compares with all others.
_PART = 16_384


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, one text after the other, and their
    number per text. A text of fewer than ``size`` words is one shingle."""
    starts = within(words.first, size)
    shingles, texts = windows(words.hashes, size)[starts], np.searchsorted(words.first, starts, side="right") - 1
    n_words = np.diff(words.first)
    for n in range(1, size):
        short = np.flatnonzero(n_words == n)
        shingles = np.concatenate([shingles, windows(words.hashes, n)[words.first[short]] + np.uint64(n)])
        texts = np.concatenate([texts, short])
    order = np.lexsort((shingles, texts))
    shingles, texts = shingles[order], texts[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (texts[1:] != texts[:-1])
    return shingles[new], np.bincount(texts[new], minlength=len(n_words))


_SIGNATURE = ("doc_id long, n_shingles long, print_1 long, print_2 long, sketch_1 long, sketch_2 long, "
              "path binary")


def _smallest(shingles: np.ndarray, sizes: np.ndarray, first_tree: int, trees: int) -> np.ndarray:
    """For each set, one after the other in ``shingles``, the lowest value that
    each tree's functions give to any of its shingles, spread over 64 bits."""
    n_functions = trees * LAST_LEVEL
    begin_at = 2 * first_tree * LAST_LEVEL
    seeds = mix(np.arange(begin_at + 1, begin_at + 2 * n_functions + 1, dtype=np.uint64)).astype(np.uint32)
    some = np.flatnonzero(sizes)
    begin = (np.cumsum(sizes) - sizes)[some]
    lows = np.zeros((len(sizes), n_functions), np.uint32)
    if len(some):
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for f in range(n_functions):
            lows[some, f] = np.minimum.reduceat((short ^ seeds[2 * f]) * (seeds[2 * f + 1] | np.uint32(1)), begin)
    return mix(lows.astype(np.uint64) + np.uint64(1))


def _paths(smallest: np.ndarray) -> pa.Array:
    """Two bytes for each function's first shingle."""
    return pa.array([row.tobytes() for row in (smallest & np.uint64(0xFFFF)).astype("<u2")], pa.binary())


def _signatures(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from texts to their set's size, 128-bit fingerprint,
    128-bit sketch and path in each of the first trees."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, words in batch_words(batch["text"], lower=True):
                shingles, sizes = shingle_sets(words, size)
                some = np.flatnonzero(sizes)
                begin = (np.cumsum(sizes) - sizes)[some]
                prints = np.zeros((2, len(sizes)), np.uint64)
                if len(some):
                    prints[0, some] = np.add.reduceat(mix(shingles), begin)
                    prints[1, some] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), begin)
                smallest = _smallest(shingles, sizes, 0, TREES)
                sketch = np.packbits(((smallest >> np.uint64(40)) & np.uint64(1)).astype(bool), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(k, len(sizes)), pa.array(sizes.astype(np.int64)),
                     pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                     pa.array(np.ascontiguousarray(sketch[:, 0])), pa.array(np.ascontiguousarray(sketch[:, 1])),
                     _paths(smallest)],
                    ["doc_id", "n_shingles", "print_1", "print_2", "sketch_1", "sketch_2", "path"])
    return run


def _more_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function from whole sets to their paths in as many further trees
    as each has to go through."""
    for batch in batches:
        own, trees = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch["shingles"]], batch["trees"].to_pylist()
        if own:
            smallest = _smallest(np.concatenate(own), np.array([len(x) for x in own]), TREES, max(trees))
            paths = [path.as_py()[:2 * LAST_LEVEL * n] for path, n in zip(_paths(smallest), trees)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(paths, pa.binary())], ["id", "path"])


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from texts to their shingles in ascending order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, words in batch_words(batch["text"], lower=True):
                shingles, sizes = shingle_sets(words, size)
                until = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(k, len(sizes)),
                     pa.array([shingles[b - n:b].tobytes() for b, n in zip(until, sizes)], pa.binary())],
                    ["id", "shingles"])
    return run


def _confirm(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that keeps the pairs whose whole sets are similar enough."""
    def similar(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        both = np.concatenate([x, y])
        both.sort(kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= percent * (len(both) - shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(a.as_py(), b.as_py()) for a, b in zip(batch["set_a"], batch["set_b"])]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` and the group of each id, which is its own where it has no other."""
    return rows.join(groups.withColumnRenamed("id", "member"), F.col("id") == F.col("member"), "left").withColumn(
        "group", F.coalesce("component", "id")).drop("member", "component")


def _mixed(members: DataFrame, *by: str) -> DataFrame:
    """The nodes whose members are not all in one group: n, how many members
    are held, the least of their groups and the blocks that they fill. In the
    other nodes nothing is left to link."""
    return members.groupBy(F.col("node").alias("n"), *by).agg(
        F.count("*").alias("held"), F.min("group").alias("least"), F.max("group").alias("greatest"),
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")).where(
        "least < greatest").drop("greatest")


def _members_of(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """The ``members`` of ``nodes``, with what :func:`_mixed` tells of the node."""
    return members.join(nodes.select("n", "held", "least", "blocks"), F.col("node") == F.col("n")).drop("n")


_ABOUT = ["id", "n_shingles", "sketch_1", "sketch_2", "group", "tree"]
_FOUND = ["node", *_ABOUT, "held", "least", "blocks"]


def _node(level: int) -> Column:
    return F.xxhash64("tree", F.substring("path", 1, 2 * level))


def _on_level(sets: DataFrame, first_tree: int, trees: int, level: int) -> DataFrame:
    """Every set in its node of each tree, with its path in that tree. A set's
    ``path`` may end before the last of the ``trees``."""
    width = 2 * LAST_LEVEL
    paths = F.array(*(F.substring("path", 1 + t * width, width) for t in range(trees)))
    own = F.slice(paths, 1, (F.length("path") / width).cast("int"))
    return sets.select(*_ABOUT[:-1], F.posexplode(own).alias("tree", "path")).withColumn(
        "tree", F.col("tree") + first_tree).withColumn("node", _node(level))


def _nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The members of every final node that holds two groups or more (node, id,
    n_shingles, the sketch, group, tree, and held, least and blocks of the
    node), and the ids in nodes that have branched with the number of further
    trees that make up for them, if any. Only at the last level is a final node
    larger than a leaf."""
    members = _on_level(sets, 0, TREES, FIRST_LEVEL)
    met = written_once(_members_of(_mixed(members), members), "near-nodes")
    leaves, large = met.where(F.col("held") <= LEAF).select(*_FOUND), met.where(F.col("held") > LEAF)
    if large.isEmpty():
        return leaves, None

    # Too large a node branches on. All its deeper levels are counted together,
    # and a member goes to the first of its nodes that is small enough.
    below = large.select(*_ABOUT, F.explode(F.array(*(
        F.struct(F.lit(level).alias("level"), _node(level).alias("node"), _node(level - 1).alias("parent"))
        for level in range(FIRST_LEVEL + 1, LAST_LEVEL + 1)))).alias("at")).select(*_ABOUT, "at.*")
    held = _mixed(below, "level", "parent")
    small = held.where(F.col("held") <= LEAF).select(F.col("n").alias("closed"))
    final = (held.where((F.col("held") <= LEAF) | (F.col("level") == LAST_LEVEL))
             .join(small, F.col("parent") == F.col("closed"), "left_anti"))
    return (leaves.union(written_once(_members_of(final, below).select(*_FOUND), "near-nodes")),
            large.groupBy("id").agg((MORE_TREES * F.count("*")).alias("trees")))


def _most_apart(percent: int) -> int:
    """The sketch bits in which two sets that are similar enough may differ."""
    # Of 128 sketch bits, (1 + s) / 2 agree on average; allow for 4.5 deviations.
    agree = (1 + percent / 100) / 2
    return 128 - math.floor(128 * agree - 4.5 * math.sqrt(128 * agree * (1 - agree)))


def _centre_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a < b) of a node's smallest id and another member that may be
    similar enough, by their sizes and sketches."""
    centres = nodes.groupBy("node").agg(F.min_by(F.struct("id", "n_shingles", "sketch_1", "sketch_2"), "id")
                                        .alias("c")).select("node", "c.*")
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    alike = ((F.bit_count(F.col("x.sketch_1").bitwiseXOR(F.col("y.sketch_1")))
              + F.bit_count(F.col("x.sketch_2").bitwiseXOR(F.col("y.sketch_2"))) <= _most_apart(percent))
             & (100 * F.least(n, m) >= percent * F.greatest(n, m)))
    return written_once(centres.alias("x").join(nodes.alias("y"), (F.col("x.node") == F.col("y.node"))
                                                & (F.col("x.id") < F.col("y.id")) & alike)
                        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "near-pairs")


def _columns(lists: pa.ListArray) -> tuple[np.ndarray, list[pa.Array]]:
    """Where each list of structs begins and ends, and the structs' columns."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0], lists.flatten().flatten()


def _compare(percent: int, trees: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from two blocks of a node's members to those that may be
    similar enough to one in another group. A pair that meets in the nodes of
    several trees counts in the first of them only."""
    most = _most_apart(percent)

    def members(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
        at, (*columns, places) = _columns(lists)
        return at, [*(c.to_numpy(zero_copy_only=False) for c in columns), places.flatten().to_numpy().reshape(-1, trees)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (x_at, x), (y_at, y) = members(batch["x"]), members(batch["y"])
            found = [np.zeros((3, 0), np.int64)]
            for k, (cell, place) in enumerate(zip(batch["cell"].to_pylist(), batch["place"].to_pylist())):
                id_a, n_a, s_a, t_a, g_a, at_a = (c[x_at[k]:x_at[k + 1]] for c in x)
                id_b, n_b, s_b, t_b, g_b, at_b = (c[y_at[k]:y_at[k + 1]] for c in y)
                apart = (np.bitwise_count((s_a[:, None] ^ s_b).view(np.uint64))
                         + np.bitwise_count((t_a[:, None] ^ t_b).view(np.uint64)))
                i, j = np.nonzero((apart <= most) & (g_a[:, None] != g_b)
                                  & (100 * np.minimum(n_a[:, None], n_b) >= percent * np.maximum(n_a[:, None], n_b)))
                both = (at_a[i] == at_b[j]) & (at_a[i] != 0)
                here = at_a[i, both.argmax(axis=1)] == place
                i, j = np.unique(i[here]), np.unique(j[here])
                ids, first = np.unique(np.concatenate([id_a[i], id_b[j]]), return_index=True)
                found.append(np.stack([np.full(len(ids), cell), ids, np.concatenate([g_a[i], g_b[j]])[first]]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)],
                                             ["cell", "id", "group"])
    return run


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """The number of elements that each two sets have in common."""
    element, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, number, held = np.unique(element, return_inverse=True, return_counts=True)
    common = held[number] > 1
    number = np.cumsum(held > 1)[number[common]] - 1
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[common][order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, _ELEMENTS):
        own = slice(*np.searchsorted(number, [low, low + _ELEMENTS]))
        holds = np.zeros((len(sets), _ELEMENTS), np.float32)
        holds[owner[own], number[own] - low] = 1
        out += holds @ holds.T
    return out


def _join_groups(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from documents with their whole shingle sets to links
    that join all groups with a pair that is similar enough: fewer than there
    are documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, (ids, groups, sets) = _columns(batch["members"])
            ids, groups, found = ids.to_numpy(), groups.to_numpy(), []
            for begin, end in zip(at, at[1:]):
                own = [np.frombuffer(x.as_buffer(), np.uint64) for x in sets[begin:end]]
                shared, size, group = _shared(own), np.array([len(x) for x in own]), groups[begin:end]
                i, j = np.nonzero((100 * shared >= percent * (size[:, None] + size - shared)) & (group[:, None] < group))
                joined: dict[int, int] = {}
                for a, b in zip((begin + i).tolist(), (begin + j).tolist()):
                    g, h = int(groups[a]), int(groups[b])
                    while g in joined:
                        g = joined[g]
                    while h in joined:
                        h = joined[h]
                    if g != h:
                        joined[max(g, h)] = min(g, h)
                        found.append((ids[a], ids[b]))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def _blocks(nodes: DataFrame, trees: int) -> DataFrame:
    """Pairs x, y of blocks of members that share a node and are not all in
    one group. Every two members in different groups are in such a pair."""
    # Blocks below 0 are of one group, so they are not compared with each other.
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    # All nodes of a member come together, so that it knows its node in each
    # tree, 0 for none.
    about = ["id", "n_shingles", "sketch_1", "sketch_2", "group"]
    met = nodes.groupBy(*about).agg(F.collect_list(F.struct(
        "tree", F.hash("node").alias("place"), "node", "held", "least", "blocks")).alias("at"))
    places = F.map_from_entries(F.transform("at", lambda n: F.struct(n.tree, n.place)))
    blocks = written_once(
        met.withColumn("m", places).select(*about, "at", F.transform(
            F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.coalesce(F.element_at("m", t), F.lit(0))).alias("places"))
        .select(*about, "places", F.inline("at"))
        .withColumn("block", F.when(F.col("group") == F.col("least"), -1 - block).otherwise(block))
        .groupBy("node", "place", "block", F.ceil(F.col("held") / _PART).alias("parts"))
        .agg(F.collect_list(F.struct("id", "n_shingles", "sketch_1", "sketch_2", "group", "places")).alias("members")),
        "near-blocks")
    x = blocks.withColumn("part", F.pmod("block", "parts")).alias("x")
    y = blocks.where("block >= 0").withColumn("part", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("parts") - 1))).alias("y")
    return x.join(y, (F.col("x.node") == F.col("y.node")) & (F.col("x.part") == F.col("y.part"))
                  & (F.col("x.block") <= F.col("y.block"))).select(
        F.xxhash64("x.node", "x.block", "y.block").alias("cell"), "x.place",
        F.col("x.members").alias("x"), F.col("y.members").alias("y"))


def _sets_of(ids: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """id and shingles of the documents in column ``need``."""
    # These ids grow with the corpus, so they are never broadcast.
    return written_once(texts.join(ids.distinct().hint("merge"), F.col("doc_id") == F.col("need"), "left_semi")
                        .mapInArrow(_sets(shingle), "id long, shingles binary").dropDuplicates(["id"]), "near-shingles")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    return written_once(pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b").mapInArrow(
        _confirm(percent), "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the rows of ``docs`` whose shingle sets have a Jaccard similarity
    of at least ``percent`` percent, directly or through others.

    Words are separated by ASCII white space, A-Z count as a-z, and a text of
    fewer than ``shingle`` words is one shingle. Columns: doc_id, n_shingles,
    component_id (smallest doc_id of the group) and kept (whether it is the
    row's own). Null and empty texts and rows with a null doc_id are linked
    with nothing and kept, repeated rows are kept or dropped together, an
    empty table gives an empty result, and other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    signed = written_once(texts.mapInArrow(_signatures(shingle), _SIGNATURE), "near-signatures")
    prints = ["print_1", "print_2"]
    # Documents with equal sets are one from here on.
    sets = written_once(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*prints).agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"),
        *(F.first(c).alias(c) for c in ("n_shingles", "sketch_1", "sketch_2", "path"))), "near-sets")
    nodes, branched = _nodes(sets.withColumn("group", F.col("id")))
    trees = TREES
    # Comparing every member of a node with the smallest id in it joins most of
    # a large group.
    pairs = _centre_pairs(nodes, percent)
    needed = pairs.select(F.explode(F.array("a", "b")).alias("need"))
    whole = _sets_of(needed if branched is None else needed.union(branched.select("id")), texts, shingle)
    groups = connected_components(_links(pairs, whole, percent))
    nodes = _with_groups(nodes.drop("group", "held", "least", "blocks"), groups)
    nodes = _members_of(written_once(_mixed(nodes), "near-mixed"), nodes)
    if branched is not None:
        paths = whole.join(branched.hint("merge"), "id").select("id", "shingles", "trees").mapInArrow(
            _more_paths, "id long, path binary")
        further = written_once(_with_groups(sets.drop("path").join(paths, "id"), groups), "near-sets")
        members = _on_level(further, TREES, MORE_TREES * TREES, LAST_LEVEL)
        nodes = nodes.unionByName(written_once(_members_of(_mixed(members), members).select(*_FOUND), "near-nodes"))
        trees += MORE_TREES * TREES
    # Then the members in different groups are compared with each other, by
    # their sketches first. Whole sets go only where these leave it open.
    open_members = written_once(_blocks(nodes, trees).mapInArrow(
        _compare(percent, trees), "cell long, id long, group long"), "near-open")
    whole = _sets_of(open_members.select(F.col("id").alias("need")), texts, shingle).withColumnRenamed("id", "member")
    links = open_members.join(whole, F.col("id") == F.col("member")).groupBy("cell").agg(
        F.collect_list(F.struct("id", "group", "shingles")).alias("members")).select("members").mapInArrow(
        _join_groups(percent), "a long, b long")
    groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links))

    n_docs = signed.count()
    known = sets.select(*prints, "id", "copies").join(groups.withColumnRenamed("id", "member"),
                                                      F.col("id") == F.col("member"), "left").select(
        *prints, F.coalesce("component", "id").alias("component_id"), "copies")
    rows = signed.select("doc_id", "n_shingles", *prints)
    found = join_heavy_apart(rows, known, prints, F.col("copies") > max(1000, n_docs // 1000), spread="doc_id")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`near_duplicates` does not keep.

    Rows are told apart by id and text together, so null and repeated ids do
    no harm; rows equal in both are kept or dropped together. An empty table
    stays empty, and other columns are passed on.
    """
    row = F.xxhash64(docs[id_col], docs[text_col])
    gone = (near_duplicates(docs.select(row.alias("row"), docs[text_col].alias("text")), shingle, percent, "row", "text")
            .where(~F.col("kept")).select(F.col("doc_id").alias("_gone")).distinct())
    return docs.join(gone, row == gone["_gone"], "left_anti")
