"""Near-duplicate documents by a chosen-path set similarity join.

Every document becomes the set of its word shingles and a row of minwise tokens.
Several independent trees then branch the sets: a node picks one or two positions of
the minwise tokens, and a set goes to the child named by its own token there.  Similar
sets keep meeting on the way down, others part.  Nodes with few sets are compared
exhaustively; a larger node links each of its sets to the most typical one and branches
on.  Whatever looks similar is then confirmed on the full shingle sets.

A group of similar texts has a number of pairs that grows with its square.  So each node
first names only pairs that connect its sets, and once these are confirmed it compares
again what is not in one group yet.  That is done on the full sets right there, since a
large group can have as many pairs with texts just outside it, none of them a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.tokens import mix, shingle_sets, sieve
from ferrule.operators.forests import connected_components
from ferrule.session import session_setting
from ferrule.sources.tables import materialize, read_table

TOKENS = 128
FIRST_LEVELS = 3
SMALL_NODE = 2048
TYPICAL_EVERY = 4
LOOKS_SIMILAR = 0.15
SHINGLES_PER_NODE = 1_000_000
SETS_PER_BATCH = 256

_SEEDS = np.random.Generator(np.random.PCG64(21)).integers(1, 1 << 63, TOKENS, dtype=np.uint64) | np.uint64(1)


def _minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    best = np.full(TOKENS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        best = np.minimum(best, (shingles[start:start + 4096, None] * _SEEDS).min(axis=0))
    return (mix(best) & np.uint64(0x7FFF)).astype(np.int16)


def _branch(tokens: np.ndarray, rows: np.ndarray, nodes: np.ndarray, levels: int,
            widen: bool) -> tuple[np.ndarray, np.ndarray]:
    """Take sets down ``levels`` levels; ``rows`` says whose tokens each entry uses.

    The node alone decides which positions it branches on.  With ``widen`` a quarter of
    the nodes pick two, so that similar sets part more rarely than they multiply.
    """
    for _ in range(levels):
        drawn = mix(nodes)
        places = [(rows, nodes, drawn % np.uint64(TOKENS))]
        if widen:
            two = (drawn >> np.uint64(40)) % np.uint64(4) == 0
            places.append((rows[two], nodes[two], (drawn[two] >> np.uint64(20)) % np.uint64(TOKENS)))
        rows = np.concatenate([r for r, _, _ in places])
        nodes = np.concatenate([mix(n * np.uint64(31) + (p << np.uint64(16)) + tokens[r, p.astype(np.int64)].astype(np.uint64))
                                for r, n, p in places])
    return rows, nodes


def _describe(width: int, trees: int):
    roots = mix(np.arange(1, trees + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, tokens = [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                sizes.append(len(shingles))
                keys.append(int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
                            if len(shingles) else None)
                tokens.append(_minwise_tokens(shingles))
            if not keys:
                continue
            tokens = np.stack(tokens)
            rows, nodes = _branch(tokens, np.repeat(np.arange(len(keys)), trees), np.tile(roots, len(keys)), FIRST_LEVELS, True)
            order = np.argsort(rows, kind="stable")
            cuts = np.searchsorted(rows[order], np.arange(len(keys) + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * TOKENS, pa.int32()), pa.array(tokens.ravel())),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(nodes[order].view(np.int64))),
            ], names=["doc_id", "text_key", "key", "n_shingles", "tokens", "nodes"])
    return run


def _branch_on(depth: int, threshold: float, small_node: int):
    """Take the sets of large nodes further down, until most nodes should be small.

    Where two sets of a node are mostly less alike than ``threshold``, links are rare, so
    paths widen to keep them.  In other nodes every set has many partners and one path
    will do; there each round goes deeper than the last.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = batch.column("tokens").flatten().to_numpy().reshape(-1, TOKENS)
            nodes = batch.column("node").to_numpy().view(np.uint64)
            excess, alike = np.log(batch.column("members").to_numpy() / small_node), batch.column("alike").to_numpy()
            rare = alike < threshold
            levels = np.ceil(np.where(rare, excess / -np.log(np.clip(alike, 0.1, threshold)), 2.0 ** depth * (6 * excess + 1))).astype(int)
            for widen, n in sorted(set(zip(rare.tolist(), levels.tolist(), strict=True))):
                at = np.flatnonzero((rare == widen) & (levels == n))
                rows, down = _branch(tokens, at, nodes[at], n, widen)
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows)), pa.array(down.view(np.int64))], names=["key", "node"])
    return run


def _same_tokens(a: str, b: str) -> Column:
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))


def _large_nodes(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each large node its most typical set, and how alike two of its sets are on average.

    The typical set has most of the node's commonest tokens.  Two sets both have a common
    token about as often as the square of one having it.
    """
    places = range(0, TOKENS, TYPICAL_EVERY)
    common = members.groupBy("node").agg(F.array(*[F.mode(F.get("tokens", F.lit(i)), True) for i in places]).alias("common"))
    own = members.join(common, "node").withColumn("own", F.array(*[F.get("tokens", F.lit(i)) for i in places]))
    judged = own.select("node", "key", "tokens", _same_tokens("own", "common").alias("usual")).groupBy("node").agg(
        F.max(F.struct("usual", F.xxhash64("node", "key"), "key", "tokens")).alias("typical"),
        F.pow(F.avg("usual") / len(places), 2).alias("alike"))
    return judged.select("node", F.col("typical.key").alias("b"), F.col("typical.tokens").alias("typical")), judged.select("node", "alike")


def _nodes(sets: DataFrame, threshold: float, small_node: int) -> tuple[DataFrame, DataFrame]:
    """Sets (``key``) in each small ``node``, and pairs found in large nodes on the way.

    Sets with equal minwise tokens never part.  In a large node the first of them goes on
    for all, paired with each, so that branching ends once every node is small.
    """
    row = F.xxhash64("tokens").alias("row")
    firsts = sets.groupBy(row).agg(F.min("key").alias("first"))
    tokens = materialize(sets.select("key", "tokens", row).join(firsts, "row").drop("row"), "tokens")
    members, small, found = sets.select("key", F.explode("nodes").alias("node")), None, None
    for depth in count():
        counts = members.groupBy("node").agg(F.count("*").alias("members")).filter("members > 1")
        shared = materialize(members.join(counts, "node"), "nodes")
        few = shared.filter(F.col("members") <= small_node).select("node", "key")
        small = few if small is None else small.unionByName(few)
        large = shared.filter(F.col("members") > small_node)
        if large.isEmpty():
            return small, found
        large = materialize(large.join(tokens, "key"), "large-nodes")
        typical, alike = (materialize(part, "typical-sets") for part in _large_nodes(large))
        pairs = large.join(typical, "node").filter("key <> b").select(F.col("key").alias("a"), "b", _same_tokens("tokens", "typical").alias("same"))
        pairs = pairs.unionByName(large.filter("key <> first").select(F.col("key").alias("a"), F.col("first").alias("b"), F.lit(TOKENS).alias("same")))
        found = pairs if found is None else found.unionByName(pairs)
        members = large.filter("key = first").join(alike, "node").select("key", "node", "members", "tokens", "alike").mapInArrow(
            _branch_on(depth, threshold, small_node), "key long, node long")


def _by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by node into one batch per node."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        nodes = batch.column("node").to_numpy()
        cuts = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1).tolist()]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)
        rest = batch.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def _spanning_pairs(tokens: np.ndarray, _: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """The fewest pairs, each as alike as possible, that connect all sets which look similar."""
    outside, best, partner, at = np.ones(len(tokens), dtype=bool), np.full(len(tokens), -1), np.zeros(len(tokens), dtype=int), 0
    for _ in range(len(tokens) - 1):
        outside[at] = False
        same = (tokens == tokens[at]).sum(axis=1)
        closer = outside & (same > best)
        best[closer], partner[closer] = same[closer], at
        at = int(np.where(outside, best, -2).argmax())
        if best[at] >= least:
            yield int(partner[at]), at, int(best[at])


def _pairs_between_groups(tokens: np.ndarray, groups: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """All pairs of different groups that look similar."""
    names, sizes = np.unique(groups, return_counts=True)
    largest, places = groups == names[sizes.argmax()], np.arange(len(groups))
    for at in np.flatnonzero(~largest).tolist():
        same = (tokens == tokens[at]).sum(axis=1)
        for other in np.flatnonzero((same >= least) & (groups != groups[at]) & (largest | (places > at))).tolist():
            yield at, other, int(same[other])


def _links_between_groups(percent: int, tokens: np.ndarray, groups: np.ndarray, least: int,
                          shingles: pa.ListArray) -> Iterator[tuple[int, int, int]]:
    """Pairs of different groups whose full sets are linked, one for each two groups that become one."""
    groups, bounds = groups.copy(), np.concatenate([[0], np.cumsum(shingles.value_lengths().to_numpy())])
    names, codes = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    own = np.zeros(len(names), dtype=bool)
    for at, pairs in groupby(_pairs_between_groups(tokens, groups, least), key=itemgetter(0)):
        mine = codes[bounds[at]:bounds[at + 1]]
        own[mine] = True
        for _, other, same in pairs:
            if groups[other] == groups[at]:
                continue
            theirs = codes[bounds[other]:bounds[other + 1]]
            both = np.count_nonzero(own[theirs])
            if both * 100 >= (len(mine) + len(theirs) - both) * percent:
                groups[groups == groups[other]] = groups[at]
                yield at, other, same
        own[mine] = False


def _compare_in_nodes(rows: DataFrame, pairs_of, least: int) -> DataFrame:
    """Compare the sets of each small node inside one task.

    ``rows`` has ``node``, ``key``, ``root`` and ``tokens``; ``pairs_of`` gets any further columns too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["a", "b", "same"])
        found: list[tuple[int, int, int]] = []
        for node in _by_node(batches):
            keys = node.column("key").to_pylist()
            tokens = node.column("tokens").flatten().to_numpy().reshape(-1, TOKENS)
            found += [(keys[a], keys[b], same) for a, b, same in pairs_of(tokens, node.column("root").to_numpy(), least, *node.columns[4:])]
            if len(found) > 50_000:
                yield out()
                found.clear()
        if found:
            yield out()
    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(run, "a long, b long, same long")


def _mixed_nodes(placed: DataFrame, shingles: DataFrame, most: int) -> DataFrame:
    """The nodes of ``placed`` that hold several groups, without sets that look like no other.

    A node of more than ``most`` shingles is cut into parts, and any two parts meet in a node of their own.
    """
    placed = placed.join(shingles.select("key", F.size("shingles").alias("size")), "key")
    mixed = placed.groupBy("node").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.sum("size") / most).alias("parts"))
    part, other = F.pmod(F.xxhash64("key"), "parts"), F.col("other")
    return (placed.join(mixed.filter("low <> high"), "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select(F.xxhash64("node", F.least(part, other), F.greatest(part, other)).alias("node"), "key", "root"))


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shingles in enumerate(shingle_sets(batch.column("text"), width)):
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(i, 1), pa.array([shingles.view(np.int64)])],
                                                 names=["key", "shingles"])
    return run


def _confirmed(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    percent = round(threshold * 100)
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs.join(shingles.select(F.col("key").alias("a"), F.col("shingles").alias("shingles_a")), "a")
            .join(shingles.select(F.col("key").alias("b"), F.col("shingles").alias("shingles_b")), "b")
            .select("a", "b", both.alias("both"), (F.size("shingles_a") + F.size("shingles_b")).alias("total"))
            .filter(F.col("both") * 100 >= (F.col("total") - F.col("both")) * percent).select("a", "b"))


def _best_pairs(pairs: DataFrame) -> DataFrame:
    """For each group, the most alike pair that leaves it."""
    ends = pairs.select(F.explode(F.array("root_a", "root_b")).alias("end"), "same", "a", "b")
    return ends.groupBy("end").agg(F.max(F.struct("same", "a", "b")).alias("best")).select("best.a", "best.b").distinct()


class _Groups:
    """Sets joined by confirmed links; ``roots`` has the smallest key of each set that isn't its own."""

    def __init__(self, shingles: DataFrame, threshold: float):
        self.shingles, self.threshold, self.roots = shingles, threshold, None

    def root_of(self, rows: DataFrame, key: str, root: str) -> DataFrame:
        if self.roots is None:
            return rows.withColumn(root, F.col(key))
        own = self.roots.select(F.col("node").alias(key), F.col("component").alias("_root"))
        return rows.join(own, key, "left").withColumn(root, F.coalesce("_root", key)).drop("_root")

    def apart(self, pairs: DataFrame) -> DataFrame:
        return self.root_of(self.root_of(pairs, "a", "root_a"), "b", "root_b").filter("root_a <> root_b")

    def join(self, pairs: DataFrame) -> None:
        """Confirm pairs on full sets and join the groups that they link."""
        self.link(_confirmed(pairs, self.shingles, self.threshold))

    def link(self, links: DataFrame) -> None:
        links = self.apart(materialize(links, "links"))
        new = connected_components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
        if self.roots is None:
            self.roots = new
        else:
            old = self.roots.withColumnRenamed("component", "middle").join(new.withColumnRenamed("node", "middle"), "middle", "left")
            self.roots = materialize(old.select("node", F.coalesce("component", "middle").alias("component")).unionByName(new), "groups")


def _needed_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """One text for each ``key`` of ``sample``, moving few of the others."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).filter("text is not null")
    return texts.filter(sieve(sample)("text_key")).join(
        sample.withColumnsRenamed({"doc_id": "sample_id", "text_key": "sample_text"}),
        F.col("doc_id").eqNullSafe(F.col("sample_id")) & (F.col("text_key") == F.col("sample_text"))).select("key", "text")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5, trees: int = 16,
                    small_node: int = SMALL_NODE) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by similar text.

    Two texts are linked if the Jaccard similarity of their sets of ``width``-word
    shingles, with the letters A to Z folded, is at least ``threshold``.  A text of fewer
    words has one shingle of all its words; an empty or null text has none and is linked
    with nothing.  Returns a row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links reach, the row's own included),
    ``kept`` (whether it is the row's own) and ``text_key``, a hash of the text.  Repeated
    rows stay repeated.  A null ``doc_id`` never represents a group that has another and is
    kept only where all of a group's ids are null.

    Links are confirmed on full sets, so none is wrong.  A pair right at the threshold
    meets in some tree with a chance of about ``1 - 0.36 ** trees``, and a little more
    rarely among thousands of texts that are all nearly as alike.  A set that is already
    in a group is not compared again with the rest of that group.  Nodes of up to
    ``small_node`` sets are compared exhaustively, each inside one task.
    """
    described = materialize(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        _describe(width, trees), "doc_id long, text_key long, key long, n_shingles long, tokens array<short>, nodes array<long>"), "described")
    sets = materialize(described.filter("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("sample"),
        F.any_value("tokens").alias("tokens"), F.any_value("nodes").alias("nodes")), "sets")
    least = ceil((threshold - LOOKS_SIMILAR) * TOKENS)
    nodes, found = _nodes(sets, threshold, small_node)
    spanning = _compare_in_nodes(nodes.join(sets, "key").select("node", "key", F.col("key").alias("root"), "tokens"), _spanning_pairs, least)
    pairs = spanning if found is None else spanning.unionByName(found.filter(F.col("same") >= least))
    pairs = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.col("same").cast("int").alias("same")).distinct(), "pairs")

    paired = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    sample = materialize(sets.join(paired, "key", "left_semi").select("key", "sample.*"), "samples")
    texts = _needed_texts(docs, sample)
    shingles = materialize(texts.mapInArrow(_full_sets(width), "key long, shingles array<long>").dropDuplicates(["key"]), "shingles")

    groups = _Groups(shingles, threshold)
    groups.join(_best_pairs(groups.apart(pairs)))
    groups.join(_best_pairs(groups.apart(pairs)))
    groups.join(groups.apart(pairs).select("a", "b"))
    placed = materialize(groups.root_of(nodes, "key", "root"), "placed-nodes")
    mixed = materialize(_mixed_nodes(placed, shingles, SHINGLES_PER_NODE), "mixed-nodes")
    full = mixed.join(shingles, "key").join(sets, "key").select("node", "key", "root", "tokens", "shingles")
    # full sets are long rows, so few of them at a time go to Python
    with session_setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(SETS_PER_BATCH)):
        groups.link(_compare_in_nodes(full, partial(_links_between_groups, round(threshold * 100)), least).select("a", "b"))

    placed = groups.root_of(sets.select("key", "first_id"), "key", "root")
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = materialize(placed.join(smallest, "root").select("key", "component_id"), "groups")
    return (described.select("doc_id", "key", "n_shingles", "text_key").join(ids, "key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "text_key")
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"), threshold=0.8, width=4)
