"""Language-model scores of documents by masked pseudo-likelihood.

Every word is predicted from the words on both sides of it, and the log-probabilities
are added up.  Spark counts every distinct word of the corpus and sorts the words into
classes of about equal frequency.  A small network reads the classes of both neighbours
and predicts the class between them; a word's own share of its class does the rest.  The
table of words grows with the corpus and stays in Spark; only the class triples that the
network learns from, and its weights, are of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.tokens import hash_words
from ferrule.sources.tables import materialize, read_table

CLASSES = 128
OWN_CLASS = 80
EDGE = 0
LEVELS_PER_OCTAVE = 64
BLOCK_WORDS = 1 << 20


def _row(**values: pa.Array | bytes) -> pa.RecordBatch:
    """One row; arrays become lists."""
    return pa.RecordBatch.from_arrays([
        pa.array([x], pa.binary()) if isinstance(x, bytes) else pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
        for x in values.values()], names=list(values))


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers, most of them small, in few bytes: all their low bytes first, all high ones last."""
    planes = np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<i4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for about ``BLOCK_WORDS`` words of text: the distinct ones, most frequent first, and which stands where."""
    for batch in batches:
        first, words, sizes = 0, [], []
        for row, hashes, bounds in hash_words(batch.column("text")):
            words.append(hashes)
            sizes.append(np.diff(bounds))
            end = row + len(bounds) - 1
            if sum(map(len, words)) >= BLOCK_WORDS or end == batch.num_rows:
                held, places, times = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
                order = np.argsort(-times, kind="stable")
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                yield _row(doc_ids=batch.column("doc_id").slice(first, end - first), sizes=pa.array(np.concatenate(sizes), pa.int64()),
                           words=pa.array(held[order].view(np.int64)), times=pa.array(times[order], pa.int64()), places=_pack(rank[places]))
                first, words, sizes = end, [], []


def word_classes(words: DataFrame) -> DataFrame:
    """Add to ``words`` (``word``, ``times``) the ``class`` of each and the log of its ``share`` of that class.

    The most frequent words have a class of their own; the others fill the rest, from
    frequent to rare, with about equal weight.  Words of about equal frequency are spread
    by their hash.
    """
    spark = words.sparkSession
    top = [(r.word, i) for i, r in enumerate(words.orderBy(F.desc("times"), "word").limit(OWN_CLASS).collect(), 1)]
    own = F.broadcast(spark.createDataFrame(top, "word long, own int"))
    level = F.floor(F.log2("times") * LEVELS_PER_OCTAVE).cast("int")
    ranked = words.join(own, "word", "left").withColumn("level", level)
    levels = ranked.filter("own is null").groupBy("level").agg(F.sum("times").alias("mass")).orderBy(F.desc("level")).collect()
    total, before, starts = sum(r.mass for r in levels), 0, []
    for r in levels:
        starts.append((r.level, before / total, r.mass / total))
        before += r.mass
    shared = CLASSES - OWN_CLASS - 1
    at = F.col("start") + F.col("part") * F.pmod(F.xxhash64("word"), F.lit(1 << 20)) / (1 << 20)
    classed = (ranked.join(F.broadcast(spark.createDataFrame(starts, "level int, start double, part double")), "level", "left")
               .select("word", "times", F.coalesce("own", OWN_CLASS + 1 + F.least(F.floor(at * shared), F.lit(shared - 1))).cast("int").alias("class")))
    weights = F.broadcast(classed.groupBy("class").agg(F.sum("times").alias("weight")))
    return classed.join(weights, "class").select("word", "times", "class", F.log(F.col("times") / F.col("weight")).alias("share"))


def _triples(packed: bytes, bounds: np.ndarray) -> np.ndarray:
    """Number of the (left, right, middle) triple at each word; text ends count as EDGE."""
    classes = np.frombuffer(packed, np.uint8).astype(np.int32)
    left, right = np.roll(classes, 1), np.roll(classes, -1)
    held = bounds[:-1] < bounds[1:]
    left[bounds[:-1][held]], right[bounds[1:][held] - 1] = EDGE, EDGE
    return (left * CLASSES + right) * CLASSES + classes


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=float))[bounds])


def _rows(batch: pa.RecordBatch, *names: str) -> Iterator[list[pa.Array | bytes]]:
    for i in range(batch.num_rows):
        values = [batch.column(name)[i] for name in names]
        yield [x.as_py() if pa.types.is_binary(x.type) else x.values for x in values]


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the words of each block by their classes, a byte each, and add up their shares by document."""
    for batch in batches:
        for doc_ids, sizes, places, at, own_class, own_share in _rows(batch, "doc_ids", "sizes", "places", "at", "class", "share"):
            bounds = np.append(0, np.cumsum(sizes.to_numpy()))
            classes, share = np.zeros(0, np.int64), np.zeros(0)
            if at is not None:
                at = at.to_numpy()
                classes, share = np.zeros(len(at), np.int64), np.zeros(len(at))
                classes[at], share[at] = own_class.to_numpy(), own_share.to_numpy()
            places = _unpack(places, bounds[-1])
            yield _row(doc_ids=doc_ids, sizes=sizes, shares=pa.array(_sums(share[places], bounds)),
                       classes=classes[places].astype(np.uint8).tobytes())


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES ** 3, np.int64)
    for batch in batches:
        for sizes, classes in _rows(batch, "sizes", "classes"):
            found, times = np.unique(_triples(classes, np.append(0, np.cumsum(sizes.to_numpy()))), return_counts=True)
            counts[found] += times
    held = np.flatnonzero(counts)
    for part in np.array_split(held, len(held) // 100_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], names=["number", "times"])


def train_window_network(triples: np.ndarray, width: int = 32, rounds: int = 150, rate: float = 0.05, seed: int = 3) -> np.ndarray:
    """Fit the network to counts of (left, right, middle) and return its log-probabilities.

    Each side has its own embedding of a class; their sum passes through tanh to a softmax
    over the classes.  Adam runs over all contexts at once, weighted by how often they occur.
    """
    n = len(triples)
    draw = np.random.default_rng(seed)
    seen = np.bincount(np.arange(n), triples.sum((0, 1)) + 1.0)
    weights = [draw.normal(0, 0.1, (n, width)), draw.normal(0, 0.1, (n, width)), draw.normal(0, 0.1, (width, n)), np.log(seen / seen.sum())]
    weights = [w.astype(np.float32) for w in weights]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    target = triples.astype(np.float32) / max(1, triples.sum())
    context = target.sum(2, keepdims=True)

    def predict() -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(weights[0][:, None] + weights[1][None])
        scores = hidden @ weights[2] + weights[3]
        scores -= scores.max(2, keepdims=True)
        return hidden, scores - np.log(np.exp(scores).sum(2, keepdims=True))

    for step in range(1, rounds + 1):
        hidden, chances = predict()
        slope = np.exp(chances) * context - target
        back = slope @ weights[2].T * (1 - hidden ** 2)
        slopes = [back.sum(1), back.sum(0), np.tensordot(hidden, slope, ((0, 1), (0, 1))), slope.sum((0, 1))]
        for w, mean, square, g in zip(weights, means, squares, slopes, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return predict()[1]


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) under a model of all of them.

    Returns ``doc_id``, ``n_tokens``, ``log_likelihood`` (the sum over its words) and
    ``mean_log_likelihood``.  Null and empty texts have no words, a sum of 0 and a null
    mean.  What the driver holds is of fixed size, whatever the corpus; the counts of
    words are not.
    """
    spark = docs.sparkSession
    blocks = materialize(docs.select("doc_id", "text").mapInArrow(
        _blocks, "doc_ids array<long>, sizes array<long>, words array<long>, times array<long>, places binary")
        .withColumn("block", F.monotonically_increasing_id()), "word-blocks")
    words = materialize(blocks.select(F.explode(F.arrays_zip("words", "times")).alias("held"))
                        .groupBy(F.col("held.words").alias("word")).agg(F.sum("held.times").alias("times")), "words")
    found = (blocks.select("block", F.posexplode("words").alias("at", "word")).join(word_classes(words), "word")
             .groupBy("block").agg(*[F.collect_list(F.col(name).cast(kind)).alias(name) for name, kind in (("at", "int"), ("class", "tinyint"), ("share", "float"))]))
    numbered = materialize(blocks.select("block", "doc_ids", "sizes", "places").join(found, "block", "left").mapInArrow(
        _numbered, "doc_ids array<long>, sizes array<long>, shares array<double>, classes binary"), "numbered-words")

    table = (numbered.select("sizes", "classes").mapInArrow(_count_triples, "number long, times long")
             .groupBy("number").agg(F.sum("times").alias("times")).toArrow())
    triples = np.zeros(CLASSES ** 3, np.int64)
    triples[table["number"].to_numpy()] = table["times"].to_numpy()
    model = spark.sparkContext.broadcast(train_window_network(triples.reshape(CLASSES, CLASSES, CLASSES)).ravel())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, sizes, shares, classes in _rows(batch, "doc_ids", "sizes", "shares", "classes"):
                bounds = np.append(0, np.cumsum(sizes.to_numpy()))
                sums = _sums(model.value[_triples(classes, bounds)], bounds) + shares.to_numpy()
                yield pa.RecordBatch.from_arrays([doc_ids, sizes, pa.array(sums)], names=["doc_id", "n_tokens", "log_likelihood"])
    return (numbered.mapInArrow(score, "doc_id long, n_tokens long, log_likelihood double")
            .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_tokens")))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pseudo-likelihood of all documents."""
    return score_documents(read_table(spark, base_dir, "documents"))
