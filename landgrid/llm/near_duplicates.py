"""Near-duplicate documents: DartMinHash signatures, banded candidates, an exact check, and classes.

A document is a weighted set of five-word shingles. Darts fall on every
element at random times and heights, driven only by the element's hash; a dart
counts if it lands below the element's weight. Each dart also names one
coordinate of the signature, and the earliest dart of a coordinate is its
value. Two signatures agree in a coordinate with a probability equal to the
weighted Jaccard similarity of the documents, and the work is close to the
signature size, not size times elements.

Equal texts are one node of the graph. Texts that share a band of the
signature meet in a bucket, where each is compared with one centre, so a
bucket costs as many comparisons as it has texts. Buckets whose texts are not
all linked by then are settled exactly: two texts can only be alike if they
share one of their rarest shingles, and all that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landgrid import session
from landgrid.llm.storage import split_by_keys, stored
from landgrid.llm.text_arrays import find_words, hash_spans, kgrams, mix, text_blocks
from landgrid.operators.components import connected_components
from landgrid.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n_owners: int, size: int) -> np.ndarray:
    """An ``n_owners`` x ``size`` matrix of signatures; owners without elements get zeros.

    ``elements`` are hashes. Repeating an element with the same weight changes nothing.
    """
    signature = np.zeros(n_owners * size, np.uint64)
    earliest = np.full(n_owners * size, np.inf)
    total = np.bincount(owner, weights, n_owners)
    horizon = np.divide(size * (np.log(size) + 4), total, out=np.zeros(n_owners), where=total > 0)
    todo = total > 0
    while todo.any():
        floor, height = 0.0, 1.0
        alive = np.flatnonzero(todo[owner] & (weights > 0))
        while len(alive):  # slabs of height [0, 1), [1, 2), [2, 4), ...
            _throw(elements[alive], weights[alive], owner[alive], floor, height, horizon, size, earliest, signature)
            floor, height = floor + height, max(1.0, floor + height)
            alive = alive[weights[alive] > floor]
        todo &= np.isinf(earliest).reshape(n_owners, size).any(axis=1)
        horizon[todo] *= 2
    return signature.reshape(n_owners, size)


def _throw(elements, weights, owner, floor, height, horizon, size, earliest, signature) -> None:
    """The darts of one slab, one per element at a time, until each element's next dart comes too late."""
    state = mix(elements ^ np.uint64(int(floor) * 2 + 1))
    time = np.zeros(len(elements))
    while len(state):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 1) / 2.0**53) / height
        early = time < horizon[owner]
        state, time, owner, weights = state[early], time[early], owner[early], weights[early]
        dart = mix(state ^ np.uint64(0x5851F42D4C957F2D))
        below = floor + height * ((dart >> np.uint64(40)).astype(float) / 2.0**24) < weights
        slot = owner[below] * size + (dart[below] & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
        np.minimum.at(earliest, slot, time[below])
        won = time[below] == earliest[slot]
        signature[slot[won]] = dart[below][won]


def _shingles(block) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every shingle; a text of fewer than five words has one shingle of all its words."""
    words = find_words(block)
    hashes = hash_spans(block.data, words.starts, words.ends)
    starts, shingles = kgrams(hashes, words.text, SHINGLE_WORDS)
    short = np.flatnonzero((words.count > 0) & (words.count < SHINGLE_WORDS))
    few = np.zeros(len(short), np.uint64)
    for j in range(SHINGLE_WORDS - 1):
        more = words.count[short] > j
        few[more] = mix(few[more] + hashes[words.first[short[more]] + j])
    return np.concatenate((shingles, few)), np.concatenate((words.text[starts], short))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            shingles, text = _shingles(block)
            rows = dart_signatures(shingles, np.ones(len(shingles)), text, len(block), BANDS * BAND_ROWS)
            bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(block), 1))
            for j in range(BAND_ROWS):
                bands = mix(bands + rows[:, j::BAND_ROWS])
            filled = np.bincount(text, minlength=len(block)) > 0
            offsets = np.concatenate(([0], np.cumsum(np.where(filled, BANDS, 0)))).astype(np.int32)
            part = batch.slice(block.first, len(block))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"),
                 pa.ListArray.from_arrays(offsets, bands[filled].ravel().view(np.int64))],
                ["doc_id", "text_key", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted distinct shingle hashes of each text, 32 bits each."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            shingles, text = _shingles(block)
            packed = np.unique((text.astype(np.uint64) << np.uint64(32)) | (shingles >> np.uint64(32)))
            edges = np.searchsorted(packed, np.arange(len(block) + 1, dtype=np.uint64) << np.uint64(32))
            low = packed.astype(np.uint32)
            sets = [low[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key").slice(block.first, len(block)), pa.array(sets, pa.binary())],
                ["text_key", "shingles"])


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each text."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            sets = [np.frombuffer(x.as_py(), np.int32) for x in part.column("shingles")]
            sizes = np.array([len(x) for x in sets])
            owner = pa.array(np.repeat(np.arange(len(sets)), sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(sets)), part.column("text_key").take(owner), part.column("root").take(owner), pa.array(np.repeat(sizes, sizes).astype(np.int32))],
                ["shingle", "text_key", "root", "size"])


def outside_largest_class(rows: DataFrame) -> DataFrame:
    """Rows (``shingle``, ``root``, ...) that do not belong to the class with most rows of their shingle.

    Of two rows of different classes at least one is among them, so joining them with all rows of their
    shingle finds every such pair, and texts of a class with very many versions never meet each other.
    """
    classes = rows.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    largest = classes.groupBy("shingle").agg(F.max(F.struct("n", "root")).alias("top")).select("shingle", F.col("top.root").alias("largest"))
    return rows.join(largest, "shingle").where("root != largest").drop("largest")


def _open_pairs(members: DataFrame, classes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """All pairs ``a``, ``b`` of different classes that may be alike, among texts of buckets with several classes.

    Shingles are put in one order for all texts: first those that only one class has, then from
    rare to frequent. Of two sets with x <= y shingles and a similarity of t or more, at least
    2t / (1 + t) * x and t * y are common, so the first common one stands among the first
    x - 2t / (1 + t) * x + 1 of the smaller set and the first y - t * y + 1 of the larger.
    """
    rooted = members.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left").select("bucket", "text_key", F.coalesce("root", "text_key").alias("root"))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi").select("bucket")
    texts = rooted.join(mixed, "bucket").select("text_key", "root").distinct()
    texts = stored(sets.join(texts, "text_key"), "open")
    elements = texts.select("text_key", "root", "shingles").mapInArrow(_elements, "shingle int, text_key long, root long, size int")
    shared = elements.groupBy("shingle").agg(F.count("*").alias("n"), F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi").select("shingle", "n")
    shared = stored(shared, "shared")
    own = Window.partitionBy("text_key")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "shingle"))
    first = lambda part: F.col("size") - F.ceil(F.col("size") * part - 1e-6) + 1
    leading = elements.join(shared, "shingle").withColumn("place", place).where(F.col("place") <= first(threshold))
    leading = stored(leading.select("shingle", "text_key", "root", "size", "place", (F.col("place") <= first(2 * threshold / (1 + threshold))).alias("early")), "leading")
    outside = stored(outside_largest_class(leading), "outside")
    alike = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") != F.col("b.root")) & (F.col("a.size") <= F.col("b.size")) & (
        F.col("a.size") >= F.col("b.size") * threshold - 1e-6)
    # From their first common shingle on, both sets must still have room for all that they need in common.
    room = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")) + 1
    alike &= room >= (F.col("a.size") + F.col("b.size")) * (threshold / (1 + threshold)) - 1e-6
    # The smaller text of a pair is outside the largest class, or the larger one is.
    sides = (outside.where("early"), leading), (leading.where("early"), outside)
    first, second = [a.alias("a").join(b.alias("b"), alike).select(F.col("a.text_key").alias("a"), F.col("b.text_key").alias("b")) for a, b in sides]
    pairs = first.unionByName(second)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _alike(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(common >= threshold * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return compare


def near_duplicate_classes(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``text_key``, ``class_key`` and ``class_id`` of every row of ``documents`` (``doc_id``, ``text``).

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of ``threshold`` or more; a class is a connected component, named
    by its least ``doc_id``. Null and empty texts are copies of each other.
    Repeated rows give repeated results; a class without any ``doc_id`` has a
    null ``class_id`` and can be told by its ``class_key``.
    """
    spark = documents.sparkSession
    session.ship_package(spark)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    signed = stored(texts.mapInArrow(_signed, "doc_id long, text_key long, bands array<long>"), "signatures")

    buckets = signed.select("text_key", F.explode("bands").alias("bucket"))
    crowded = (
        buckets.groupBy("bucket").agg(F.min("text_key").alias("lo"), F.max("text_key").alias("hi"), F.count("*").alias("n"))
        .where("lo < hi").select("bucket", "n")
    )
    members = stored(buckets.join(crowded, "bucket").distinct(), "buckets")
    named = (
        signed.join(members.select("text_key").distinct(), "text_key", "left_semi")
        .groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    )
    chosen = named.select(F.xxhash64("text_key", "doc_id").alias("row_key"))
    wanted, _ = split_by_keys(texts, F.xxhash64("text_key", "doc_id"), chosen)
    sets = stored(
        wanted.select("text_key", "text").mapInArrow(_shingle_sets, "text_key long, shingles binary")
        .dropDuplicates(["text_key"]), "shingles")

    # A text that shares buckets with many others is the likeliest original of their group. A
    # centre drawn anew for each bucket then finds links between texts that are not close to it.
    busy = members.groupBy("text_key").agg(F.sum("n").alias("rank"))
    drawn = F.xxhash64("bucket", "text_key")

    def alike(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("text_key").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
        return stored(pairs.select("a", "b", "shingles_a", "shingles_b").mapInArrow(_alike(threshold), "a long, b long"), "links")

    links, classes = None, None
    for ranked in (members.join(busy, "text_key"), members.withColumn("rank", drawn)):
        centres = ranked.groupBy("bucket").agg(F.max(F.struct("rank", "text_key")).alias("top")).select("bucket", F.col("top.text_key").alias("b"))
        pairs = members.join(centres, "bucket").select(F.col("text_key").alias("a"), "b").where("a != b").distinct()
        if classes is not None:
            for side in ("a", "b"):
                pairs = pairs.join(classes.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root")), side, "left")
            pairs = pairs.where("coalesce(a_root, a) != coalesce(b_root, b)").select("a", "b")
        found = alike(pairs)
        links = found if links is None else links.unionByName(found)
        classes = connected_components(links)
    classes = connected_components(links.unionByName(alike(_open_pairs(members, classes, sets, threshold))))

    rows = signed.select("doc_id", "text_key").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
    rows = rows.select("doc_id", "text_key", F.coalesce("root", "text_key").alias("class_key"))
    names = rows.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "class_key").select("doc_id", "text_key", "class_key", "class_id")


def drop_near_duplicates(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``documents`` with one row of each near-duplicate class: the one with the least ``doc_id``."""
    order = F.struct(F.isnull("doc_id"), "doc_id", "text_key")
    rows = near_duplicate_classes(documents, threshold).select("class_key", F.xxhash64("doc_id", "text_key").alias("row_key"), order.alias("place"))
    rows = stored(rows, "classes")
    groups = rows.groupBy("class_key").agg(F.min(F.struct("place", "row_key")).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = rows.join(groups, "class_key").groupBy("row_key").agg(F.max(F.col("first.row_key") == F.col("row_key")).alias("stays"))
    repeated = stored(repeated, "repeated")

    row_key = F.xxhash64("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))))
    packed = documents.select(F.struct("*").alias("row"), row_key.alias("row_key"))
    suspects, single = split_by_keys(packed, F.col("row_key"), repeated.select("row_key"))
    turn = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    kept = suspects.join(repeated, "row_key", "left").withColumn("turn", turn).where("stays is null or (stays and turn = 1)")
    return single.select("row.*").unionByName(kept.select("row.*"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents")).select("doc_id", "class_id")
