"""Passages that documents share, from a sparse suffix array.

Of all suffixes of a text, those are retained that begin where a hash of a few
words is least within a window of ``ANCHOR_WINDOW`` places. The choice depends
on the words alone, so a passage of ``MIN_WORDS`` words has an anchor at the
same word in every document. The retained suffixes of all documents are sorted
by their beginnings, neighbours with an equal beginning are lined up, and the
match is extended left and right over the whole texts. Where more than two
suffixes have an equal beginning but go on differently, neighbours need not
share a whole passage, so every run of ``MIN_WORDS`` words around the anchor is
sorted with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landgrid import session
from landgrid.llm.storage import split_by_keys, stored
from landgrid.llm.text_arrays import find_words, hash_spans, kgrams, text_blocks, window_minima
from landgrid.sources.tables import read_table

MIN_WORDS = 50
ANCHOR_WINDOW = 16


def _anchors(min_words: int, around: bool = False):
    """Retained suffixes: hashes of their first words and of ``min_words`` words (0 near the end), and where they begin.

    ``around`` adds the hashes of all runs of ``min_words`` words that hold the first words, the
    i-th of which begins i words before the suffix; 0 stands for runs beyond the text.
    """
    prefix = min_words - ANCHOR_WINDOW + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = find_words(block)
                hashes = hash_spans(block.data, words.starts, words.ends)
                starts, grams = kgrams(hashes, words.text, prefix)
                kept = window_minima(grams, words.text[starts], ANCHOR_WINDOW)
                longer, more = np.zeros(len(hashes), np.uint64), kgrams(hashes, words.text, min_words)
                longer[more[0]] = more[1]
                at = starts[kept]
                text = words.text[at]
                columns = [pa.array(grams[kept].view(np.int64)), pa.array((longer[at] >> np.uint64(33)).astype(np.int32)),
                           batch.column("doc_id").slice(block.first, len(block)).take(pa.array(text)), pa.array((at - words.first[text]).astype(np.int32))]
                if around:
                    begin = at[:, None] - np.arange(ANCHOR_WINDOW)
                    runs = np.where(begin >= words.first[text][:, None], longer[np.maximum(begin, 0)] if len(at) else 0, np.uint64(0))
                    columns.append(pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * ANCHOR_WINDOW, runs.astype(np.uint64).ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(columns, ["prefix", "longer", "doc_id", "word", "runs"][: len(columns)])
    return find


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each sorted suffix with the nearest one before it from another document, if their beginnings are equal.

    The first and last rows of the partition are also handed out, for pairs across partitions.
    """
    names = ["a", "b", "shift", "part", "side", "prefix", "word"]

    def edge(side: int, prefix: int, doc: int, word: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (doc, None, None, TaskContext.get().partitionId(), side, prefix, word)], names)

    before = np.zeros((0, 3), np.int64)  # the last row of an earlier document, and the last row
    for batch in batches:
        if not len(batch):
            continue
        new = np.column_stack([batch.column(c).to_numpy().astype(np.int64) for c in ("prefix", "doc_id", "word")])
        if not len(before):
            yield edge(0, *new[0].tolist())
        rows = np.concatenate((before, new))
        turn = np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
        heads = np.flatnonzero(turn)
        other = heads[np.cumsum(turn) - 1] - 1
        at = np.arange(len(before), len(rows))
        at = at[other[at] >= 0]
        at = at[rows[at, 0] == rows[other[at], 0]]
        a, b = rows[other[at]], rows[at]
        swap = a[:, 1] > b[:, 1]
        a, b = np.where(swap[:, None], b, a), np.where(swap[:, None], a, b)
        found = np.unique(np.column_stack((a[:, 1], b[:, 1], b[:, 2] - a[:, 2])), axis=0)
        yield pa.RecordBatch.from_arrays([*(pa.array(found[:, i]) for i in range(3)), *[pa.nulls(len(found), pa.int64())] * 4], names)
        before = rows[[i for i in (other[-1], len(rows) - 1) if i >= 0]]
    if len(before):
        yield edge(1, *before[-1].tolist())


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            words = find_words(block)
            hashes = (hash_spans(block.data, words.starts, words.ends) >> np.uint64(32)).astype(np.uint32)
            rows = [hashes[a: a + n].tobytes() for a, n in zip(words.first, words.count)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, len(block)), pa.array(rows, pa.binary())], ["doc_id", "words"])


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts have in common at their beginnings."""
    at, step, size = 0, 64, min(len(a), len(b))
    while at < size:
        end = min(at + step, size)
        differ = a[at:end] != b[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, 2 * step
    return size


def common_passages(a: np.ndarray, b: np.ndarray, shifts: list[int], min_words: int) -> list[tuple[int, int, int]]:
    """``(start in a, start in b, words)`` of equal runs that hold every word of ``b`` in such a run on the given diagonals.

    Runs are as long as they can be, and none lies within another in ``b``. Only the stretch of ``b``
    that still has words outside all runs is compared, so texts that repeat one phrase stay cheap. The
    diagonals come in a mixed order, since in their own each might add one word to the last.
    """
    found, covered, low, high = [], np.zeros(len(b), bool), 0, len(b)
    for shift in np.random.default_rng(0).permutation(np.sort(np.asarray(shifts, np.int64))).tolist():
        start, end = max(low, shift), min(high, len(a) + shift)
        if start >= end:
            continue
        equal = np.concatenate(([False], a[start - shift: end - shift] == b[start:end], [False]))
        edges = np.flatnonzero(equal[1:] != equal[:-1]) + start
        starts, ends = edges[::2], edges[1::2]
        likely = (ends - starts >= min_words) | (starts == start) | (ends == end)
        before = len(found)
        for at, stop in zip(starts[likely].tolist(), ends[likely].tolist()):
            if at == start:
                at -= _equal_words(a[: at - shift][::-1], b[:at][::-1])
            if stop == end:
                stop += _equal_words(a[stop - shift:], b[stop:])
            if stop - at >= min_words and not covered[at:stop].all():
                found.append((at - shift, at, stop - at))
                covered[at:stop] = True
        if len(found) > before:
            left = np.flatnonzero(~covered[low:high])
            low, high = (low + int(left[0]), low + int(left[-1]) + 1) if len(left) else (high, high)
    kept, reach = [], -1
    for start, at, n in sorted(found, key=lambda x: (x[1], -x[2])):
        if at + n > reach:
            kept.append((start, at, n))
            reach = at + n
    return kept


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` words or more that stand in two documents.

    One row per passage and pair of neighbours: ``doc_id``, ``start_word`` and
    ``n_words`` of the passage in the document with the greater id, and where
    it stands in the other one (``first_doc_id``, ``first_word``). A passage in
    many documents gives a chain of pairs, not all pairs. Words are separated
    by ASCII white space. Null and empty texts have no passages, rows without a
    ``doc_id`` are left out, and rows that share a ``doc_id`` and text count once.
    """
    spark = documents.sparkSession
    session.ship_package(spark)
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    suffixes = stored(texts.mapInArrow(_anchors(min_words), "prefix long, longer int, doc_id long, word int"), "suffixes")
    mixed = suffixes.groupBy("prefix").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min("longer").alias("lo"), F.max("longer").alias("hi"))
    mixed = stored(mixed.where("n > 2 and first < last and (lo < hi or lo = 0)").select("prefix"), "mixed")
    around, _ = split_by_keys(
        texts.mapInArrow(_anchors(min_words, around=True), "prefix long, longer int, doc_id long, word int, runs array<long>"), F.col("prefix"), mixed)
    runs = around.join(mixed, "prefix", "left_semi").select("doc_id", "word", F.posexplode("runs").alias("before", "run")).where("run != 0")
    runs = runs.select(F.col("run").alias("prefix"), F.lit(0).alias("longer"), "doc_id", (F.col("word") - F.col("before")).alias("word"))
    suffixes = suffixes.unionByName(stored(runs, "runs"))
    order = ["prefix", "longer", "doc_id", "word"]
    names = "a long, b long, shift long, part long, side long, prefix long, word long"
    pairs = stored(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, names), "neighbours")

    line = Window.orderBy("part", "side")
    ends = pairs.where("part is not null").select("part", "side", "prefix", F.col("a").alias("b"), F.col("word").alias("word_b"))
    ends = ends.withColumns({"a": F.lag("b").over(line), "word_a": F.lag("word_b").over(line), "same": F.lag("prefix").over(line) == F.col("prefix")})
    across = ends.where("side = 0 and same and a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), ((F.col("word_b") - F.col("word_a")) * F.when(F.col("a") < F.col("b"), 1).otherwise(-1)).alias("shift"))
    pairs = stored(
        pairs.where("part is null").select("a", "b", "shift").unionByName(across)
        .groupBy("a", "b").agg(F.collect_set("shift").alias("shifts")), "diagonals")

    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted, _ = split_by_keys(texts, F.col("doc_id"), involved)
    words = stored(wanted.mapInArrow(_word_hashes, "doc_id long, words binary").distinct(), "words")
    for side in ("a", "b"):
        pairs = pairs.join(words.select(F.col("doc_id").alias(side), F.col("words").alias(f"words_{side}")), side)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, shifts, words_a, words_b in zip(*(batch.column(c) for c in ("a", "b", "shifts", "words_a", "words_b"))):
                found = common_passages(np.frombuffer(words_a.as_py(), np.uint32), np.frombuffer(words_b.as_py(), np.uint32), shifts.as_py(), min_words)
                rows += [(b.as_py(), at, n, a.as_py(), start) for start, at, n in found]
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start_word", "n_words", "first_doc_id", "first_word"])

    return pairs.select("a", "b", "shifts", "words_a", "words_b").mapInArrow(
        extend, "doc_id long, start_word long, n_words long, first_doc_id long, first_word long")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
