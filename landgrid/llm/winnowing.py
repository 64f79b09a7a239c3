"""Document fingerprints by winnowing.

A hash is taken of every run of ``GRAM_BYTES`` bytes, and the least hash of
every window of ``WINDOW`` neighbouring runs is kept with its place, the last
one among equals. Two texts that share ``GRAM_BYTES + WINDOW - 1`` bytes in a
row therefore share a kept hash, wherever the passage stands. At 31 bytes, a few
words are enough, so short texts and short copied passages are recognised too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from landgrid import session
from landgrid.llm.text_arrays import _BYTE, hash_spans, mix, text_blocks, window_minima
from landgrid.sources.tables import read_table

GRAM_BYTES = 16
WINDOW = 16
_FACTOR = 0x9E3779B97F4A7C15


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """Kept hashes of each text in order: 32 bits of hash, then 32 bits of the byte position.

    A text shorter than a run has one hash of all its bytes; an empty one has none.
    """
    out = []
    for block in text_blocks(texts):
        hashes, half = _BYTE[block.data], 1
        while half < GRAM_BYTES:  # a run's hash from those of its halves; GRAM_BYTES is a power of 2
            hashes = hashes[:-half] * np.uint64(pow(_FACTOR, half, 1 << 64)) + hashes[half:] if len(hashes) > half else hashes[:0]
            half *= 2
        sizes = block.ends - block.starts
        runs = np.maximum(sizes - GRAM_BYTES + 1, 0)
        text = np.repeat(np.arange(len(block)), runs)
        place = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
        hashes = mix(hashes[place + block.starts[text]])
        kept = window_minima(hashes, text, WINDOW)
        packed = (hashes[kept] & ~np.uint64(0xFFFFFFFF)) | place[kept].astype(np.uint64)
        edges = np.searchsorted(text[kept], np.arange(len(block) + 1))
        found = [packed[a:b] for a, b in zip(edges[:-1], edges[1:])]
        short = np.flatnonzero((runs == 0) & (sizes > 0))
        for i, h in zip(short, hash_spans(block.data, block.starts[short], block.ends[short])):
            found[i] = np.array([h & ~np.uint64(0xFFFFFFFF)], np.uint64)
        out += found
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of the kept hashes, places aside; two empty fingerprints are alike."""
    a, b = np.unique(a >> np.uint64(32)), np.unique(b >> np.uint64(32))
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) + len(b) else 1.0


def _written(prints: np.ndarray) -> str:
    return prints.astype(">u8").tobytes().hex()


COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
_TEXTS_AT_ONCE = 200


def _compare(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
    own, changed, after = (fingerprints(pa.array(x, pa.string())) for x in (texts, edited, following[-1:]))
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array(list(map(len, texts)), pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        pa.array(list(map(_written, own))), pa.array(list(map(_written, changed))),
        pa.array(list(map(likeness, own, changed)), pa.float64()),
        pa.array(list(map(likeness, own, own[1:] + after)), pa.float64()),
    ], [c.split()[0] for c in COLUMNS.split(", ")])


def _along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the one after it, up to the guest that ends the partition."""
    last: list[tuple] = []
    for batch in batches:
        for at in range(0, len(batch), _TEXTS_AT_ONCE):
            rows = last + list(zip(*(c.to_pylist() for c in batch.slice(at, _TEXTS_AT_ONCE).select(["doc_id", "text", "guest"]).columns)))
            own = sum(not guest for _, _, guest in rows)
            n = min(own, len(rows) - 1)
            if n:
                yield _compare([r[0] for r in rows[:n]], [r[1] for r in rows[:n]], [r[1] for r in rows[1: n + 1]])
            if own < len(rows):
                return
            last = rows[-1:]


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how alike they are.

    Documents stand in descending order of ``doc_id``, nulls last, and the
    first follows the last. The edited text ends with the beginning of the next
    document in place of its own last half. A null text is an empty one.

    Each partition takes a range of ids. The first document of the next range
    is its guest, so every text meets its successor in one shuffle.
    """
    spark = documents.sparkSession
    session.ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / parts for i in range(1, parts)]
    limits = documents.agg(F.percentile_approx("doc_id", steps, 20 * parts)).first()[0] if steps else None
    limits = spark.sparkContext.broadcast(np.unique(np.array(limits or [], np.int64)))

    def ranges(ids: pa.Array) -> np.ndarray:
        known = ids.fill_null(0).to_numpy(zero_copy_only=False)
        found = len(limits.value) - np.searchsorted(limits.value, known, side="left")
        return np.where(ids.is_null().to_numpy(zero_copy_only=False), len(limits.value), found)

    @arrow_udf("int")
    def own_range(ids: pa.Array) -> pa.Array:
        return pa.array(ranges(ids).astype(np.int32))

    heads = documents.select(own_range("doc_id").alias("part"), "doc_id").groupBy("part").agg(F.max("doc_id").alias("head")).orderBy("part").collect()
    visits = spark.sparkContext.broadcast({row.head: heads[i - 1].part for i, row in enumerate(heads)})

    @arrow_udf("array<struct<part:int,guest:boolean>>")
    def places(ids: pa.Array) -> pa.Array:
        found = [[{"part": part, "guest": False}] + ([{"part": visits.value[i], "guest": True}] if i in visits.value else [])
                 for i, part in zip(ids.to_pylist(), ranges(ids).tolist())]
        return pa.array(found, pa.list_(pa.struct([("part", pa.int32()), ("guest", pa.bool_())])))

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(places("doc_id")).alias("place"))
    texts = texts.select("doc_id", "text", "place.guest", "place.part").repartitionById(parts, F.col("part"))
    return texts.sortWithinPartitions("guest", F.col("doc_id").desc_nulls_last(), F.xxhash64("text")).select("doc_id", "text", "guest").mapInArrow(_along, COLUMNS)


def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with a digest of the latter."""
    return compare_with_next(read_table(spark, tables_dir, "documents"))
