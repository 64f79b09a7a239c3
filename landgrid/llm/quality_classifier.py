"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Features are words, pairs of words, and pairs of word shapes ("Und" is ``Aa``,
"the***" is ``a*``), hashed into a fixed number of weights. A text's features
weigh the same in total however long it is, so a score is one sparse dot
product. Updates keep a rate per weight and leave rare features at zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from landgrid import session
from landgrid.llm.labels import labelled_sample
from landgrid.llm.text_arrays import IS_WORD, TextBlock, find_words, hash_spans, kgrams, mix, text_blocks
from landgrid.sources.tables import read_table

TRAINING_ROWS = 6000
LEARNERS = 6
PASSES = 3
WEIGHT_BITS = 18
RATE, SMOOTHING, L1, L2 = 1.0, 1e-3, 2e-3, 1e-3

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("A"): ord("Z") + 1] = ord("A")
_SHAPE[ord("a"): ord("z") + 1] = ord("a")
_SHAPE[ord("0"): ord("9") + 1] = ord("0")
_SHAPE[128:] = ord("a")


def ngram_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Weight index and text of every feature, repeated as often as it occurs, in text order."""
    words = find_words(block)
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = hash_spans(block.data, words.starts, words.ends)
    shape = _SHAPE[block.data]
    turns = IS_WORD[block.data]
    turns[1:] &= shape[1:] != shape[:-1]
    turns[words.starts] = True
    seen = np.concatenate(([0], np.cumsum(turns)))
    shapes = hash_spans(shape[turns], seen[words.starts], seen[words.ends])
    pair, pairs = kgrams(hashes, words.text, 2)
    pairs = np.where(hashes[pair] == hashes[pair + 1], np.uint64(1), pairs)
    _, forms = kgrams(shapes, words.text, 2)
    every = [(hashes, words.text, 1), (pairs, words.text[pair], 2), (shapes, words.text, 3), (forms, words.text[pair], 4)]
    index = np.concatenate([mix(h ^ mix(np.array([kind], np.uint64))) >> np.uint64(64 - WEIGHT_BITS) for h, _, kind in every])
    text = np.concatenate([t for _, t, _ in every])
    order = np.argsort(text, kind="stable")
    return index[order].astype(np.int64), text[order]


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One learner: passes over its documents in order of the hash of their ids."""
    rows = []
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            index, text = ngram_features(block)
            edges = np.searchsorted(text, np.arange(len(block) + 1))
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                found, count = np.unique(index[a:b], return_counts=True)
                rows.append((batch.column("place")[block.first + i].as_py(), batch.column("label")[block.first + i].as_py(), found, count / max(b - a, 1)))
    rows.sort(key=lambda r: r[0])
    z, n = np.zeros((1 << WEIGHT_BITS) + 1), np.zeros((1 << WEIGHT_BITS) + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= L1, 0.0, (np.sign(z[at]) * L1 - z[at]) / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2))

    for _ in range(PASSES):
        for _, label, index, value in rows:
            at, x = np.append(index, 1 << WEIGHT_BITS), np.append(value, 0.1)
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / RATE * w
            n[at] += slope**2
    learnt = weights(np.arange(len(z))).astype(np.float32)
    yield pa.RecordBatch.from_arrays([pa.array([learnt.tobytes()], pa.binary())], ["weights"])


def train_quality_classifier(documents: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = TRAINING_ROWS) -> np.ndarray:
    """The mean weights of learners that share at most ``rows`` documents; the last weight is the constant.

    Without labelled documents all weights are zero, and every score is 0.5.
    """
    session.ship_package(documents.sparkSession)
    sample = labelled_sample(documents, labels, "quality", rows, usable)
    sample = sample.select("text", "label", F.xxhash64("doc_id").alias("place"))

    found = sample.groupBy(F.pmod("place", F.lit(LEARNERS))).applyInArrow(
        lambda table: pa.Table.from_batches(_learn(iter(table.to_batches()))), "weights binary").collect()
    learnt = sorted((r.weights for r in found))
    return np.mean([np.frombuffer(w, np.float32) for w in learnt], axis=0) if learnt else np.zeros((1 << WEIGHT_BITS) + 1, np.float32)


def quality_score(spark: SparkSession, weights: np.ndarray):
    """A column function from a text to its score; null and empty texts get the constant's."""
    shared = spark.sparkContext.broadcast(weights)

    @arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        w, scores = shared.value, [np.zeros(0)]
        for block in text_blocks(text):
            index, owner = ngram_features(block)
            total = np.bincount(owner, w[index], len(block)) / np.maximum(np.bincount(owner, minlength=len(block)), 1)
            scores.append(1 / (1 + np.exp(-np.clip(total + 0.1 * w[-1], -30, 30))))
        return pa.array(np.concatenate(scores))

    return score.asNondeterministic()


def fold(doc_id: str, folds: int) -> Column:
    """The part of the documents that an id belongs to, by its CRC-32 as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(-1))


def run_quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a third of the documents is never trained on."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    score = quality_score(spark, train_quality_classifier(documents, labels, fold("doc_id", 3) != 1))
    scored = documents.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
