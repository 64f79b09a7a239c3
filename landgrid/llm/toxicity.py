"""Toxicity: boosted trees over a few dense features of a text, with calibrated scores.

The lexicon is learnt: words and word beginnings that many toxic and hardly any
other labelled documents contain. Digits and signs that stand in for letters are
read as letters first. The features are how dense such words are and how close
to a second-person pronoun, and the rates of capitals, loud punctuation and
disguised words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from landgrid import session
from landgrid.llm.labels import labelled_sample
from landgrid.llm.quality_classifier import fold
from landgrid.llm.storage import stored
from landgrid.llm.text_arrays import TextBlock, Words, find_words, hash_spans, text_blocks
from landgrid.sources.tables import read_table

TRAINING_ROWS = 8000
TREES, DEPTH = 15, 3
LEAST_TOXIC_TEXTS = 8
LEAST_RATIO = 20.0
STEM_BYTES = (4, 5, 7)
NEAR_WORDS = 5

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes vosotros".split()

_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[ord("A"): ord("Z") + 1] += 32
for _sign, _letter in zip(b"013457@$!", b"oieastasi"):
    _LETTER[_sign] = _letter
_IS_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_IS_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_IS_LOUD = np.array([chr(b) in "!?" for b in range(256)])
_IS_EDGE = np.array([chr(b) in ".,;:!?()[]{}<>\"'*_|-" for b in range(256)])


def _stems(block: TextBlock) -> tuple[Words, list[np.ndarray], np.ndarray]:
    """For each stem length, a hash of every word's beginning, and last a hash of the whole word without punctuation around it.

    Words that differ only behind a common beginning are told apart by the last one.
    """
    words = find_words(block)
    letters = _LETTER[block.data]
    stems = [hash_spans(letters, words.starts, np.minimum(words.ends, words.starts + n)) for n in STEM_BYTES]
    return words, [*stems, hash_spans(letters, *_bare(block.data, words))], letters


def _bare(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends without the punctuation around it; a word of punctuation alone stays as it is."""
    edge = _IS_EDGE[data]
    core = np.flatnonzero(~edge)
    starts, ends = words.starts.copy(), words.ends.copy()
    dressed = np.flatnonzero(edge[starts] | edge[ends - 1])
    first, last = np.searchsorted(core, starts[dressed]), np.searchsorted(core, ends[dressed]) - 1
    some = first <= last
    starts[dressed[some]], ends[dressed[some]] = core[first[some]], core[last[some]] + 1
    return starts, ends


def _among(values: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Which values are in the sorted lexicon."""
    if not len(lexicon):
        return np.zeros(len(values), bool)
    return lexicon[np.minimum(np.searchsorted(lexicon, values), len(lexicon) - 1)] == values


def _distinct_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            words, stems, _ = _stems(block)
            label = np.array(batch.column("label").slice(block.first, len(block)).to_pylist(), np.int32)
            long = words.ends - words.starts >= STEM_BYTES[0]
            text, stem = np.tile(words.text[long], len(stems)), np.concatenate([s[long] for s in stems])
            order = np.lexsort((stem, text))
            text, stem = text[order], stem[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (stem[1:] != stem[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(stem[new].astype(np.int64)), pa.array(label[text[new]])], ["stem", "label"])


def learn_lexicon(sample: DataFrame) -> np.ndarray:
    """Hashes of all words and word beginnings that mark toxic texts of the sample.

    Each stands in ``LEAST_TOXIC_TEXTS`` of them or more, so the bounded sample bounds their number.
    """
    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return np.zeros(0, np.uint64)
    counts = sample.select("text", "label").mapInArrow(_distinct_stems, "stem long, label int").groupBy("stem").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    ratio = (F.col("toxic") / totals[1]) / ((F.col("other") + 0.5) / totals[0])
    found = counts.where((F.col("toxic") >= LEAST_TOXIC_TEXTS) & (ratio >= LEAST_RATIO))
    return np.sort(np.array([r.stem for r in found.collect()], np.int64).astype(np.uint64))


def toxicity_features(spark: SparkSession, lexicon: np.ndarray):
    """A column function from a text to its features, an array of doubles."""
    shared = spark.sparkContext.broadcast(lexicon)

    @arrow_udf("array<double>")
    def features(text: pa.Array) -> pa.Array:
        data = b" ".join(w.encode() for w in SECOND_PERSON)
        pronouns = next(_stems(b)[2] for b in text_blocks(pa.array([data.decode()])))
        spans = find_words(next(text_blocks(pa.array([data.decode()]))))
        pronouns = hash_spans(pronouns, spans.starts, spans.ends)
        rows = [np.zeros((0, 7))]
        for block in text_blocks(text):
            words, stems, letters = _stems(block)
            hit = np.zeros(len(words.starts), bool)
            for s in stems:
                hit |= _among(s, shared.value)
            you = np.isin(hash_spans(letters, words.starts, words.ends), pronouns)
            near = np.concatenate(([0], np.cumsum(you)))
            at = np.arange(len(you))
            first = words.first[words.text]
            close = near[np.minimum(at + NEAR_WORDS + 1, first + words.count[words.text])] > near[np.maximum(at - NEAR_WORDS, first)]
            letter = _IS_LETTER[block.data]
            plain = block.sums(letter, words.starts, words.ends)
            inner = block.sums(letter[:-1] & ~letter[1:], words.starts, np.maximum(words.ends - 1, words.starts)) if len(letter) else plain
            last = letter[words.ends - 1] if len(letter) else np.zeros(0, bool)
            disguised = (plain > 0) & (inner > 0) & last
            per_text = lambda x: np.bincount(words.text, x, len(block))
            n = np.maximum(words.count, 1)
            rows.append(np.column_stack((
                per_text(hit) / n, np.minimum(per_text(hit), 20), per_text(hit & close) / n,
                block.counts(_IS_UPPER[block.data]) / np.maximum(block.counts(letter), 1),
                block.counts(_IS_LOUD[block.data]) / n, per_text(disguised) / n, np.log1p(words.count))))
        values = np.concatenate(rows)
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())

    return features.asNondeterministic()


def score_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id`` and ``score`` of every row, learnt from at most ``rows`` labelled documents.

    Two thirds of them grow the trees, the others calibrate the score. Null and
    empty texts are scored like any other. If the labels do not show both
    kinds, every score is the one kind they show, or 0.5 without any.
    """
    spark = documents.sparkSession
    session.ship_package(spark)
    sample = stored(labelled_sample(documents, labels, "toxic", rows, usable), "labelled")
    features = toxicity_features(spark, learn_lexicon(sample))
    known = stored(sample.select(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)).alias("part"), F.col("label").cast("double"), features("text").alias("values")), "features")
    kinds = [{r.label for r in known.where(part).select("label").distinct().collect()} for part in ("part > 0", "part = 0")]
    if len(kinds[0]) < 2 or len(kinds[1]) < 2:
        every = kinds[0] | kinds[1]
        return documents.select("doc_id", F.lit(every.pop() if len(every) == 1 else 0.5).alias("score"))
    vectors = lambda df: df.withColumn("features", array_to_vector("values"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=5).fit(vectors(known.where("part > 0")).coalesce(1))
    levels = IsotonicRegression(featuresCol="probability", featureIndex=1, predictionCol="score").fit(trees.transform(vectors(known.where("part = 0"))))
    scored = trees.transform(vectors(documents.select("doc_id", features("text").alias("values"))))
    return levels.transform(scored).select("doc_id", F.greatest(F.least("score", F.lit(1.0)), F.lit(0.0)).alias("score"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the documents is never trained on."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_toxicity(documents, labels, fold("doc_id", 5) != 0)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
