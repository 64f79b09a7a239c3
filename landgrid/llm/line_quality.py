"""Quality rules: a conditional random field marks each line as content or boilerplate.

The lines of a text are a chain. Each line has a few measured features, and
neighbouring lines tend to have the same mark. Viterbi decoding finds the most
likely marks, and a text is kept if enough of its words stand in content lines.

The field is trained on labelled documents, whose lines carry the document's
quality label, and on joined ones, a good document before or behind a bad one,
which show it how marks change within a text. The likelihood of the whole chains
is maximised. A few fixed rules on word counts come before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from landgrid import session
from landgrid.llm.labels import labelled_sample
from landgrid.llm.storage import stored
from landgrid.llm.text_arrays import TextBlock, find_words, hash_spans, kgrams, mix, text_blocks
from landgrid.sources.tables import read_table

TRAINING_ROWS = 2000
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_CONTENT_SHARE = 0.5

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, content_words long, kept boolean")


def _bytes(characters: str) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[list(characters.encode())] = True
    return mask


IS_SYMBOL = _bytes("#*$%&|<>")
IS_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
IS_LOWER = _bytes("abcdefghijklmnopqrstuvwxyz")
IS_DIGIT = _bytes("0123456789")
IS_MARK = _bytes("!?=_~^{}\\/@+")
IS_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


@dataclass
class Measures:
    """Counts of each text of a block, and the features of each line that has a word."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    line_text: np.ndarray
    line_words: np.ndarray
    features: np.ndarray


def _repeats(key: np.ndarray) -> np.ndarray:
    """How often each item's key occurs."""
    _, inverse, count = np.unique(key, return_inverse=True, return_counts=True)
    return count[inverse]


def measure(block: TextBlock) -> Measures:
    data, words = block.data, find_words(block)
    hashes = hash_spans(data, words.starts, words.ends)
    chars = block.sums(IS_FIRST_BYTE[data], words.starts, words.ends)

    salt = lambda text: mix(text.astype(np.uint64) + np.uint64(1))
    windows, grams = kgrams(hashes, words.text, 3)
    repeated = np.zeros(len(hashes), bool)
    twice = windows[_repeats(grams ^ salt(words.text[windows])) > 1]
    for j in range(3):
        repeated[twice + j] = True

    breaks = np.flatnonzero(data == 0x0A)
    starts, ends = np.sort(np.concatenate((block.starts, breaks + 1))), np.sort(np.concatenate((breaks, block.ends)))
    line = np.searchsorted(starts, words.starts, side="right") - 1
    full, first, count = np.unique(line, return_index=True, return_counts=True)
    starts, ends, text = starts[full], ends[full], words.text[first]
    key = hash_spans(data, starts, ends) ^ salt(text)
    copies = _repeats(key)
    _, original = np.unique(key, return_index=True)
    again = np.ones(len(key), bool)
    again[original] = False

    share = lambda mask, whole: block.sums(mask[data], starts, ends) / np.maximum(whole, 1)
    size = ends - starts
    upper, lower = share(IS_UPPER, 1), share(IS_LOWER, 1)
    n_repeated = np.add.reduceat(repeated, first) if len(first) else np.zeros(0)
    features = np.column_stack((
        np.ones(len(full)),
        upper / np.maximum(upper + lower, 1),
        np.minimum(share(IS_SYMBOL, count), 1),
        np.minimum(5 * share(IS_MARK, size), 1),
        share(IS_DIGIT, size),
        copies > 1,
        n_repeated / np.maximum(count, 1),
        count < 4,
    )).astype(float)
    per_text = lambda values, owner: np.bincount(owner, values, len(block)).astype(np.int64)
    return Measures(words.count, per_text(chars, words.text), block.counts(IS_SYMBOL[data]), per_text(again, text),
                    per_text(repeated, words.text), text, count, features)


@dataclass
class LineModel:
    """Weights for "this line is content", and the score of each pair of neighbouring marks (0 boilerplate, 1 content)."""

    weights: np.ndarray
    pairs: np.ndarray


def _steps(text: np.ndarray) -> Iterator[np.ndarray]:
    """Indices of the first lines of all chains, then of the second lines, and so on, always in chain order."""
    heads = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1]))) if len(text) else np.zeros(0, int)
    sizes = np.diff(np.concatenate((heads, [len(text)])))
    order = np.argsort(-sizes, kind="stable")
    heads, sizes = heads[order], sizes[order]
    for step in range(int(sizes[0]) if len(sizes) else 0):
        yield heads[: np.searchsorted(-sizes, -step, side="left")] + step


def viterbi(model: LineModel, features: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The most likely marks of all lines; ties are content."""
    own = features @ model.weights
    best, back = np.zeros((len(text), 2)), np.zeros((len(text), 2), np.int8)
    steps = list(_steps(text))
    for k, now in enumerate(steps):
        if k:
            paths = best[now - 1][:, :, None] + model.pairs
            back[now] = np.where(paths[:, 1] >= paths[:, 0], 1, 0)
            best[now] = paths.max(axis=1)
        best[now, 1] += own[now]
    marks = np.where(best[:, 1] >= best[:, 0], 1, 0)
    for now in reversed(steps[1:]):
        marks[now - 1] = back[now, marks[now]]
    return marks


def fit(features: np.ndarray, text: np.ndarray, marks: np.ndarray, rounds: int = 150, decay: float = 0.0001) -> LineModel:
    """Maximise the mean log-likelihood of marked chains; without lines, all weights are zero."""
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    if not len(text):
        return model
    steps, chains = list(_steps(text)), len(np.unique(text))
    inner = np.concatenate([now for now in steps[1:]] or [np.zeros(0, int)])
    seen = np.zeros((2, 2))
    np.add.at(seen, (marks[inner - 1], marks[inner]), 1)
    speed = [np.zeros_like(model.weights), np.zeros((2, 2))]
    for _ in range(rounds):
        own = np.column_stack((np.zeros(len(text)), features @ model.weights))
        ahead, behind = own.copy(), np.zeros((len(text), 2))
        for now in steps[1:]:
            ahead[now] += np.logaddexp.reduce(ahead[now - 1][:, :, None] + model.pairs, axis=1)
        for now in reversed(steps[1:]):
            behind[now - 1] = np.logaddexp.reduce(model.pairs + (own[now] + behind[now])[:, None, :], axis=2)
        whole = np.logaddexp.reduce(ahead + behind, axis=1)
        content = np.exp(ahead[:, 1] + behind[:, 1] - whole)
        joint = np.exp(ahead[inner - 1][:, :, None] + model.pairs + (own[inner] + behind[inner])[:, None, :] - whole[inner][:, None, None])
        slopes = [features.T @ (marks - content) / chains - decay * model.weights, (seen - joint.sum(axis=0)) / chains - decay * model.pairs]
        for values, slope, past in zip((model.weights, model.pairs), slopes, speed):
            past += slope**2
            values += 2 * slope / np.sqrt(past + 1e-8)
    return model


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            found = measure(block)
            edges = np.searchsorted(found.line_text, np.arange(len(block) + 1))
            rows = [found.features[a:b].ravel() for a, b in zip(edges[:-1], edges[1:])]
            marks = [batch.column(name).slice(block.first, len(block)) for name in ("label", "head")]
            yield pa.RecordBatch.from_arrays([*marks, pa.array(rows, pa.list_(pa.float64()))], ["label", "head", "features"])


def training_texts(sample: DataFrame) -> DataFrame:
    """``text``, ``label`` of its first ``head`` lines that have a word (the other lines have the other label).

    Every document of the sample stands alone, where ``head`` is null. Each of label 0 also stands
    behind one of label 1, and before another. Rows that share a ``doc_id`` count once.
    """
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")) - 1
    texts = stored(sample.groupBy("doc_id", "label").agg(F.min("text").alias("text")).withColumn("place", place), "line_sample")
    alone = texts.select("text", "label", F.lit(None).cast("int").alias("head"))
    good = texts.where("label = 1").select("place", F.col("text").alias("good"))
    n_good = good.count()
    if not n_good:
        return alone
    bad = texts.where("label = 0").select(F.col("text").alias("bad"), "place", F.explode(F.array(F.lit(0), F.lit(1))).alias("label"))
    both = bad.withColumn("place", (2 * F.col("place") + F.col("label")) % n_good).join(good, "place")
    first, second = (F.when(F.col("label") == mark, F.col("good")).otherwise(F.col("bad")) for mark in (1, 0))
    head = F.size(F.filter(F.split(first, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    return alone.unionByName(both.select(F.concat_ws("\n", first, second).alias("text"), "label", head.alias("head")))


def train_line_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LineModel:
    """A model of at most ``rows`` documents whose ``quality`` is known (1: content, 0: boilerplate)."""
    session.ship_package(documents.sparkSession)
    texts = training_texts(labelled_sample(documents, labels, "quality", rows))
    found = texts.mapInArrow(_lines, "label int, head int, features array<double>").toArrow()
    width = measure(next(text_blocks(pa.array(["a"])))).features.shape[1]
    lines, marks = [np.zeros((0, width))], [np.zeros(0, int)]
    for label, head, features in zip(*(found[name].to_pylist() for name in ("label", "head", "features"))):
        lines.append(np.asarray(features, float).reshape(-1, width))
        at = np.arange(len(lines[-1]))
        marks.append(np.where(at < (len(at) if head is None else head), label, 1 - label))
    chain = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
    return fit(np.concatenate(lines), chain, np.concatenate(marks))


def quality_of(model: LineModel):
    """A column function from a text to its counts and verdict (the fields of ``RESULT``)."""

    @arrow_udf(RESULT)
    def quality(text: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(text):
            m = measure(block)
            marks = viterbi(model, m.features, m.line_text)
            content = np.bincount(m.line_text, m.line_words * marks, len(block)).astype(np.int64)
            failed = (m.n_words < LEAST_WORDS) | (100 * m.n_repeat_words > MOST_REPEATED_PERCENT * m.n_words)
            kept = ~failed & (content >= LEAST_CONTENT_SHARE * m.n_words)
            parts.append((m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, failed, content, kept))
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5 + [np.zeros(0, bool), np.zeros(0, np.int64), np.zeros(0, bool)]
        return pa.StructArray.from_arrays([pa.array(x) for x in columns], [x.split()[0] for x in RESULT.split(", ")])

    return quality.asNondeterministic()


def line_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the counts behind the rules, and whether each document is kept.

    A text fails the fixed rules with fewer than 50 words, or if over half of
    its words lie in three-word windows that occur twice; null and empty texts
    fail them. Without usable labels the field has no opinion and keeps what
    the rules keep.
    """
    quality = quality_of(train_line_model(documents, labels))
    return documents.select("doc_id", quality("text").alias("quality")).select("doc_id", "quality.*")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``line_quality`` keeps."""
    return documents.where(quality_of(train_line_model(documents, labels))("text")["kept"])


def run_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict of every document."""
    return line_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
