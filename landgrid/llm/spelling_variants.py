"""Words that are spelling variants of more frequent ones, found by comparing letter counts block by block.

One inserted or deleted letter moves a word's vector of letter counts by a squared distance of 1,
one replaced letter by 2. Matrix products of blocks of such vectors give the squared distances of all
words in two blocks at once; the few pairs at a distance of 1 or 2 are verified letter by letter.

A block holds the words of two adjacent lengths that begin, or end, with the same half: one edit
leaves the first or the last half of a word as it is. So a word is in four blocks, however many words there are.
A crowded block is cut into parts, and each two parts are compared in a tile of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landgrid import session
from landgrid.llm.storage import stored

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word counts as a variant of one that is this many times as frequent.
FREQUENCY_RATIO = 10

TILE_WORDS = 4096

#: A run of letters of the Latin-1 range, times and division sign included.
LETTERS = r"[A-Za-zÀ-ÿ]"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_COLUMNS = 64
_GRAM_ROWS, _GRAM_CELLS = 128, 1 << 22


def lower(text: Column) -> Column:
    """Lower-case A to Z and leave all other letters alone."""
    return F.translate(text, _UPPER, _LOWER)


def find_words(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` of every longest run of ``least_letters`` letters or more in ``documents`` (``doc_id``, ``text``)."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower(F.col("word")).alias("word"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, and the word each belongs to."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    return codes, np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by ``tile``, cut so that no tile is in two batches."""
    held = []
    whole = lambda parts: pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    for batch in (b for b in batches if len(b)):
        tile = batch.column("tile").to_numpy()
        cut = int(np.searchsorted(tile, tile[-1]))
        if held and (cut or held[-1].column("tile")[-1].as_py() != tile[0]):
            yield whole(held + [batch.slice(0, cut)] if cut else held)
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield whole(held)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one letter has to be inserted, deleted or replaced to turn ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return i < len(a) and a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def _close_counts(tile: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All two rows of one tile whose letter counts are at a squared distance of two or less."""
    edges = np.concatenate((np.flatnonzero(tile[1:] != tile[:-1]) + 1, [len(tile)]))
    length = (counts * counts).sum(axis=1)
    left, right, start = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while start < len(tile):  # small tiles go through one product together
        end = edges[np.searchsorted(edges, start + 1):][0] if edges[-1] > start + _GRAM_ROWS else edges[-1]
        end = max(end, edges[max(0, np.searchsorted(edges, start + _GRAM_ROWS, side="right") - 1)])
        step = max(1, _GRAM_CELLS // (end - start))
        for at in range(start, end, step):
            rows = slice(at, min(at + step, end))
            distance = length[rows, None] + length[start:end] - 2 * (counts[rows] @ counts[start:end].T)
            i, j = np.nonzero(distance <= 2)
            i, j = i + at, j + start
            same = (i < j) & (tile[i] == tile[j])
            left.append(i[same])
            right.append(j[same])
        start = end
    return np.concatenate(left), np.concatenate(right)


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every pair of near words that meet in a tile, in both directions."""
    for batch in _whole_tiles(batches):
        tile = batch.column("tile").to_numpy()
        again = np.concatenate(([False], tile[1:] == tile[:-1], [False]))
        batch = batch.filter(pa.array(again[1:] | again[:-1]))
        words, tile, part, length, at_end = batch.column("word"), *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("tile", "part", "length", "at_end"))
        codes, owner = _letters(words)
        counts = np.bincount(owner * _COLUMNS + codes % _COLUMNS, minlength=len(words) * _COLUMNS).reshape(-1, _COLUMNS)
        i, j = _close_counts(tile, counts.astype(np.float32 if counts.max(initial=0) < 256 else np.float64))
        # Two words may share several blocks; they count in that of the shorter one's length, and at the end only if they begin differently.
        letters = np.bincount(owner, minlength=len(words))
        mine = ((part[i] != part[j]) | (part[i] < 0)) & (np.minimum(letters[i], letters[j]) == length[i])
        i, j = i[mine], j[mine]
        halves = np.where(at_end[i], length[i] // 2, 0).tolist()
        pairs = zip(words.take(pa.array(i)).to_pylist(), words.take(pa.array(j)).to_pylist(), halves)
        near = np.fromiter((not (half and a[:half] == b[:half]) and one_edit_apart(a, b) for a, b, half in pairs), bool, len(i))
        i, j = i[near], j[near]
        i, j = pa.array(np.concatenate((i, j))), pa.array(np.concatenate((j, i)))
        yield pa.RecordBatch.from_arrays([words.take(i), words.take(j), batch.column("n").take(j)], ["word", "near", "near_n"])


def near_words(counted: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each two of the distinct words in ``counted`` (``word``, ``n``) that one edit separates."""
    session.ship_package(counted.sparkSession)
    length, half = F.length("word"), F.floor(F.col("length") / 2).cast("int")
    placed = counted.select("word", "n", F.explode(F.array(length, length - 1)).alias("length"))
    placed = placed.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("at_end"))
    kept = F.when(F.col("at_end"), F.col("word").substr(F.length("word") - half + 1, half)).otherwise(F.col("word").substr(F.lit(1), half))
    placed = placed.withColumn("block", F.xxhash64("length", "at_end", kept))

    crowded = placed.groupBy("block").agg(F.count("*").alias("size")).where(F.col("size") > tile_words)
    crowded = stored(crowded.select("block", F.ceil(F.col("size") / tile_words).cast("int").alias("parts")), "crowded-blocks")
    # A word of part p goes to the tiles of p with every part, its own included.
    part, other = F.coalesce(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), F.lit(0)), F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)"))
    tiles = placed.join(crowded, "block", "left").select("*", part.alias("own"), other.alias("other")).select(
        "word", "n", "length", "at_end", F.when(F.col("own") != F.col("other"), F.col("own")).otherwise(-1).alias("part"),
        F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(_near_pairs, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = FREQUENCY_RATIO,
                   tile_words: int = TILE_WORDS) -> DataFrame:
    """What each word is probably a variant of, from a table with one row for each occurrence of a ``word``.

    Words of fewer than ``least_letters`` letters or ``least_count`` occurrences, and nulls, are left out. Two
    words are near if one inserted, deleted or replaced letter separates them. The result has

    * ``word`` and ``n``, its occurrences;
    * ``form``, its most frequent near word (the first in code point order among equals), and ``form_n``, if
      that is at least ``ratio`` times as frequent; else null;
    * ``root``, the end of the chain of forms that starts at the word, or the word itself;
    * ``n_near``, the number of near words.
    """
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counted = stored(counted, "counted-words")
    nearest = near_words(counted, tile_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= F.col("n") * ratio
    forms = stored(counted.join(nearest, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")

    # Each form is `ratio` times as frequent as the one before, which bounds the length of a chain.
    links = forms.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    chains, most = links.select(F.col("root").alias("word"), F.col("next").alias("root")), forms.agg(F.max("form_n")).first()[0] or 0
    while most >= least_count * ratio**2:
        chains = chains.join(links, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        most //= ratio
    return forms.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
