"""Near-duplicates by SimHash: fingerprints of 64 bits, linked where three bits or fewer differ.

Each bit of a fingerprint is the majority of that bit over the hashes of all three-word shingles.
Fingerprints that differ in three bits differ in three bytes at most, so at least five of their
eight bytes are equal, each in its place. An index by bytes in their places finds such pairs. A list
for one byte would hold every 256th fingerprint, so the lists are kept for three places at a time:
any five places include three of the first four or three of the last four. Within a list, the
equal bytes of each pair are counted, pairs with fewer than five are dropped, and the others are verified bit by bit.

A list can grow long if very many versions of one text exist. Its fingerprints are linked without
comparing pairs: two differ in three bits or fewer exactly if some number differs in one bit or fewer
from one of them and in two or fewer from the other. All fingerprints around such a number belong together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landgrid import session
from landgrid.llm.storage import stored
from landgrid.operators.components import connected_components
from landgrid.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 3
LEAST_EQUAL_BYTES = 8 - MOST_BITS

#: Lists of more fingerprints than this are linked through numbers around them instead of pair by pair.
LONG_LIST = 4096

#: Byte places of which two fingerprints with five equal bytes share all three at least once.
INDEXED_PLACES = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]

_DIGESTS = 1 << 16


def fingerprint(text: str | None) -> int:
    """The SimHash of a text as a signed 64-bit number; zero without words.

    Letters A to Z are lower-cased and words end at ASCII white space. Repeated shingles count each
    time. A text of one or two words has one shingle of all its words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts, ends = (ends - lengths + 1), ends[min(SHINGLE_WORDS, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _DIGESTS):
        spans = zip(starts[at: at + _DIGESTS].tolist(), ends[at: at + _DIGESTS].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([fingerprint(text.as_py()) for text in batch.column("text")], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])


def _flips(most: int) -> np.ndarray:
    """All numbers of up to ``most`` set bits."""
    bits = [1 << i for i in range(64)]
    return np.array([sum(chosen) for n in range(most + 1) for chosen in combinations(bits, n)], np.uint64).view(np.int64)


def _around(most: int):
    """Every number that differs in up to ``most`` bits from a fingerprint, with the fingerprint."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = _flips(most)
        for batch in batches:
            for at in range(0, len(batch), 256):
                found = batch.column(0).slice(at, 256).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array((found[:, None] ^ flips).ravel()), pa.array(np.repeat(found, len(flips)))], ["number", "fingerprint"])
    return spread


def _equal_bytes(a: Column, b: Column) -> Column:
    differ = a.bitwiseXOR(b)
    return sum((F.shiftrightunsigned(differ, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8))


def linked_fingerprints(fingerprints: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all fingerprints (one column of distinct longs) with three or fewer differing bits.

    Every pair is a true link. Links missing between members of long lists
    are replaced by a path of others.
    """
    name = fingerprints.columns[0]
    mask = lambda places: int(np.uint64(sum(255 << 8 * i for i in places)).view(np.int64))
    lists = F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col(name).bitwiseAND(F.lit(mask(places)))) for i, places in enumerate(INDEXED_PLACES)]))
    index = fingerprints.select(F.col(name).alias("fingerprint"), lists.alias("list"))
    sizes = stored(index.groupBy("list").agg(F.count("*").alias("n")).where("n > 1"), "index-sizes")

    short = stored(index.join(sizes.where(F.col("n") <= long_list).select("list"), "list"), "index")
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    near = (a < b) & (_equal_bytes(a, b) >= LEAST_EQUAL_BYTES) & (F.bit_count(a.bitwiseXOR(b)) <= MOST_BITS)
    pairs = short.alias("a").join(short.alias("b"), (F.col("a.list") == F.col("b.list")) & near).select(a.alias("a"), b.alias("b"))

    crowded = stored(index.join(sizes.where(F.col("n") > long_list).select("list"), "list").select("fingerprint").distinct(), "crowded")
    centres = crowded.mapInArrow(_around(1), "number long, fingerprint long").groupBy("number").agg(F.min("fingerprint").alias("b"))
    around = crowded.mapInArrow(_around(MOST_BITS - 1), "number long, fingerprint long").join(centres, "number")
    return pairs.unionByName(around.select(F.col("fingerprint").alias("a"), "b").where("a != b")).distinct()


def simhash_components(documents: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``documents`` (``doc_id``, ``text``).

    A component holds all documents that can be reached over links, and is named by its least ``doc_id``;
    that is null if all its ids are. Null, empty and blank texts have fingerprint zero and are linked like others.
    Repeated rows give repeated results, and an empty table none.
    """
    session.ship_package(documents.sparkSession)
    rows = stored(documents.select("doc_id", "text").mapInArrow(
        _fingerprints, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, fingerprint long"), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), long_list)).withColumnRenamed("node", "fingerprint")
    # Fingerprints are brought together before any document is, so a text with very many copies weighs no more than others.
    rooted = distinct.join(roots, "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(rooted.join(names, "root").select("fingerprint", "component_id"), "named-fingerprints")
    return rows.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def run_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every stored document."""
    return simhash_components(read_table(spark, tables_dir, "documents"))
