"""Token ids in training order: binary shards of fixed-length sequences, shuffled for good.

Documents are tokenised and packed into sequences of equal length. A keyed
permutation of all sequence numbers says at which step of training each one is
read: a Feistel network permutes a range a little above the number of
sequences, and a number that lands outside is sent through again until it is
inside. So every sequence has its own slot, computed without a table or a
sort. Each shard holds one range of slots with a fixed number of bytes per
sequence, so training reads shards from front to back and resumes at any step
by a seek.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landgrid import session
from landgrid.llm.byte_bpe import PIECES
from landgrid.llm.text_arrays import mix, text_blocks
from landgrid.sources.tables import read_table

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 4096
KEY = 20240229
RANKS = "byte_bpe_50k.tiktoken"
ROUNDS = 4


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each index under a keyed permutation of ``range(size)``."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    slot, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = slot[outside] >> np.uint64(half), slot[outside] & low
        for turn in range(ROUNDS):
            left, right = right, left ^ (mix(right ^ mix(np.array([key * ROUNDS + turn], np.uint64))) & low)
        slot[outside] = (left << np.uint64(half)) | right
        outside = slot >= size
    return slot.astype(np.int64)


_LOADED: dict[str, tiktoken.Encoding] = {}


def _encoding(ranks: bytes, name: str) -> tiktoken.Encoding:
    """The vocabulary of this worker, read once."""
    if name not in _LOADED:
        known = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        _LOADED[name] = tiktoken.Encoding(name, pat_str=PIECES.pattern, mergeable_ranks=known, special_tokens={})
    return _LOADED[name]


def _sequences(batches: Iterator[pa.RecordBatch], encoding: tiktoken.Encoding, end_token: int, length: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Packed sequences of a task in order: the document each begins in, its own tokens, and ``length`` ids, padded by end tokens."""
    tokens, owners, waiting = [], [], 0
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for block in text_blocks(batch.column("text")):
            for i, (a, b) in enumerate(zip(block.starts, block.ends)):
                tokens.append(np.array([*encoding.encode_ordinary(block.data[a:b].tobytes().decode()), end_token], np.uint16))
                owners.append((waiting, ids[block.first + i]))
                waiting += len(tokens[-1])
                if waiting >= length:
                    line, cut = np.concatenate(tokens), waiting - waiting % length
                    starts = np.array([o[0] for o in owners])
                    for at in range(0, cut, length):
                        yield owners[int(np.searchsorted(starts, at, side="right")) - 1][1], length, line[at: at + length]
                    tokens, waiting = [line[cut:]], waiting - cut
                    owners = [(0, owners[-1][1])]
    if waiting:
        line = np.concatenate(tokens)
        yield owners[0][1], waiting, np.pad(line, (0, length - waiting), constant_values=end_token)


def write_training_order(documents: DataFrame, ranks: str, folder: str, key: int = KEY, length: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Write all sequences as 16-bit ids under ``folder``; one row per sequence says where it went.

    Documents follow each other within a task, each closed by the end token
    (the first id after the ranks); null and empty texts are an end token
    alone. The texts are tokenised twice, once to number the sequences and once
    to write them: that costs less than keeping all tokens in between. So
    ``documents`` must give the same rows in the same partitions both times, as
    stored tables do; a task that finds another number of sequences fails.
    Shards appear when the result is read, and reading it again writes the same
    bytes.
    """
    spark = documents.sparkSession
    session.ship_package(spark)
    files, place = session.filesystem(ranks)
    with files.open_input_stream(place) as f:
        content = f.read()
    shared, end_token = spark.sparkContext.broadcast(content), len(content.splitlines())
    if end_token > 0xFFFF:
        raise ValueError("16-bit shards hold vocabularies of up to 65,535 ranks")
    texts = documents.select("doc_id", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(shared.value, ranks).encode_ordinary
        n = sum(len(encode(text or "")) + 1 for batch in batches for text in batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([-(-n // length)])], ["part", "n"])

    counts = {r.part: r.n for r in texts.mapInArrow(count, "part long, n long").collect()}
    before, size = {}, 0
    for part in sorted(counts):
        before[part], size = size, size + counts[part]
    offsets = spark.sparkContext.broadcast(before)

    def place_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, pack, rows, n = TaskContext.get().partitionId(), zstandard.ZstdCompressor(level=1), [], 0
        found = _sequences(batches, _encoding(shared.value, ranks), end_token, length)
        while True:
            rows = [(doc, own, pack.compress(ids.astype("<u2").tobytes())) for _, (doc, own, ids) in zip(range(1000), found)]
            if not rows:
                break
            slots = permute(before_part(part) + n + np.arange(len(rows)), size, key)
            n += len(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows], pa.binary())],
                ["slot", "doc_id", "n_tokens", "ids"])
        if n != counts.get(part, 0):
            raise RuntimeError("the documents changed between numbering and writing their sequences")

    def before_part(part: int) -> int:
        return offsets.value.get(part, 0)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = session.filesystem(folder)
        files.create_dir(root)
        unpack, attempt = zstandard.ZstdDecompressor(), TaskContext.get().taskAttemptId()
        shard, out = None, None

        def close() -> None:
            if out is not None:
                out.close()
                files.move(f"{root}/.{shard:08d}-{attempt}", f"{root}/{shard:08d}.bin")

        for batch in batches:
            slots = batch.column("slot").to_numpy()
            for slot, ids in zip(slots.tolist(), batch.column("ids")):
                if slot // per_shard != shard:
                    close()
                    shard = slot // per_shard
                    out = files.open_output_stream(f"{root}/.{shard:08d}-{attempt}")
                out.write(unpack.decompress(ids.as_py()))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["slot", "doc_id", "n_tokens"]).columns, pa.array(slots // per_shard), pa.array(slots % per_shard * length * 2)],
                ["slot", "doc_id", "n_tokens", "shard", "offset"])
        close()

    shards = max(1, -(-size // per_shard))
    parts = min(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = texts.mapInArrow(place_sequences, "slot long, doc_id long, n_tokens long, ids binary")
    ranged = placed.repartitionById(parts, F.floor(F.floor(F.col("slot") / per_shard) * parts / shards).cast("int"))
    return ranged.sortWithinPartitions("slot").mapInArrow(write, "slot long, doc_id long, n_tokens long, shard long, offset long")


def read_sequences(folder: str, slot: int, count: int, length: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """The ids of ``count`` sequences from ``slot`` on, as a training process reads them."""
    files, root = session.filesystem(folder)
    while count > 0:
        with files.open_input_file(f"{root}/{slot // per_shard:08d}.bin") as f:
            f.seek(slot % per_shard * length * 2)
            n = min(count, per_shard - slot % per_shard)
            data = np.frombuffer(f.read(n * length * 2), "<u2").reshape(-1, length)
        if not len(data):
            return
        yield from data
        slot, count = slot + n, count - n


def run_training_order(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as training shards; the slot, shard and byte offset of every sequence."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    return write_training_order(read_table(spark, tables_dir, "documents"), ranks, session.work_dir(spark, "training-order"))
