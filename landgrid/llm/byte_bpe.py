"""Byte-level BPE: texts to token ids and back, with the place of every token.

Byte-level vocabularies spell each of the 256 bytes as one printable
character. A text is cut into pieces by the vocabulary's split pattern, each
piece is spelled in those characters, and the ``tokenizers`` library merges
them. Words recur, so their ids are kept and looked up. A token may end inside
a character of several bytes; decoding therefore joins bytes before it reads
characters, and token places name the character a token begins in.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from landgrid import session
from landgrid.llm.text_arrays import text_blocks
from landgrid.sources.tables import read_table

PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_50k.json"

CACHED_WORDS = 400_000
LONGEST_CACHED = 64


def byte_characters() -> list[str]:
    """The character that spells each byte: itself where Latin-1 prints it, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordIds(dict):
    """Ids of ``" " + word``, as bytes of 32-bit numbers, computed on first use; memory is bounded."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(" " + word), np.int32).tobytes()
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """Ids of a whole text. The split pattern always cuts before a space that follows something else than white space."""
        if re.search(r"\s ", text):
            parts = re.split(r"(?<=\S) ", text)
        else:
            parts = text.split(" ")
        first = np.array(self.encode(parts[0]), np.int32).tobytes()
        return first + b"".join(map(self.__getitem__, parts[1:]))


class ByteBpe:
    """One vocabulary: ids of texts, and bytes of ids."""

    def __init__(self, vocabulary: str | bytes):
        tokenizer = Tokenizer.from_str(vocabulary)
        self.merge = tokenizer.model.tokenize
        spelled = byte_characters()
        self.spell = {b: c for b, c in enumerate(spelled)}
        back = {c: b for b, c in enumerate(spelled)}
        known = tokenizer.get_vocab(with_added_tokens=False)
        self.bytes = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            if all(c in back for c in token):
                self.bytes[i] = bytes(back[c] for c in token)
        self.sizes = np.array([len(b) for b in self.bytes])
        self.words = WordIds(self.encode)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in [text] if text[1:].isalpha() and text[0] == " " else PIECES.findall(text):
            ids += [t.id for t in self.merge(piece.encode().decode("latin-1").translate(self.spell))]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))

    def starts(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        """The character, counted in code points, that each token begins in."""
        ends = np.cumsum(self.sizes[ids])
        leading = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
        return np.cumsum(leading)[ends - self.sizes[ids]] - 1


_LOADED: dict[str, ByteBpe] = {}


def loaded(vocabulary: str) -> ByteBpe:
    """The vocabulary of this worker, read once."""
    if vocabulary not in _LOADED:
        _LOADED.clear()
        _LOADED[vocabulary] = ByteBpe(vocabulary)
    return _LOADED[vocabulary]


def _read(path: str) -> str:
    files, place = session.filesystem(path)
    with files.open_input_stream(place) as f:
        return f.read().decode()


def encode_texts(documents: DataFrame, vocabulary: str, places: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row; with ``places`` also ``starts``, the character each token begins in.

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers``
    library. Strings that look like special tokens are ordinary text. Null and
    empty texts have no ids.
    """
    spark = documents.sparkSession
    session.ship_package(spark)
    shared = spark.sparkContext.broadcast(_read(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                raw = [block.data[a:b].tobytes() for a, b in zip(block.starts, block.ends)]
                ids = [np.frombuffer(bpe.words.of_text(t.decode()), np.int32) if t else np.zeros(0, np.int32) for t in raw]
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                columns = [batch.column("doc_id").slice(block.first, len(block)), pa.ListArray.from_arrays(offsets, np.concatenate(ids))]
                if places:
                    starts = np.concatenate([bpe.starts(t, x) for t, x in zip(raw, ids)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(offsets, starts))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "starts"][: len(columns)])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>" + ", starts array<int>" * places)


def decoded(spark: SparkSession, vocabulary: str):
    """A column function from ids to the bytes they stand for, which may begin or end inside a character."""
    session.ship_package(spark)
    shared = spark.sparkContext.broadcast(_read(vocabulary))

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = loaded(shared.value)
        # One row at a time: Python numbers for a whole batch of ids would take many times its size.
        return pa.array([bpe.decode(x.values.to_pylist()) if x.is_valid else None for x in ids], pa.binary())

    return decode


def run_byte_bpe(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded(spark, vocabulary)("ids"), 256).alias("decoded_sha256"))
