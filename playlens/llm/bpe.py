"""BPE encoding that does each recurring stretch of text once, and decoding.

A rolling hash over the last few bytes decides where texts are cut, so equal
passages are cut alike wherever they stand, and most chunks have been met in an
earlier document. A cut may fall inside a word, where the encodings of both chunks are
wrong. Such a join is repaired by encoding anew what lies around it, up to the
white space on either side: there, the encoding of a whole text agrees with those of
its parts. A word with several cuts is encoded as one.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlens.llm.words import _BYTE_BASE, _VALUES, Words, _range_sums, mix, split_column

TOKENIZER_FILE = "word_bpe_49k.json"
#: Mean length of a chunk. Single words and pairs of short ones recur in all texts, longer stretches only in copies.
CHUNK_BYTES = 4
HASHED_BYTES = 4
MOST_CHUNKS = 1_000_000
SLICE_TOKENS = 1 << 18

_ROLL = np.uint64(0x9E3779B97F4A7C15)


def chunk_bounds(words: Words, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """The first word of each stretch to encode: chunks between cuts, and each word that a cut falls into."""
    n = len(words.starts)
    rolled, reach = mix(_VALUES[words.data]), 1
    while reach < HASHED_BYTES:
        rolled[reach:] = rolled[reach:] + rolled[:-reach] * _ROLL
        reach *= 2
    cuts = np.flatnonzero(mix(rolled) % np.uint64(chunk_bytes) == 0) + 1
    word = np.searchsorted(words.starts, cuts, side="right") - 1  # the last word that starts at a cut or before it
    inside = (word >= 0) & (cuts > words.starts[word]) & (cuts < words.ends[word])
    begins = np.zeros(n + 1, bool)
    begins[words.first] = True
    begins[word[inside]] = begins[word[inside] + 1] = True
    begins[np.where(cuts > words.starts[word], word + 1, word)[~inside]] = True
    return np.flatnonzero(begins[:n])


class ChunkEncoder:
    """Encodes stretches of text, each of them once while it is remembered."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        one, other, both = (x.ids for x in self._encode(["a", "b", "a \n\tb"]))
        if both != one + other:
            raise ValueError("this tokenizer's encoding depends on white space between words")
        self._forget()

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _forget(self) -> None:
        self.met, self.at = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.begins, self.ids = np.zeros(1, np.int64), np.empty(0, np.uint32)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents in a row, and where each document's begin."""
        if len(self.met) > MOST_CHUNKS:
            self._forget()
        heads = chunk_bounds(words)
        if not len(heads):
            return np.empty(0, np.uint32), np.zeros(len(words.first), np.int64)
        low, high = words.starts[heads], words.ends[np.append(heads[1:], len(words.ends)) - 1]
        prints, where, chunk = np.unique(mix(_range_sums(_VALUES[words.data], low, high, _BYTE_BASE)), return_index=True, return_inverse=True)
        place = np.searchsorted(self.met, prints)
        new = np.append(self.met, np.uint64(0))[place] != prints
        new |= place == len(self.met)
        if new.any():
            raw = words.data.tobytes()
            spans = zip(low[where[new]].tolist(), high[where[new]].tolist())
            encoded = [x.ids for x in self._encode([raw[a:b].decode() for a, b in spans])]
            self.at = np.insert(self.at, place[new], len(self.begins) - 1 + np.arange(len(encoded)))
            self.met = np.insert(self.met, place[new], prints[new])
            self.begins = np.append(self.begins, self.begins[-1] + np.cumsum([len(x) for x in encoded]))
            self.ids = np.append(self.ids, np.array([i for x in encoded for i in x], np.uint32))
        known = self.at[np.searchsorted(self.met, prints)][chunk]
        size = self.begins[known + 1] - self.begins[known]
        ends = np.append(0, np.cumsum(size))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begins[known] - ends[:-1], size)]
        return ids, ends[np.searchsorted(heads, words.first)]


@lru_cache(maxsize=2)
def chunk_encoder(definition: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
    return ChunkEncoder(definition)


def _definition(tokenizer: str | None) -> str:
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _decoded(library: Tokenizer, ids: np.ndarray, begins: np.ndarray) -> pa.Array:
    """The text of each document, a few at a time, as the library takes lists of Python numbers."""
    texts, low = [], 0
    while low < len(begins) - 1:
        high = max(low + 1, int(np.searchsorted(begins, begins[low] + SLICE_TOKENS, side="right")) - 1)
        part = [ids[a:b].tolist() for a, b in zip(begins[low:high], begins[low + 1 : high + 1])]
        texts.append(pa.array(library.decode_batch(part, skip_special_tokens=False), pa.string()))
        low = high
    return pa.concat_arrays(texts) if texts else pa.array([], pa.string())


def encode_documents(docs: DataFrame, tokenizer: str | None = None, decode: bool = False) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and ids, little-endian 32-bit numbers; other columns are ignored.

    ``tokenizer`` is the path of a BPE definition (.json) that the driver can read,
    of the kind that drops white space. Special tokens written in a text count as
    such, none is added. A null text counts as empty and has no ids. Rows are
    encoded one by one, so repeated rows get equal results. Chunks are
    recognised by 64-bit fingerprints; every task remembers its own. With
    ``decode``, a column ``decoded`` holds the text that the ids stand for, special tokens included.
    """
    definition = _definition(tokenizer)

    def encode(batches):
        encoder = chunk_encoder(definition)
        for rows in batches:
            for at, words in split_column(rows.column("text")):
                ids, begins = encoder.encode(words)
                offsets, data = pa.py_buffer((4 * begins).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))
                found = {
                    "doc_id": rows.column("doc_id").slice(at, len(begins) - 1),
                    "ids": pa.BinaryArray.from_buffers(pa.binary(), len(begins) - 1, [None, offsets, data]),
                }
                if decode:
                    found["decoded"] = _decoded(encoder.tokenizer, ids, begins)
                yield pa.record_batch(found)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary" + (", decoded string" if decode else ""))


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    found = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), decode=True)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
