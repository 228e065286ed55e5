"""Packing documents into fixed-length training sequences, in order, with little padding.

Sequences end where a document or a sentence ends, or, at a higher price, inside a
sentence. Dynamic programming picks the ends that minimise padding plus penalties. As
every sequence costs the same length, the best predecessor of an end is the
cheapest one within reach, which a monotone queue yields in constant time.
"""

from __future__ import annotations

import json
import re
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlens.llm.tokens import byte_alphabet, default_tokenizer

SEQUENCE_TOKENS = 1024
SENTENCE_CUT = 4.0
HARD_CUT = 16.0
HARD_CUT_EVERY = 16
END_OF_DOCUMENT = 0
SLICE_TOKENS = 1 << 20

#: How byte-level BPE vocabularies of this family split text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The fast encoder gives up on white space of about a million characters.
LONG_SPACE_CHARS = 100_000
LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE_CHARS}}}")


@lru_cache(maxsize=2)
def load_encoding(definition: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer, and a flag for each id that ends a sentence."""
    parsed, alphabet = json.loads(definition), byte_alphabet()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    ends = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
    ends[[i for token, i in ranks.items() if token.strip()[-1:] in (b".", b"!", b"?") or b"\n" in token]] = True
    return tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special), ends


@lru_cache(maxsize=2)
def load_patient_encoder(definition: str) -> Tokenizer:
    """A slower encoder with the same result, which copes with any text."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def best_cuts(ends: np.ndarray, penalties: np.ndarray, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The cheapest ends of sequences of up to ``size`` tokens, the last of ``ends`` among them.

    ``ends`` are the allowed positions, sorted, from above 0, with gaps of at
    most ``size``.
    """
    places, costs, previous = [0, *ends.tolist()], [0.0], [0]
    queue = deque([0])
    for j, penalty in enumerate(penalties.tolist(), 1):
        reach = places[j] - size
        while places[queue[0]] < reach:
            queue.popleft()
        best = queue[0]
        cost = costs[best] + size + penalty
        previous.append(best)
        costs.append(cost)
        while queue and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = previous[j]
    return np.array(cuts[::-1], np.int64)


def _allowed_ends(ids: np.ndarray, closes: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sequences may end, with penalties: documents, sentences, and every few tokens inside a longer sentence."""
    penalties = np.full(len(ids), np.inf)
    penalties[HARD_CUT_EVERY - 1 :: HARD_CUT_EVERY] = HARD_CUT
    penalties[sentence_ends[ids]] = SENTENCE_CUT
    penalties[closes] = 0.0
    ends = np.flatnonzero(penalties < np.inf)
    return ends + 1, penalties[ends]


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents, placed in sequences of at most ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each
    document's tokens are followed by id 0; a null text counts as empty and is
    that id alone. Comes back as doc_id, start (its tokens before the piece), ids
    (the piece's tokens as little-endian 32-bit numbers), doc_tokens, sequence_id
    and offset. Documents keep the order in which a task reads them, and every
    task ends its own last sequence. A repeated row is packed each time.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()

    def pack(batches):
        encoding, sentence_ends = load_encoding(definition)
        specials = list(encoding.special_tokens_set)

        def encode(text: str) -> list[int]:
            if len(text) > LONG_SPACE_CHARS and LONG_SPACE.search(text):
                return load_patient_encoder(definition).encode(text, add_special_tokens=False).ids
            if any(s in text for s in specials):
                return encoding.encode(text, allowed_special="all")
            return encoding.encode_ordinary(text)

        sequence = TaskContext.get().partitionId() << 33
        waiting: list[list] = []  # documents not yet packed: id, tokens, tokens already placed

        def placed(final: bool):
            nonlocal sequence, waiting
            sizes = np.array([len(ids) - start for _, ids, start in waiting])
            stops = np.cumsum(sizes)
            stream = np.concatenate([ids[start:] for _, ids, start in waiting])
            cuts = best_cuts(*_allowed_ends(stream, stops - 1, sentence_ends), size)
            if not final:
                cuts = cuts[:-1]  # the last sequence may still be filled
            done = int(cuts[-1]) if len(cuts) else 0
            edges = np.unique(np.concatenate([[0], cuts, stops[stops < done]]))
            low, high = edges[:-1], edges[1:]
            owner = np.searchsorted(stops, low, side="right")
            inside = np.searchsorted(cuts, low, side="right")
            begins = np.append(0, cuts)[inside]
            shift = np.array([start for _, _, start in waiting]) - (stops - sizes)
            raw = stream[:done].astype("<u4").tobytes()
            yield pa.record_batch(
                {
                    "doc_id": pa.array([waiting[d][0] for d in owner], pa.int64()),
                    "start": pa.array((low + shift[owner]).astype(np.int64)),
                    "ids": pa.array([raw[4 * a : 4 * b] for a, b in zip(low.tolist(), high.tolist())], pa.binary()),
                    "doc_tokens": pa.array([len(waiting[d][1]) for d in owner], pa.int64()),
                    "sequence_id": pa.array(sequence + inside.astype(np.int64)),
                    "offset": pa.array((low - begins).astype(np.int64)),
                }
            )
            sequence += len(cuts)
            left = int(np.searchsorted(stops, done, side="right"))
            waiting = waiting[left:]
            if waiting:
                waiting[0][2] = int(done + shift[left])

        held = 0
        for rows in batches:
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                ids = encode(text or "")
                waiting.append([doc_id, np.array([*ids, END_OF_DOCUMENT], np.uint32), 0])
                held += len(ids) + 1
                if held >= SLICE_TOKENS:
                    yield from placed(final=False)
                    held = sum(len(ids) - start for _, ids, start in waiting)
        if waiting:
            yield from placed(final=True)

    schema = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each piece with a checksum of its tokens."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
