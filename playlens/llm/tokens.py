"""Token counts without tokenizing every word anew: a byte-level BPE tokenizer compiled to transducers.

A first transducer reads characters by class (space, other white space, letter,
number, rest) and cuts a text where the tokenizer does. Its decisions depend on
a few neighbouring characters only, so it runs over a whole column at once.

A second one reads a piece byte by byte. Its states are prefixes; each knows the
last token of its encoding and how many were emitted. The encoding of a prefix
ends in the one token that goes with the encoding of what stands before it, so a
new state follows from earlier ones without running the merges again. Pieces met
before are looked up. The counts of a text's pieces add up by a prefix sum.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.words import _BYTE_BASE, _VALUES, _range_sums, mix

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
MOST_PIECES = 4_000_000
SLICE_CHARS = 1 << 20

#: Code points of Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACE, _WHITE, _LETTER, _NUMBER, _OTHER = range(5)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones as themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    classes = np.full(0x110000, _OTHER, np.uint8)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))[0]
        if kind in "LN":
            classes[c] = _LETTER if kind == "L" else _NUMBER
    classes[WHITE_SPACE] = _WHITE
    classes[32] = _SPACE
    return classes


def piece_starts(chars: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Flags the characters at which a piece starts; ``segments`` are the starts of texts, within ``chars``."""
    kind = character_classes()[chars]
    white = kind <= _WHITE
    first = np.zeros(len(chars) + 4, bool)
    first[segments] = True
    begins = first[: len(chars)].copy()
    group = np.where(white, _SPACE, kind)
    begins[1:] |= group[1:] != group[:-1]
    inner = np.flatnonzero(begins & ~white & ~first[: len(chars)])
    inner = inner[white[inner - 1]]
    starts = begins
    starts[inner[kind[inner - 1] == _SPACE]] = False  # a single space belongs to what follows it
    starts[inner - 1] = True
    ahead = np.concatenate([chars, np.zeros(4, chars.dtype)])
    quote = np.flatnonzero((chars == ord("'")) & starts)
    one, two = ahead[quote + 1], ahead[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~first[quote + 1]
    long = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & ~first[quote + 1] & ~first[quote + 2]
    for at, size in ((quote[short], 2), (quote[long], 3)):  # 's and the like are pieces of their own
        starts[at + 1] = False
        after = at + size
        starts[after[after < len(chars)]] = True
    return starts


class PieceTransducer:
    """Counts the tokens of one piece; a state is a prefix, a transition a byte, with the tokens emitted so far."""

    def __init__(self, model: dict, special: list[str]):
        alphabet = byte_alphabet()
        as_bytes = {token: bytes(alphabet[c] for c in token) for token in model["vocab"] if all(c in alphabet for c in token)}
        self.token = {b: model["vocab"][t] for t, b in as_bytes.items()}
        self.spelled = {i: b for b, i in self.token.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(as_bytes[a], as_bytes[b]): i for i, (a, b) in enumerate(merges)}
        self.special = {s.encode() for s in special}
        self.longest = max(map(len, self.token))
        self.fits: dict[int, bool] = {}
        self.met, self.met_counts = np.empty(0, np.uint64), np.empty(0, np.int32)

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens ends in exactly these two."""
        a, b = self.spelled[left], self.spelled[right]
        parts = [bytes([x]) for x in a + b]
        while len(parts) > 1:
            rank, i = min((self.rank.get(p, len(self.rank)), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == [a, b]

    def run(self, pieces: list[bytes]) -> list[int]:
        """Tokens of each piece. In sorted order, a piece starts in the state that it shares with the one before."""
        token, fits, longest = self.token.get, self.fits, self.longest
        counts, previous = [0] * len(pieces), b""
        last, emitted = [-1], [0]
        for k in sorted(range(len(pieces)), key=pieces.__getitem__):
            piece, shared = pieces[k], 0
            if piece in self.special:
                counts[k] = 1
                continue
            for x, y in zip(previous, piece):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :], emitted[shared + 1 :]
            for end in range(shared + 1, len(piece) + 1):
                for begin in range(max(0, end - longest), end):
                    found = token(piece[begin:end])
                    if found is None:
                        continue
                    if begin:
                        key = last[begin] << 20 | found
                        fit = fits.get(key)
                        if fit is None:
                            fit = fits[key] = self._adjacent(last[begin], found)
                        if not fit:
                            continue
                    last.append(found)
                    emitted.append(emitted[begin] + 1)
                    break
                else:
                    raise ValueError(f"the vocabulary has no token for {piece[end - 1 : end]!r}")
            counts[k], previous = emitted[-1], piece
        return counts

    def counts(self, prints: np.ndarray, spell) -> np.ndarray:
        """Tokens of pieces by fingerprint (sorted, distinct); ``spell`` gives the bytes of those not met before."""
        if len(self.met) > MOST_PIECES:
            self.met, self.met_counts = self.met[:0], self.met_counts[:0]
        at = np.searchsorted(self.met, prints)
        new = np.flatnonzero(np.append(self.met, np.uint64(0))[at] != prints) if len(self.met) else np.arange(len(prints))
        self.met_counts = np.insert(self.met_counts, at[new], self.run(spell(new)))
        self.met = np.insert(self.met, at[new], prints[new])
        return self.met_counts[np.searchsorted(self.met, prints)]


@lru_cache(maxsize=2)
def compiled(definition: str) -> PieceTransducer:
    parsed = json.loads(definition)
    return PieceTransducer(parsed["model"], [t["content"] for t in parsed["added_tokens"]])


def count_slice(texts: list[str], transducer: PieceTransducer) -> np.ndarray:
    """Tokens of each text."""
    joined = "".join(texts)
    data = np.frombuffer(joined.encode(), np.uint8)
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    if not len(chars):
        return np.zeros(len(texts), np.int64)
    segments, fixed = [bounds], []
    for special in (s.decode() for s in transducer.special):
        at = joined.find(special)
        while at >= 0:
            owner = np.searchsorted(bounds, at, side="right")
            if at + len(special) <= bounds[owner]:
                fixed.append((at, at + len(special)))
            at = joined.find(special, at + (len(special) if fixed and fixed[-1][0] == at else 1))
    segments = np.unique(np.concatenate([bounds, np.array(fixed, np.int64).ravel()]))
    starts = piece_starts(chars, segments)
    for low, high in fixed:
        starts[low + 1 : high] = False
    at = np.flatnonzero(starts)
    wide = 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
    place = np.append(0, np.cumsum(wide))
    begin, end = place[at], place[np.append(at[1:], len(chars))]
    prints = mix(_range_sums(_VALUES[data], begin, end, _BYTE_BASE))
    distinct, where, back = np.unique(prints, return_index=True, return_inverse=True)
    raw, begin, end = data.tobytes(), begin[where], end[where]
    counts = transducer.counts(distinct, lambda new: [raw[b:e] for b, e in zip(begin[new].tolist(), end[new].tolist())])
    total = np.append(0, np.cumsum(counts[back]))[np.searchsorted(at, bounds)]
    return np.diff(total)


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_bytes and n_tokens; other columns are ignored.

    ``tokenizer`` is the path of a byte-level BPE definition (.json) that the
    driver can read. Special tokens written in a text count as one token, none is
    added. A null text counts as empty and has no tokens. Rows are counted one by
    one, so repeated rows get equal results.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()

    def count(batches):
        transducer = compiled(definition)
        for rows in batches:
            texts, counts, low = [t or "" for t in rows.column("text").to_pylist()], [], 0
            ends = np.cumsum([len(t) for t in texts])
            while low < len(texts):
                done = ends[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(ends, done + SLICE_CHARS, side="right")))
                counts.append(count_slice(texts[low:high], transducer))
                low = high
            yield pa.record_batch(
                {"doc_id": rows.column("doc_id"), "n_bytes": rows.column("n_bytes"), "n_tokens": pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))}
            )

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens in every document, and which exceed a context of 512."""
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
