"""How often each fingerprint occurs in a whole corpus, told back to the documents that hold it.

Documents are dealt to reference blocks by a hash of their content. Each
block sends its distinct fingerprints, sorted and packed by hash range; one
task for each range counts them over all blocks; the counts return in the
order in which they were sent. A fingerprint thus moves once, as a few bytes
and not as a row, and a passage that a third of all documents share moves
once for each block that holds it.

Everything sent depends only on which rows a block holds, never on their
order, so a task that is run again after a lost executor sends the same.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS_PER_PARTITION = 4
FINGERPRINT_BYTES = 8


def _pack(values: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(packed: bytes, width: int) -> np.ndarray:
    short = np.frombuffer(packed, np.uint8).reshape(-1, width)
    full = np.zeros((len(short), 8), np.uint8)
    full[:, :width] = short
    return full.view(np.uint64).ravel()


def with_corpus_levels(
    docs: DataFrame,
    read: Callable[[pa.Table], list[tuple]],
    finish: Callable[[pa.Table, list[tuple], np.ndarray, np.ndarray], pa.Table],
    schema: str,
    width: int = FINGERPRINT_BYTES,
) -> DataFrame:
    """Run ``finish`` on every block of ``docs`` (doc_id, text), with its fingerprints' frequencies.

    ``read`` splits a block's rows into parts, tuples that start with their
    fingerprints, repeats included, below ``2**(8 * width)``. ``finish`` gets the
    rows, their parts, the sorted distinct fingerprints, and for each its level: 0 when it occurs once in the whole
    corpus, else the whole part of the binary logarithm of its count, where a
    block counts twice at most.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (partitions - 1).bit_length())
    shift = np.uint64(8 * width - bits)
    blocked = docs.select(
        "doc_id",
        "text",
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS_PER_PARTITION * partitions)).cast("int").alias("block"),
    )

    def send(rows: pa.Table) -> pa.Table:
        own, counts = np.unique(np.concatenate([part[0] for part in read(rows)]), return_counts=True)
        cuts = np.searchsorted(own >> shift, np.arange((1 << bits) + 1, dtype=np.uint64))
        full = np.flatnonzero(np.diff(cuts))
        return pa.table(
            {
                "block": pa.array(np.full(len(full), rows["block"][0].as_py(), np.int32)),
                "bucket": pa.array(full.astype(np.int32)),
                "prints": pa.array([_pack(own[cuts[b] : cuts[b + 1]], width) for b in full], pa.binary()),
                "repeated": pa.array([np.packbits(counts[cuts[b] : cuts[b + 1]] > 1).tobytes() for b in full], pa.binary()),
            }
        )

    def count(rows: pa.Table) -> pa.Table:
        prints = [_unpack(x.as_py(), width) for x in rows["prints"]]
        weights = [1 + np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(p)) for x, p in zip(rows["repeated"], prints)]
        order = np.argsort(everything := np.concatenate(prints))
        ordered = everything[order]
        heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        totals = np.add.reduceat(np.concatenate(weights)[order].astype(np.int64), heads)
        levels = np.empty(len(order), np.uint8)
        levels[order] = np.repeat(np.log2(totals).astype(np.uint8), np.diff(np.append(heads, len(order))))
        ends = np.cumsum([len(p) for p in prints])
        return pa.table(
            {
                "block": rows["block"],
                "bucket": rows["bucket"],
                "levels": pa.array([levels[e - len(p) : e].tobytes() for e, p in zip(ends, prints)], pa.binary()),
            }
        )

    def close(rows: pa.Table, replies: pa.Table) -> pa.Table:
        parts = read(rows)
        own = np.unique(np.concatenate([part[0] for part in parts]))
        order = np.argsort(replies["bucket"].to_numpy())
        told = replies["levels"].to_pylist()
        return finish(rows, parts, own, np.frombuffer(b"".join(told[i] for i in order), np.uint8))

    sent = blocked.groupBy("block").applyInArrow(send, "block int, bucket int, prints binary, repeated binary")
    replies = sent.groupBy("bucket").applyInArrow(count, "block int, bucket int, levels binary")
    return blocked.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(close, schema)
