"""Removal of passages that occur elsewhere in the corpus, by parsing documents against all of it.

Each document is factored greedily, left to right, against every reference
block: a factor starts at a position whose next ``min_words`` words also
start somewhere else, and extends for as long as that stays true of the
positions that follow. A factor shorter than ``min_words`` cannot arise.
Since every position is looked up, also those inside the previous factor's
tail, a repeat that straddles two factors is found at their boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.exchange import with_corpus_levels
from playlens.llm.words import join_words, split_column

MIN_WORDS = 35


def parse_factors(repeats: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors as word ranges ``[start, end)``, from the sorted positions at which a repeated window starts."""
    if not len(repeats):
        return repeats, repeats
    breaks = np.flatnonzero(np.diff(repeats) > 1)
    return repeats[np.concatenate([[0], breaks + 1])], repeats[np.append(breaks, len(repeats) - 1)] + min_words


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the words that lie in a repeated run of ``min_words`` words.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. One row
    comes back for each row: ``doc_id``, ``kept_text`` (kept words joined by
    one space), ``n_words``, ``n_removed`` and ``factors``, the repeated word
    ranges ``[start, end)`` in order, which may overlap. Every copy of a repeat
    goes, also the first, and also when both lie in one document; a repeated
    row therefore loses all it can. A null text counts as empty and stays
    empty, and an empty table gives an empty result. Windows compare by 64-bit
    fingerprints.
    """

    def read(rows: pa.Table) -> list[tuple]:
        return [(*words.windows(min_words), words) for _, words in split_column(rows["text"])]

    def finish(rows: pa.Table, parts: list[tuple], own: np.ndarray, levels: np.ndarray) -> pa.Table:
        repeated = own[levels > 0]
        texts, counts, removed, starts, ends, cuts = [], [], [], [], [], [np.zeros(1, np.int64)]
        for prints, at, words in parts:
            if len(repeated):
                at = at[repeated[np.minimum(np.searchsorted(repeated, prints), len(repeated) - 1)] == prints]
            else:
                at = at[:0]
            doc = np.searchsorted(words.first, at, side="right") - 1
            begin, end = parse_factors(at + doc * (min_words + 1), min_words)  # apart, so that no factor spans two documents
            of = np.searchsorted(at + doc * (min_words + 1), begin)
            begin, end = begin - doc[of] * (min_words + 1), end - doc[of] * (min_words + 1)
            cover = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(cover, begin, 1)
            np.add.at(cover, end, -1)
            kept = np.cumsum(cover[:-1]) == 0
            total = np.append(0, np.cumsum(~kept))[words.first]
            texts.append(join_words(words, kept))
            counts.append(np.diff(words.first))
            removed.append(np.diff(total))
            starts.append(begin - words.first[doc[of]])
            ends.append(end - words.first[doc[of]])
            cuts.append(cuts[-1][-1] + np.searchsorted(doc[of], np.arange(1, len(words.first))))
        spans = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(x).astype(np.int32)) for x in (starts, ends)], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "kept_text": pa.chunked_array(texts),
                "n_words": pa.array(np.concatenate(counts).astype(np.int64)),
                "n_removed": pa.array(np.concatenate(removed).astype(np.int64)),
                "factors": pa.ListArray.from_arrays(pa.array(np.concatenate(cuts).astype(np.int32)), spans),
            }
        )

    schema = "doc_id long, kept_text string, n_words long, n_removed long, factors array<struct<start:int,end:int>>"
    return with_corpus_levels(docs, read, finish, schema)


def repeated_passage_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages of 35 words or more are gone, as a digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), F.size("factors").alias("n_factors")
    )
