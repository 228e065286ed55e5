"""Near-duplicate documents: an exact n-gram Jaccard join as a blocked sparse matrix product.

The incidence matrix has a row for each distinct document and a column for
each word n-gram. Multiplying it by its transpose gives every pair's overlap,
but most of that work is needless:

1. Two similar documents must share one of their rarest n-grams (the first
   ``size - ceil(threshold * size) + 1`` in an order common to all), so only
   rows that share such a column can meet. Corpus-wide frequencies, gathered
   for all documents, give that order; frequent passages come last in it.
2. Rows connected by such columns form small clusters. Each cluster's product
   is computed in blocks of rows and of columns, adding up overlap counts, and
   pairs whose sizes alone rule them out are discarded.
3. A block returns which rows it connects, not its pairs, so a group of
   thousands of near copies costs a row for each member and block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.components import connected_components
from playlens.llm.exchange import with_corpus_levels
from playlens.llm.store import saved
from playlens.llm.words import Words, mix, split_column

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
ROWS_PER_BLOCK = 128
COLUMNS_PER_BLOCK = 4096

_COLUMN_BYTES = 6
_DROPPED_BITS = np.uint64(64 - 8 * _COLUMN_BYTES)


def _incidence(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(column, document)`` of every distinct n-gram, ordered by document, then column; a shorter text has one, its whole sequence."""
    prints, at = words.windows(size)
    doc = np.searchsorted(words.first, at, side="right") - 1
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    doc = np.concatenate([doc, short]).astype(np.uint64)
    keys = np.concatenate([prints, words.sequences()[short]]) >> _DROPPED_BITS
    keys |= doc << np.uint64(8 * _COLUMN_BYTES)
    keys = np.unique(keys)
    return keys & np.uint64((1 << 8 * _COLUMN_BYTES) - 1), (keys >> np.uint64(8 * _COLUMN_BYTES)).astype(np.int64)


def _shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """A row for each document: its set's size and fingerprint, its rare shared columns, and its set if it has any."""

    def read(rows: pa.Table) -> list[tuple]:
        return [(*_incidence(words, size), len(words.first)) for _, words in split_column(rows["text"], lower=True)]

    def finish(rows: pa.Table, parts: list[tuple], own: np.ndarray, levels: np.ndarray) -> pa.Table:
        sizes, classes, rare, sets, seen = [], [], [], [], set()
        for column, doc, bounds in parts:
            level = levels[np.searchsorted(own, column)]
            cuts = np.searchsorted(doc, np.arange(bounds))
            sums = np.append(np.uint64(0), np.cumsum(mix(column + np.uint64(1))))[cuts]
            unique = np.append(0, np.cumsum(level == 0))[cuts]
            count, alone = np.diff(cuts), np.diff(unique)
            prefix = count + (-percent * count) // 100 + 1
            klass = mix(np.diff(sums) + count.astype(np.uint64)).view(np.int64)
            sizes.append(count)
            classes.append(klass)
            for d in range(len(count)):
                take = prefix[d] - alone[d] if count[d] else 0
                if take <= 0 or klass[d] in seen:
                    rare.append(None)
                    sets.append(None)
                    continue
                seen.add(klass[d])
                mine, how = column[cuts[d] : cuts[d + 1]], level[cuts[d] : cuts[d + 1]]
                shared = np.flatnonzero(how)
                rare.append(mine[shared[np.argsort(how[shared], kind="stable")[:take]]].view(np.int64))
                sets.append(mine.tobytes())
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_shingles": pa.array(np.concatenate(sizes).astype(np.int64)),
                "class": pa.array(np.concatenate(classes)),
                "rare": pa.array(rare, pa.list_(pa.int64())),
                "columns": pa.array(sets, pa.binary()),
            }
        )

    schema = "doc_id long, n_shingles long, class long, rare array<long>, columns binary"
    return with_corpus_levels(docs, read, finish, schema, _COLUMN_BYTES)


def overlap_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, added up over blocks of columns."""
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    columns, index, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(counts > 1) - 1
    shared = counts[index] > 1
    rows, index = rows[shared], rank[index[shared]]
    order = np.argsort(index, kind="stable")
    rows, index = rows[order], index[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(index[-1]) + 1 if len(index) else 0, COLUMNS_PER_BLOCK):
        part = slice(*np.searchsorted(index, [low, low + COLUMNS_PER_BLOCK]))
        block = np.zeros((len(sets), COLUMNS_PER_BLOCK), np.float32)
        block[rows[part], index[part] - low] = 1
        total += block @ block.T
    np.fill_diagonal(total, [len(x) for x in sets])
    return total.astype(np.int64)


def _link_blocks(percent: int):
    """Exact links among the rows of one pair of row blocks, as a star for each group that they connect."""

    def link(rows: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in rows["columns"]]
        sizes = np.array([len(x) for x in sets])
        possible = 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
        both = overlap_counts(sets)
        linked = possible & (100 * both >= percent * (np.add.outer(sizes, sizes) - both))
        np.fill_diagonal(linked, False)
        part, copies = rows["part"].to_numpy(), rows["copies"].to_numpy()
        counted = linked & (part[:, None] != part[None, :]) if part.min() != part.max() else linked
        root = np.full(len(sets), -1)
        for start in range(len(sets)):
            if root[start] < 0:
                front = np.array([start])
                while len(front):
                    root[front] = start
                    front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
        klass = rows["class"].to_numpy()
        return pa.table({"a": klass, "b": klass[root], "n_links": counted @ copies})

    return link


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Groups of documents connected by an n-gram Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. One row
    comes back for each row: ``doc_id``, ``n_shingles`` (distinct n-grams),
    ``component_id`` (the smallest doc_id that links lead to, its own included)
    and ``n_links`` (other rows within the threshold). Words are split at ASCII
    white space after lower-casing A-Z. A text of fewer than ``shingle_words``
    words has its whole sequence as its one n-gram; a null, empty or blank text
    has none and is linked with nothing. Repeated rows are linked with each
    other. A row without a doc_id takes part, and has no component_id if all
    that it is linked with lack one too.
    """
    sets = saved(_shingle_sets(docs, shingle_words, percent), "shingle-sets")
    classes = sets.where("n_shingles > 0").groupBy("class").agg(F.count("*").alias("copies"))
    rows = sets.where("rare is not null").groupBy("class").agg(
        F.first("rare").alias("rare"), F.first("columns").alias("columns"), F.first("n_shingles").alias("size")
    )

    # Sizes within the threshold lie in the same band or in neighbouring ones, so each row joins two.
    band = F.floor(F.log(F.col("size").cast("double")) / math.log(100 / percent) + 1e-9)
    shared = rows.select("class", band.alias("low"), F.explode("rare").alias("column")).select(
        "class", "column", F.explode(F.array("low", F.col("low") + 1)).alias("band")
    )
    centres = shared.groupBy("column", "band").agg(F.min("class").alias("centre"), F.count("*").alias("n")).where("n > 1")
    touching = shared.join(centres, ["column", "band"]).select(F.col("class").alias("a"), F.col("centre").alias("b")).distinct()
    clusters = connected_components(touching)

    parts = clusters.groupBy("component").agg(F.ceil(F.count("*") / ROWS_PER_BLOCK).cast("int").alias("parts"))
    members = (
        rows.join(clusters, rows["class"] == clusters["node"])
        .join(parts, "component")
        .join(classes, "class")
        .select("class", "columns", "copies", "component", "parts", F.pmod(F.xxhash64("class"), "parts").cast("int").alias("part"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "class", "columns", "copies", "component", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")
        )
    )
    found = saved(
        members.groupBy("component", "i", "j").applyInArrow(_link_blocks(percent), "a long, b long, n_links long"), "similar"
    )
    groups = connected_components(found)
    links = found.groupBy("a").agg(F.sum("n_links").alias("others"))

    grouped = (
        sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class")).alias("class"))
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .join(links.withColumnRenamed("a", "class"), "class", "left")
        .join(classes, "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")).where("component is not null")
    return grouped.join(smallest, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates: five-word shingles, Jaccard similarity of 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with one row left of each group that ``near_duplicates`` finds; all columns are kept.

    Rows are told apart by a hash of doc_id and text, which also picks the one
    that stays, so ids need not be unique. Documents without words stay.
    """
    marked = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("mark"))
    groups = near_duplicates(marked.select(F.col("mark").alias("doc_id"), "doc.text"), **limits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("mark"))
    return marked.join(kept, "mark", "left_semi").groupBy("mark").agg(F.first("doc").alias("doc")).select("doc.*")
