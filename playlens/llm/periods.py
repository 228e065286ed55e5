"""Periodic runs: stretches of text that say the same few words again and again.

A run repeats its period three times or more, so every word in it occurs at
least three times. Words that are rarer within their segment can be in no run and
split it; what is rare in the smaller segments splits them further, until
nothing changes. Ordinary prose falls to pieces within a few rounds. The
segments that survive are compared with themselves at every lag that can matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.words import join_words, mix, split_column

MIN_WORDS = 24
MIN_PERIODS = 3
#: Words can be laid out to peel off one by one; any other text settles far sooner. Runs are found either way.
MOST_ROUNDS = 64

_SEGMENT = np.uint64(0x9E3779B97F4A7C15)
_WINDOW = np.uint64(0xD6E8FEB86659FD93)


def surviving_segments(hashes: np.ndarray, doc: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges ``[start, end)`` that may hold runs, from each word's hash and document."""
    at, segment = np.arange(len(hashes)), doc
    for _ in range(MOST_ROUNDS):
        before = len(at)
        _, word, counts = np.unique(mix(hashes[at] + segment.astype(np.uint64) * _SEGMENT), return_inverse=True, return_counts=True)
        frequent = counts[word] >= MIN_PERIODS
        at, segment = at[frequent], segment[frequent]
        if len(at):
            segment = np.cumsum(np.append(False, (np.diff(at) > 1) | (np.diff(segment) != 0)))
            long = np.bincount(segment)[segment] >= min_words
            at, segment = at[long], segment[long]
        if len(at) in (0, before):
            break
    heads = np.flatnonzero(np.diff(segment, prepend=-1)) if len(at) else at
    return at[heads], at[np.append(heads[1:], len(at)) - 1] + 1 if len(at) else at


def runs_of_segment(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), from word hashes.

    Lags are searched by powers of two. A run whose period is between ``span`` and
    twice that covers a window of ``span`` words that starts at a multiple of
    ``span``, and its repeat one period later. So comparing those windows with what
    follows them yields every lag worth a scan. Windows inside a known run that
    already explains the lag yield none.
    """
    found: dict[tuple[int, int], int] = {}
    known_end, known_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    windows, span = words, 1
    while MIN_PERIODS * span <= len(words):
        anchors = np.arange(0, len(words) - 2 * span + 1, span)
        later = anchors[:, None] + np.arange(span, 2 * span)
        equal = windows[np.minimum(later, len(windows) - 1)] == windows[anchors][:, None]
        anchor, lag = np.nonzero(equal & (later < len(windows)))
        anchor, lag = anchors[anchor], lag + span
        explained = (known_end[anchor] >= anchor + lag + span) & (lag % known_period[anchor] == 0)
        for period in np.unique(lag[~explained]).tolist():
            same = np.concatenate([[False], words[:-period] == words[period:], [False]])
            edges = np.flatnonzero(same[1:] != same[:-1])
            starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
            long = lengths >= max(min_words, MIN_PERIODS * period)
            for start, length in zip(starts[long].tolist(), lengths[long].tolist()):
                if (start, length) in found:  # a multiple of this run's period
                    continue
                found[start, length] = period
                inside = slice(start, start + length)
                further = known_end[inside] < start + length
                known_end[inside][further] = start + length
                known_period[inside][further] = period
        windows = mix(windows[:-span] * _WINDOW + windows[span:])
        span *= 2
    runs = [(start, length, period) for (start, length), period in found.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Periodic runs of every text, and the text with one period left of each.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. One row comes
    back for each row: ``doc_id``, ``n_words``, ``runs`` (start, length and period in
    words, ordered by start, then period) and ``collapsed`` (kept words joined by one
    space). A run has its smallest period, at least three of them and ``min_words``
    words, and reaches as far as the period holds; runs may overlap. A word goes if any run
    contains it behind that run's first period. A null text counts as empty. Rows are
    judged one by one, so repeated rows get equal results. Words compare by 64-bit
    fingerprints.
    """

    def collapse(batches):
        for rows in batches:
            texts, counts, spans, cuts = [], [np.zeros(0, np.int64)], [], [0]
            for _, words in split_column(rows.column("text")):
                size = np.diff(words.first)
                doc = np.repeat(np.arange(len(size)), size)
                dropped = np.zeros(len(doc) + 1, np.int64)
                owners = []
                for low, high in zip(*(x.tolist() for x in surviving_segments(words.hashes, doc, min_words))):
                    first = int(words.first[doc[low]])
                    for start, length, period in runs_of_segment(words.hashes[low:high], min_words):
                        dropped[low + start + period] += 1
                        dropped[low + start + length] -= 1
                        spans.append((low + start - first, length, period))
                        owners.append(int(doc[low]))
                texts.append(join_words(words, np.cumsum(dropped[:-1]) == 0))
                counts.append(size)
                cuts.extend((cuts[-1] + np.searchsorted(owners, np.arange(len(size)), side="right")).tolist())
            columns = np.array(spans, np.int64).reshape(-1, 3).T
            runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
            yield pa.record_batch(
                {
                    "doc_id": rows.column("doc_id"),
                    "n_words": pa.array(np.concatenate(counts).astype(np.int64)),
                    "runs": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs),
                    "collapsed": pa.concat_arrays(texts) if texts else pa.array([], pa.string()),
                }
            )

    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(collapse, schema)


def periodic_run_report(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """For each of ``docs``: its number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the
    shortest period. Without runs, its four figures are null.
    """
    longest = F.aggregate(
        "runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    )
    listed = F.array_join(F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])), "")
    return collapse_runs(docs, min_words).select("*", longest.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
