"""Periodic runs against brute force, on texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from playlens.llm import periods

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """Every lag is tried at every place; a stretch keeps the smallest lag that explains it."""
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 3 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end + lag - start >= max(24, 3 * lag):
                found.setdefault((start, end + lag - start), lag)
            start = max(end, start + 1)
    return sorted(((s, n, lag) for (s, n), lag in found.items()), key=lambda run: (run[0], run[2]))


def _texts() -> list[str | None]:
    rng = np.random.default_rng(7)
    texts: list[str | None] = [None, "", " \n\t", "a", "a " * 23, "a " * 24, "a b " * 12, "a\tb\nc " * 7 + "a b c", "x " * 5000]
    for k in range(120):
        parts = []
        for _ in range(rng.integers(1, 5)):  # stretches of a period, with plain text between
            period = rng.choice(list("abcdefgh"), rng.integers(1, 20)).tolist()
            parts += (period * 9)[: rng.integers(1, 9 * len(period))]
            parts += [f"w{x}" for x in rng.integers(0, 30, rng.integers(0, 40))]
        texts.append(" ".join(parts))
    texts.append(" ".join(rng.choice(["0", "1"], 3000)))  # many chance repeats, few runs
    texts.append(" ".join(f"n{i + j}" for i in range(300) for j in range(3)))  # peels off word by word
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i, "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[7], (None, "b " * 30, 0, None)], "doc_id long, text string, n_words int, runs string").repartition(3)


def test_runs_match_brute_force(docs):
    expected, total = Counter(), 0
    for row in docs.collect():
        words = WORD.findall(row["text"] or "")
        runs = brute_force(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected[row["doc_id"], len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
        total += len(runs)
    got = Counter((r["doc_id"], r["n_words"], tuple(tuple(x) for x in r["runs"]), r["collapsed"]) for r in periods.collapse_runs(docs).collect())
    assert got == expected and total > 100
    assert periods.collapse_runs(docs.limit(0)).count() == 0


def test_prose_falls_to_pieces():
    """Rare words leave nothing of a text without runs, and only the run of one that has it."""
    prose = np.arange(4000, dtype=np.uint64) % np.uint64(1900)
    doc = np.zeros(4000, np.int64)
    assert len(periods.surviving_segments(prose, doc)[0]) == 0
    prose[1000:1060] = np.tile(np.arange(5000, 5010, dtype=np.uint64), 6)
    assert [x.tolist() for x in periods.surviving_segments(prose, doc)] == [[1000], [1060]]


def test_report_picks_the_run_with_most_periods(spark):
    text = "a b c d e f g h " * 4 + "x " + "p q " * 13 + "y " + "r s " * 13
    row = periods.periodic_run_report(spark.createDataFrame([(1, text), (2, "plain")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0]["n_runs"], row[0]["start"], row[0]["length"], row[0]["period"], row[0]["exponent_milli"]) == (3, 33, 26, 2, 13000)
    assert (row[1]["n_runs"], row[1]["start"], row[1]["exponent_milli"]) == (0, None, None)
