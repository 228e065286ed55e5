"""Course progress and playback quality, worked out by hand on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from playlens.operators.reports import course_progress


def _at(day):
    return dt.datetime(2026, 3, day)


def test_next_lesson_by_number_then_id(spark):
    fact = spark.createDataFrame(
        [("ann", "a", True, "ok", _at(2)), ("ann", "b", True, "suspect", _at(3)), ("ann", "z", True, "ok", _at(9)), ("bob", "d", True, "ok", _at(4))],
        "userId string, videoId string, isCompletedAtLeastOnce boolean, dataQualityFlag string, lastWatchDate timestamp",
    )
    rows = [("c1", "a", 2), ("c1", "a", 1), ("c1", "b", None), ("c1", "c", 3), ("c1", "c", 3), ("c2", "b", None), ("c2", "a", 7), ("c3", "d", 1)]
    got = course_progress(fact, spark.createDataFrame(rows, "courseId string, videoId string, lessonNo int")).collect()
    assert {tuple(r) for r in got} == {
        ("ann", "c1", 3, 2, 1, 100 / 3, "c", False, _at(3)),
        ("ann", "c2", 2, 2, 1, 50.0, "b", False, _at(3)),
        ("bob", "c3", 1, 1, 1, 100.0, None, True, _at(4)),
    }
