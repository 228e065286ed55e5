"""Viewing stories made up for the tests, with engagement rows worked out by hand.

Each story is written as ``name(position)@seconds`` in arrival order, ``//``
starting a new browser session. Every story is its own viewer except the visit
to two videos, which shares one viewer and session.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

BASE = datetime(2025, 6, 3, 7, 30, 0, tzinfo=timezone.utc)
LATE_BASE = datetime(2025, 6, 3, 23, 57, 0, tzinfo=timezone.utc)
DURATIONS = {"clip": 90.0, "intro": 240.0, "lecture": 900.0}
NAMES = {"play": "video_play", "pause": "video_pause", "resume": "video_resume", "ended": "video_ended"}

# story: (video, events, expected values)
# expected: watch, unique, maxPos, sessions, completions, pauses, forward, backward, watch%, score, tier, flag
CASES = {
    "opened_only": ("clip", "play(7)@0", (0, None, 7, 1, 0, 0, 0, 0, 0, 5, "Minimal", "short")),
    "beyond_the_end": ("clip", "play(0)@0 pause(130)@40", (0, None, 130, 1, 0, 1, 1, 0, 0, 3, "Minimal", "short")),
    "three_evenings": ("clip", "play(0)@0 ended(90)@90 // play(0)@86400 ended(90)@86490 // play(0)@172800 ended(90)@172890", (270, 90, 90, 3, 3, 0, 0, 0, 300, 169.5, "High", "excess")),
    "ends_where_it_pauses": ("clip", "play(0)@0 ended(44)@44 pause(44)@44", (44, 44, 44, 1, 1, 1, 0, 0, 48.89, 55.73, "Medium", "gamed")),
    "pause_comes_first": ("clip", "pause(10)@0 resume(10)@4 ended(90)@84", (80, 80, 90, 1, 1, 1, 0, 0, 88.89, 56.33, "Medium", "ok")),
    "shuffled_with_a_repeat": ("clip", "ended(90)@95 pause(35)@35 play(0)@0 resume(35)@40 pause(35)@35", (90, 90, 90, 1, 1, 1, 0, 0, 100, 56.5, "Medium", "ok")),
    "visit_intro": ("intro", "play(0)@0 ended(240)@240", (240, 240, 240, 1, 1, 0, 0, 0, 100, 59, "Medium", "ok")),
    "visit_clip": ("clip", "play(0)@250 ended(90)@340", (90, 90, 90, 1, 1, 0, 0, 0, 100, 56.5, "Medium", "ok")),
    "jumps_to_the_credits": ("intro", "play(0)@0 pause(12)@12 resume(228)@15 ended(240)@27", (24, 24, 240, 1, 1, 1, 1, 0, 10, 53.4, "Medium", "gamed")),
    "seeks_while_playing": ("intro", "play(0)@0 pause(120)@30 resume(120)@40 ended(240)@160", (120, 120, 240, 1, 1, 1, 1, 0, 50, 55, "Medium", "gamed")),
    "lost_session_id": ("intro", "play(0)@0 pause(50)@50[null sessionId] ended(210)@210", (210, 210, 210, 1, 1, 0, 0, 0, 87.5, 58.5, "Medium", "ok")),
    "position_below_zero": ("intro", "play(0)@0 pause(-3)@20 ended(192)@192", (192, 192, 192, 1, 1, 0, 0, 0, 80, 58.2, "Medium", "ok")),
    "starts_three_times": ("intro", "play(0)@0 play(4)@4 resume(8)@8 pause(98)@98", (90, 90, 98, 1, 0, 1, 0, 0, 37.5, 6.5, "Minimal", "ok")),
    "clock_runs_slow": ("intro", "play(0)@0 pause(24)@20 resume(24)@30 pause(60)@54", (24, 24, 60, 1, 0, 2, 1, 0, 10, 3.4, "Minimal", "ok")),
    "tenths_of_seconds": ("intro", "play(1.5)@0 pause(13.5)@12.2 resume(13.5)@14 pause(25.5)@26.1", (24, 24, 25.5, 1, 0, 2, 0, 0, 10, 5.4, "Minimal", "ok")),
    "past_midnight": ("lecture", "play(0)@0 pause(432)@432", (432, 432, 432, 1, 0, 1, 0, 0, 48, 12.2, "Low", "ok")),
    "listens_again": ("lecture", "play(0)@0 pause(99)@99 resume(36)@105 pause(171)@240", (234, 171, 171, 1, 0, 2, 0, 1, 26, 6.9, "Minimal", "ok")),
    "picks_passages": ("lecture", "play(0)@0 pause(63)@63 resume(9)@66 pause(27)@84 resume(45)@88 pause(81)@124", (117, 81, 81, 1, 0, 3, 1, 1, 13, 2.95, "Minimal", "ok")),
    "sleeps_on_it": ("lecture", "play(0)@0 pause(450)@450 resume(450)@36450 ended(900)@36900", (900, 900, 900, 1, 1, 1, 0, 0, 100, 70, "Medium", "ok")),
    "one_half_a_day": ("lecture", "play(0)@0 ended(450)@450 // play(450)@90000 ended(900)@90450", (900, 900, 900, 2, 2, 0, 0, 0, 100, 125, "High", "ok")),
}

FLAGS = {
    "ok": "ok",
    "gamed": "completed_without_sufficient_watch",
    "short": "very_short_watch",
    "excess": "excessive_watch_time",
}

_EVENT = re.compile(r"(\w+)\(([-\d.]+)\)@([\d.]+)(?:\[null (\w+)\])?")


def scenario_rows():
    """Event rows of every story: (timestamp, userId, sessionId, videoId, eventName, currentTime)."""
    rows = []
    for case, (video, spec, _) in CASES.items():
        base = LATE_BASE if case == "past_midnight" else BASE
        user = "viewer_visit" if case.startswith("visit") else f"viewer_{case}"
        for n, part in enumerate(spec.split("//")):
            session = "session_visit" if case.startswith("visit") else f"s_{case}_{n}"
            for name, pos, at, null_col in _EVENT.findall(part):
                row = {
                    "timestamp": base + timedelta(seconds=float(at)),
                    "userId": user,
                    "sessionId": session,
                    "videoId": video,
                    "eventName": NAMES[name],
                    "currentTime": float(pos),
                }
                if null_col:
                    row[null_col] = None
                rows.append(row)
    return rows


def expected_rows():
    """Expected engagement values per (userId, videoId)."""
    out = {}
    for case, (video, _, exp) in CASES.items():
        user = "viewer_visit" if case.startswith("visit") else f"viewer_{case}"
        out[(user, video)] = exp
    return out
