"""Business thresholds of the engagement model, gathered in one frozen object.

Every operator that applies a threshold takes a ``Rules`` argument, so a team
can tune a rule in one place and every report stays consistent with the fact.
"""

from __future__ import annotations

from dataclasses import dataclass

# Event names the playback model understands (exact, case- and space-sensitive).
PLAY = "video_play"
PAUSE = "video_pause"
RESUME = "video_resume"
ENDED = "video_ended"
HEARTBEAT = "heartbeat"
PLAYBACK_EVENTS = (PLAY, PAUSE, RESUME, ENDED)
START_EVENTS = (PLAY, RESUME)
STOP_EVENTS = (PAUSE, ENDED)

# Tie order for events that share a timestamp: closing events first, so a
# pause and a play at the same instant close the old segment before opening
# the next one.
EVENT_TIE_ORDER = (PAUSE, ENDED, PLAY, RESUME)
HEARTBEAT_TIE_ORDER = (PAUSE, ENDED, HEARTBEAT, PLAY, RESUME)

# Engagement tiers and data-quality flags, as stored in the fact.
TIER_HIGH, TIER_MEDIUM, TIER_LOW, TIER_MINIMAL = "High", "Medium", "Low", "Minimal"
TIER_ORDER = (TIER_HIGH, TIER_MEDIUM, TIER_LOW, TIER_MINIMAL)
FLAG_EXCESSIVE = "excessive_watch_time"
FLAG_SHORT = "very_short_watch"
FLAG_GAMED = "completed_without_sufficient_watch"
FLAG_OK = "ok"


@dataclass(frozen=True)
class Rules:
    """Thresholds of the engagement model.

    Defaults reproduce the documented business rules:

    * a start (play or resume) followed by a stop (pause or ended) is a watch
      segment when the position advanced by more than 0 and less than
      ``max_segment_seconds`` and by no more than ``max_playback_rate`` times
      the wall-clock seconds plus ``clock_tolerance_seconds``;
    * a backward jump is a position change below ``-backward_skip_seconds``;
      a forward jump is an advance above ``forward_skip_seconds`` that is not
      a valid segment;
    * the score weighs minutes watched, completions, sessions and skips;
    * tiers and quality flags use the thresholds below.
    """

    max_segment_seconds: float = 7200.0
    clock_tolerance_seconds: float = 5.0
    max_playback_rate: float = 1.0
    backward_skip_seconds: float = 2.0
    forward_skip_seconds: float = 5.0

    seconds_per_score_point: float = 60.0
    score_per_completion: float = 50.0
    score_per_session: float = 5.0
    score_per_skip: float = 2.0

    tier_high_above: float = 100.0
    tier_medium_above: float = 50.0
    tier_low_above: float = 10.0

    excessive_watch_ratio: float = 1.2
    very_short_watch_seconds: float = 5.0
    sufficient_watch_percentage: float = 75.0

    ok_share_target: float = 95.0


DEFAULT_RULES = Rules()
