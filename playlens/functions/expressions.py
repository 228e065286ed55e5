"""Scoring, tier and quality-flag expressions of the engagement model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlens.rules import (
    DEFAULT_RULES,
    FLAG_EXCESSIVE,
    FLAG_GAMED,
    FLAG_OK,
    FLAG_SHORT,
    TIER_HIGH,
    TIER_LOW,
    TIER_MEDIUM,
    TIER_MINIMAL,
    TIER_ORDER,
    Rules,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x) -> Column:
    """Round to 2 decimals, half away from zero on the shortest decimal form (1.005 -> 1.01)."""
    return F.round(_col(x), 2)


def percentage_of(x, whole) -> Column:
    """``round(x / whole * 100, 2)``; null when either side is null or ``whole`` is 0."""
    return round2(F.try_divide(_col(x), F.when(_col(whole) != 0, _col(whole))) * 100)


def engagement_score(
    watch_seconds, completions, sessions, forward_skips, backward_skips, rules: Rules = DEFAULT_RULES
) -> Column:
    """Weighted score: minutes watched, completions and sessions add; skips subtract. May be negative."""
    return round2(
        _col(watch_seconds) / rules.seconds_per_score_point
        + rules.score_per_completion * _col(completions)
        + rules.score_per_session * _col(sessions)
        - rules.score_per_skip * (_col(forward_skips) + _col(backward_skips))
    )


def engagement_tier(score, rules: Rules = DEFAULT_RULES) -> Column:
    """Tier of a (rounded) score: High, Medium, Low or Minimal."""
    s = _col(score)
    return (
        F.when(s > rules.tier_high_above, TIER_HIGH)
        .when(s > rules.tier_medium_above, TIER_MEDIUM)
        .when(s > rules.tier_low_above, TIER_LOW)
        .otherwise(TIER_MINIMAL)
    )


def tier_rank(tier) -> Column:
    """Sort position of a tier: High first, Minimal last."""
    t = _col(tier)
    expr = F.when(t == TIER_ORDER[0], 0)
    for i, name in enumerate(TIER_ORDER[1:], start=1):
        expr = expr.when(t == name, i)
    return expr.otherwise(len(TIER_ORDER))


def quality_flag(
    watch_seconds, duration, completed, watch_percentage, rules: Rules = DEFAULT_RULES
) -> Column:
    """First matching data-quality flag; a comparison with null never matches."""
    w, d = _col(watch_seconds), _col(duration)
    return (
        F.when(F.coalesce(w > rules.excessive_watch_ratio * d, F.lit(False)), FLAG_EXCESSIVE)
        .when(F.coalesce(w < rules.very_short_watch_seconds, F.lit(False)), FLAG_SHORT)
        .when(
            F.coalesce(_col(completed) & (_col(watch_percentage) < rules.sufficient_watch_percentage), F.lit(False)),
            FLAG_GAMED,
        )
        .otherwise(FLAG_OK)
    )


def rank_of(values, col) -> Column:
    """Position of ``col`` in the ordered sequence ``values`` (unknown values last)."""
    c = _col(col)
    expr = None
    for i, v in enumerate(values):
        expr = F.when(c == v, i) if expr is None else expr.when(c == v, i)
    return expr.otherwise(len(values))
