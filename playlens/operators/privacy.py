"""Privacy controls for portal data: pseudonymous ids, pooling of small groups, retention tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PSEUDONYMIZED_COLUMNS = [
    "event_id",
    "event_type",
    "timestamp",
    "session_id",
    "visitor_id",
    "resource_id",
    "resource_type",
    "resource_category",
    "device_type",
    "user_department",
    "user_role",
    "referrer_url",
    "event_status",
    "file_size",
    "download_duration",
    "language",
]


def salted_hash(col: str, salt: str):
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``salt`` followed by the value; null stays null."""
    return F.sha2(F.concat(F.lit(salt), F.col(col)), 256)


def pseudonymize_ids(events: DataFrame, salt: str, columns=("session_id", "visitor_id"), drop=("search_query",)) -> DataFrame:
    """Replace identifier columns by salted hashes and drop free-text columns.

    Equal inputs map to equal outputs under one salt, so distinct counts of
    sessions and visitors survive.
    """
    out = events.withColumns({c: salted_hash(c, salt) for c in columns}).drop(*drop)
    return out.select(*[c for c in PSEUDONYMIZED_COLUMNS if c in out.columns])


def pooled_values(events: DataFrame, column: str, k: int = 5, person: str = "visitor_id") -> DataFrame:
    """Replacement table for ``column``: each non-null value with fewer than ``k`` people becomes 'Other'.

    When the people of all pooled values together are still fewer than
    ``k``, the pooled values become null. The table has one row per distinct
    value of ``column`` and is computed from two small aggregates.
    """
    per_person = events.filter(F.col(column).isNotNull()).select(column, person).distinct()
    sizes = per_person.groupBy(column).agg(F.count(person).alias("_people"))
    small = sizes.filter(F.col("_people") < k).select(column)
    pooled_people = per_person.join(small, column, "left_semi").agg(F.countDistinct(person)).scalar()
    replacement = F.when(F.col("_people") >= k, F.col(column)).when(pooled_people >= k, F.lit("Other"))
    return sizes.select(column, replacement.alias("_replacement"))


def suppress_small_groups(events: DataFrame, k: int = 5, columns=("user_department", "user_role")) -> DataFrame:
    """Pool departments and roles with fewer than ``k`` people, independently per column.

    Returns the events with the pooled columns replaced. The replacement
    table has one row per distinct group value and is joined on that value;
    Spark broadcasts it when small and falls back to a shuffle join otherwise.
    """
    out = events
    for c in columns:
        mapping = pooled_values(events, c, k)
        out = out.join(mapping, c, "left").withColumn(c, F.col("_replacement")).drop("_replacement")
    return out
