"""Default run parameters and lazily chosen parameter values.

Jobs never read the clock: the processing stamp and the "as of" instant are
parameters. The defaults below make repeated runs reproducible.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Processing stamp written into the fact when the caller gives none.
DEFAULT_PROCESSED_AT = datetime(2026, 5, 6, 0, 0, 0, tzinfo=timezone.utc)
# Instant at which freshness, staleness and lifecycle are judged when the caller gives none.
DEFAULT_AS_OF = datetime(2026, 5, 7, 6, 0, 0, tzinfo=timezone.utc)


def most_frequent(df: DataFrame, key: str, count_col: str | None = None) -> DataFrame:
    """One-row DataFrame with the ``key`` value having the most rows (or distinct ``count_col``), ties by smallest key.

    The choice stays inside the plan (no value is collected to the driver),
    and only one row leaves the aggregate.
    """
    measure = F.countDistinct(count_col) if count_col else F.count(F.lit(1))
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(measure.alias("_n"))
        .orderBy(F.desc("_n"), F.asc(key))
        .limit(1)
        .select(key)
    )
