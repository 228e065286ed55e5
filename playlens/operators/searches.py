"""Searches on the portal: what people look for in vain, what a search leads to, and a privacy audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.timeutil import days_before, seconds_between

RETENTION_DAYS = 730
FEWEST_PEOPLE = 5

_HASHED = r"\A[0-9a-f]{64}\z"
_EMAIL = r"(?U)\S@\S*\."


def distinct_searches(searches: DataFrame) -> DataFrame:
    """One row per ``search_id``; repeated deliveries collapse before they are shuffled."""
    columns = ["timestamp", "session_id", "visitor_id", "search_query", "result_count"]
    return searches.groupBy("search_id").agg(F.min(F.struct(*columns)).alias("_s")).select("search_id", "_s.*")


def normal_term(query: str) -> Column:
    """The search text in lower case, with every run of Unicode white space as one space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(query), r"(?U)\s+", " "))


def search_terms(searches: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent search terms, and how often each found nothing.

    Terms are compared as :func:`normal_term` gives them. A search without an answer (``result_count``
    null or negative) counts as a search, but not in the share.
    """
    per_term = (
        distinct_searches(searches)
        .select(normal_term("search_query").alias("term"), "result_count")
        .filter(F.col("term") != "")
        .groupBy("term")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count_if(F.col("result_count") == 0).alias("zeroResultSearches"),
            F.count_if(F.col("result_count") >= 0).alias("_answered"),
        )
    )
    order = [F.desc("searches"), F.asc("term")]
    top = per_term.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "term",
        "searches",
        "zeroResultSearches",
        F.try_divide(F.col("zeroResultSearches") * 100.0, F.col("_answered")).alias("zeroResultShare"),
    )


def search_outcomes(searches: DataFrame, events: DataFrame, within_seconds: int = 1800) -> DataFrame:
    """What became of each search: ``opened`` a resource, ``retried`` with another search, or ``abandoned``.

    ``events`` are validated portal events. One that carries a search text belongs to
    the latest search for the same term in its session, at most ``within_seconds``
    before it. A search without a session or time can only be abandoned.

    Sessions are cut into spans of that length, and a search also stands in the span
    after its own (for the events that follow) and before it (for the search that it follows),
    so a session that never ends is not ordered in one task.
    """
    limit = int(within_seconds) * 1_000_000
    micros = F.unix_micros("timestamp")
    span = F.floor(micros / limit)
    asked = distinct_searches(searches).select(
        "search_id", "session_id", "timestamp", F.nullif(normal_term("search_query"), F.lit("")).alias("term"), micros.alias("at"), span.alias("span")
    )
    placed = asked.where("session_id IS NOT NULL AND timestamp IS NOT NULL")

    nothing = F.lit(None).cast("string")
    visits = events.select(
        "session_id", normal_term("search_query").alias("term"), span.alias("span"), micros.alias("at"), F.lit(1).alias("visit"), nothing.alias("search_id"), "event_id", "resource_id"
    ).where("term <> ''")
    sources = placed.where("term IS NOT NULL").select(
        "session_id", "term", F.explode(F.array("span", F.col("span") + 1)).alias("span"), "at", F.lit(0).alias("visit"), "search_id", nothing.alias("event_id"), nothing.alias("resource_id")
    )
    latest = Window.partitionBy("session_id", "term", "span").orderBy("at", "visit", "search_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source = F.last(F.when(F.col("visit") == 0, F.struct("search_id", "at")), ignorenulls=True).over(latest)
    opened = (
        visits.unionByName(sources)
        .withColumn("source", source)
        .where((F.col("visit") == 1) & (F.col("at") - F.col("source.at") <= limit))
        .groupBy("source.search_id")
        .agg(F.min(F.struct("at", "event_id", "resource_id")).alias("first"))
    )

    following = Window.partitionBy("session_id", "span").orderBy("at", "search_id")
    retried = (
        placed.select("session_id", "search_id", "at", F.col("span").alias("home"), F.explode(F.array("span", F.col("span") - 1)).alias("span"))
        .withColumn("next", F.lead("at").over(following))
        .where((F.col("span") == F.col("home")) & (F.col("next") - F.col("at") <= limit))
        .select("search_id", F.lit(True).alias("again"))
    )
    return (
        asked.join(opened, "search_id", "left")
        .join(retried, "search_id", "left")
        .select(
            "search_id",
            "term",
            F.when(F.col("first").isNotNull(), "opened").when(F.col("again"), "retried").otherwise("abandoned").alias("outcome"),
            F.col("first.resource_id").alias("resourceId"),
            seconds_between(F.timestamp_micros("first.at"), "timestamp").alias("secondsToOpen"),
        )
    )


def _small_groups(events: DataFrame, column: str, rule: str) -> DataFrame:
    """Rows whose value of ``column`` fewer than five people carry."""
    sizes = events.groupBy(column).agg(F.count(F.lit(1)).alias("n"), F.countDistinct("visitor_id").alias("people"))
    small = F.col(column).isNotNull() & (F.col("people") < FEWEST_PEOPLE)
    return sizes.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rowsChecked"), F.coalesce(F.sum(F.when(small, F.col("n"))), F.lit(0)).alias("violations")
    ).select(F.lit(rule).alias("rule"), "rowsChecked", "violations")


def privacy_audit(events: DataFrame, searches: DataFrame, as_of) -> DataFrame:
    """One row per privacy rule: rows checked, rows that break it, and whether none does.

    ``events`` are validated portal events. Identifiers must be SHA-256 hashes,
    searches free of e-mail addresses, rows no older than 730 days at ``as_of``,
    and departments and roles shared by five people or more. Nulls break no rule.
    """
    columns = ["timestamp", "session_id", "visitor_id", "search_query"]
    rows = events.select(*columns).unionByName(distinct_searches(searches).select(*columns))
    rules = {
        "session_not_hashed": ~F.col("session_id").rlike(_HASHED),
        "visitor_not_hashed": ~F.col("visitor_id").rlike(_HASHED),
        "email_in_search": F.col("search_query").rlike(_EMAIL),
        "past_retention": F.col("timestamp") < days_before(F.lit(as_of).cast("timestamp"), RETENTION_DAYS),
    }
    counts = rows.agg(F.count(F.lit(1)).alias("rowsChecked"), *[F.count_if(broken).alias(rule) for rule, broken in rules.items()])
    audit = (
        counts.unpivot("rowsChecked", list(rules), "rule", "violations")
        .select("rule", "rowsChecked", "violations")
        .unionByName(_small_groups(events, "user_department", "small_department"))
        .unionByName(_small_groups(events, "user_role", "small_role"))
    )
    return audit.withColumn("passed", F.col("violations") == 0)
