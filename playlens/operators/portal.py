"""Intranet portal analytics: validation of the click, view and download feed and reports over clean events.

``clean_portal_events`` produces the validated event set every other portal
report reads. Repeated deliveries are collapsed before any shuffle; the
conflict check then groups the distinct versions by ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.timeutil import date_start, days_before, seconds_between, utc_date, utc_hour, utc_iso_weekday, utc_trunc, utc_window_start
from playlens.schemas import PORTAL_EVENT

PORTAL_COLUMNS = [f.name for f in PORTAL_EVENT.fields]
REQUIRED = ["event_id", "event_type", "timestamp", "session_id", "resource_id", "resource_type", "device_type", "event_status"]
# Allowed values of the enumerated fields (exact, case- and space-sensitive).
EVENT_TYPES = ("click", "download", "view")
RESOURCE_TYPES = ("document", "link", "video", "image")
DEVICE_TYPES = ("desktop", "mobile", "tablet")
EVENT_STATUSES = ("success", "failure", "partial")


def rejection_reason() -> Column:
    """Why a raw portal row is invalid, or null when it is valid."""
    expr = None
    for c in REQUIRED:
        cond = F.col(c).isNull()
        expr = F.when(cond, F.lit(f"missing_{c}")) if expr is None else expr.when(cond, F.lit(f"missing_{c}"))
    for c, allowed in (
        ("event_type", EVENT_TYPES),
        ("resource_type", RESOURCE_TYPES),
        ("device_type", DEVICE_TYPES),
        ("event_status", EVENT_STATUSES),
    ):
        expr = expr.when(~F.col(c).isin(*allowed), F.lit(f"invalid_{c}"))
    return expr


def _by_event_id(raw: DataFrame) -> DataFrame:
    """Per ``event_id`` of valid rows: one event, and how many different ones carry that id in ``_versions``.

    Repeated deliveries first collapse to the earliest ``received_at``. Both
    group-bys aggregate before they shuffle, so neither a row delivered many
    times nor a client that sends one constant id fills a task.
    """
    body = [c for c in PORTAL_COLUMNS if c != "received_at"]
    valid = raw.filter(rejection_reason().isNull())
    events = valid.groupBy(*body).agg(F.min("received_at").alias("received_at"))
    return events.groupBy("event_id").agg(F.count(F.lit(1)).alias("_versions"), F.first(F.struct(*PORTAL_COLUMNS)).alias("_event"))


def clean_portal_events(raw: DataFrame) -> DataFrame:
    """The validated portal events: required fields and enums enforced, repeats collapsed, conflicts rejected.

    An ``event_id`` carried by two or more different valid events is a
    conflict, and all of them are rejected.
    """
    return _by_event_id(raw).filter(F.col("_versions") == 1).select("_event.*")


def quarantined_portal_events(raw: DataFrame) -> DataFrame:
    """Rejected rows as delivered, repeats included, with their reason: a failed field or enum rule, or an event id conflict."""
    judged = raw.withColumn("reason", rejection_reason())
    invalid = judged.filter(F.col("reason").isNotNull())
    ambiguous = _by_event_id(raw).filter(F.col("_versions") > 1).select("event_id")
    conflicts = (
        judged.filter(F.col("reason").isNull())
        .join(ambiguous, "event_id", "left_semi")
        .withColumn("reason", F.lit("conflicting_event_id"))
    )
    return invalid.select(*PORTAL_COLUMNS, "reason").unionByName(conflicts.select(*PORTAL_COLUMNS, "reason"))


def event_search(
    events: DataFrame,
    start=None,
    end=None,
    event_types=None,
    category: str | None = None,
    text: str | None = None,
    cursor: tuple | None = None,
    page_size: int = 50,
) -> DataFrame:
    """One page of events, newest first, filtered by time, type, category and case-insensitive text.

    ``cursor`` is the ``(timestamp, event_id)`` of the previous page's last
    row (keyset paging), so a page costs a filtered top-n, never an offset.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("timestamp") < F.lit(end).cast("timestamp"))
    if event_types:
        cond = cond & F.col("event_type").isin(*event_types)
    if category is not None:
        cond = cond & (F.col("resource_category") == F.lit(category))
    if text is not None:
        needle = F.lower(F.lit(text))
        cond = cond & F.coalesce(
            F.contains(F.lower("resource_id"), needle)
            | F.contains(F.lower("resource_name"), needle)
            | F.contains(F.lower("search_query"), needle),
            F.lit(False),
        )
    if cursor is not None:
        ts, eid = F.lit(cursor[0]).cast("timestamp"), F.lit(cursor[1])
        cond = cond & ((F.col("timestamp") < ts) | ((F.col("timestamp") == ts) & (F.col("event_id") < eid)))
    return (
        events.filter(cond)
        .select("event_id", "timestamp", "event_type", "resource_id", "resource_name", "resource_category", "event_status")
        .orderBy(F.desc("timestamp"), F.desc("event_id"))
        .limit(page_size)
    )


def related_events(events: DataFrame, chosen: DataFrame) -> DataFrame:
    """Events sharing a session or a resource with the chosen event (a one-row DataFrame of V's columns), in one pass."""
    anchor = chosen.select(F.struct("event_id", "session_id", "resource_id")).scalar()
    same_session = F.col("session_id") == anchor["session_id"]
    same_resource = F.col("resource_id") == anchor["resource_id"]
    relation = (
        F.when(F.col("event_id") == anchor["event_id"], "self")
        .when(same_session & same_resource, "both")
        .when(same_session, "session")
        .otherwise("resource")
    )
    return (
        events.filter(same_session | same_resource)
        .select("event_id", "timestamp", "event_type", "session_id", "resource_id", relation.alias("relation"))
        .orderBy("timestamp", "event_id")
    )


def resource_engagement(events: DataFrame) -> DataFrame:
    """Views, clicks, downloads and download-to-click ratio per resource, category, language and overall.

    One grouping-sets aggregate computes all four levels in a single scan.
    """
    g = events.groupingSets([["resource_id"], ["resource_category"], ["language"], []], "resource_id", "resource_category", "language")
    agg = g.agg(
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(F.col("event_type") == "download").alias("downloads"),
        F.count(F.lit(1)).alias("events"),
        F.grouping_id("resource_id", "resource_category", "language").alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 3, "resource").when(F.col("_gid") == 5, "category").when(F.col("_gid") == 6, "language").otherwise("all")
    )
    value = (
        F.when(F.col("_gid") == 3, F.col("resource_id"))
        .when(F.col("_gid") == 5, F.col("resource_category"))
        .when(F.col("_gid") == 6, F.col("language"))
    )
    return agg.select(
        level.alias("level"),
        value.alias("groupValue"),
        "views",
        "clicks",
        "downloads",
        "events",
        F.try_divide(F.col("downloads"), F.when(F.col("clicks") != 0, F.col("clicks")).cast("double")).alias("downloadToClickRatio"),
    )


def file_type(resource_id) -> Column:
    """Lower-cased extension of the last path segment, or '' when that segment has no dot."""
    last = F.element_at(F.split(F.col(resource_id), "/", -1), -1)
    return F.when(F.contains(last, F.lit(".")), F.lower(F.element_at(F.split(last, r"\.", -1), -1))).otherwise(F.lit(""))


def download_stats(events: DataFrame) -> DataFrame:
    """Downloads, successes and rate, bytes and mean duration by file type and category."""
    return (
        events.filter(F.col("event_type") == "download")
        .groupBy(file_type("resource_id").alias("fileType"), "resource_category")
        .agg(
            F.count(F.lit(1)).alias("downloads"),
            F.count_if(F.col("event_status") == "success").alias("successful"),
            F.coalesce(F.sum(F.when(F.col("file_size") >= 0, F.col("file_size"))), F.lit(0)).cast("long").alias("totalBytes"),
            F.avg("download_duration").alias("avgDurationMs"),
        )
        .withColumn("successRate", F.col("successful") * 100.0 / F.col("downloads"))
        .select("fileType", "resource_category", "downloads", "successful", "successRate", "totalBytes", "avgDurationMs")
    )


def unique_vs_repeat(events: DataFrame) -> DataFrame:
    """Per resource: interactions, unique visitors, repeat interactions and visitors with two or more.

    Events are first counted per (resource, visitor), which partially
    aggregates a hot resource before it is shuffled.
    """
    per_visitor = events.groupBy("resource_id", "visitor_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_visitor.groupBy("resource_id")
        .agg(
            F.sum("_n").alias("interactions"),
            F.count("visitor_id").alias("uniqueVisitors"),
            F.count_if(F.col("visitor_id").isNotNull() & (F.col("_n") >= 2)).alias("repeatVisitors"),
        )
        .withColumn("repeatInteractions", F.col("interactions") - F.col("uniqueVisitors"))
        .select("resource_id", "interactions", "uniqueVisitors", "repeatInteractions", "repeatVisitors")
    )


def interaction_gaps(events: DataFrame) -> DataFrame:
    """Mean time between consecutive interactions of each session with two or more events.

    The consecutive differences of a sorted series add up to last minus
    first, so the mean gap is ``(max - min) / (n - 1)``: a plain partial
    aggregate, with no sort of a session's events.
    """
    return (
        events.groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("eventCount"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
        .filter(F.col("eventCount") >= 2)
        .select("session_id", "eventCount", (seconds_between("_last", "_first") / (F.col("eventCount") - 1)).alias("avgGapSeconds"))
    )


def usage_patterns(events: DataFrame) -> DataFrame:
    """Event volume by UTC hour of day, ISO weekday and month, each ranked (equal counts share a rank).

    Events are first counted per (hour, weekday, month) cell, a table of at
    most a few thousand rows whatever the volume; the three dimensions are
    rolled up from it.
    """
    cells = events.groupBy(
        utc_hour("timestamp").alias("h"),
        utc_iso_weekday("timestamp").alias("d"),
        F.date_format(utc_date("timestamp"), "yyyy-MM").alias("m"),
    ).agg(F.count(F.lit(1)).alias("n"))
    stacked = cells.select(
        F.stack(
            F.lit(3),
            F.lit("hour"), F.col("h").cast("string"),
            F.lit("weekday"), F.col("d").cast("string"),
            F.lit("month"), F.col("m"),
        ).alias("dimension", "value"),
        "n",
    )
    per_value = stacked.groupBy("dimension", "value").agg(F.sum("n").alias("events"))
    rank = F.rank().over(Window.partitionBy("dimension").orderBy(F.desc("events")))
    return per_value.select("dimension", "value", "events", rank.cast("int").alias("rank"))


_PERIOD_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}


def _period_date(ts, period: str) -> Column:
    return utc_date(utc_trunc(ts, period))


def resource_trending(events: DataFrame, period: str = "week") -> DataFrame:
    """Each resource's events per calendar period, zero-filled, with change and growth against the previous period.

    The calendar runs from the period of the earliest event to that of the
    latest; each resource expands it with ``sequence`` (no cross join), and a
    window over the resource's own periods gives the previous value.
    """
    if period not in _PERIOD_STEP:
        raise ValueError(f"unknown period: {period}")
    with_period = events.select("resource_id", _period_date("timestamp", period).alias("_p"))
    first = with_period.agg(F.min("_p")).scalar()
    last = with_period.agg(F.max("_p")).scalar()
    counts = with_period.groupBy("resource_id", "_p").agg(F.count(F.lit(1)).alias("events"))
    calendar = (
        with_period.select("resource_id")
        .distinct()
        .select("resource_id", F.explode(F.sequence(first, last, F.expr(_PERIOD_STEP[period]))).alias("_p"))
    )
    filled = calendar.join(counts, ["resource_id", "_p"], "left").withColumn("events", F.coalesce("events", F.lit(0)).cast("long"))
    prev = F.lag("events").over(Window.partitionBy("resource_id").orderBy("_p"))
    out = filled.select("resource_id", date_start("_p").alias("periodStart"), "events", prev.alias("prevEvents"))
    return out.withColumns(
        {
            "change": F.col("events") - F.col("prevEvents"),
            "growthPct": F.try_divide(
                (F.col("events") - F.col("prevEvents")).cast("double"), F.when(F.col("prevEvents") != 0, F.col("prevEvents"))
            )
            * 100,
        }
    )


def _resource_universe(events: DataFrame, catalog: DataFrame) -> DataFrame:
    return catalog.select("resource_id").unionByName(events.select("resource_id")).filter(F.col("resource_id").isNotNull()).distinct()


def resource_top_bottom(events: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k most and k least used resources, catalogue resources without events counted as 0."""
    counts = events.groupBy("resource_id").agg(F.count(F.lit(1)).alias("events"))
    usage = _resource_universe(events, catalog).join(counts, "resource_id", "left").withColumn(
        "events", F.coalesce("events", F.lit(0)).cast("long")
    )
    top_order = [F.desc("events"), F.asc("resource_id")]
    bottom_order = [F.asc("events"), F.asc("resource_id")]
    top = usage.orderBy(*top_order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*top_order)))
    bottom = usage.orderBy(*bottom_order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*bottom_order)))
    return top.select(F.lit("top").alias("list"), F.col("rank").cast("int"), "resource_id", "events").unionByName(
        bottom.select(F.lit("bottom").alias("list"), F.col("rank").cast("int"), "resource_id", "events")
    )


def content_lifecycle(events: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Label each resource new, stable or declining at ``as_of`` from its first appearance and recent use."""
    t = F.lit(as_of).cast("timestamp")
    t28, t56 = days_before(t, 28), days_before(t, 56)
    per_res = events.groupBy("resource_id").agg(
        F.min("timestamp").alias("_firstEvent"),
        F.count_if((F.col("timestamp") >= t28) & (F.col("timestamp") < t)).alias("recentEvents"),
        F.count_if((F.col("timestamp") >= t56) & (F.col("timestamp") < t28)).alias("previousEvents"),
    )
    created = catalog.filter(F.col("resource_id").isNotNull()).groupBy("resource_id").agg(F.min("created_at").alias("_created"))
    joined = created.join(per_res, "resource_id", "full_outer")
    first_seen = F.least("_created", "_firstEvent")
    out = joined.select(
        "resource_id",
        first_seen.alias("firstSeen"),
        F.coalesce("recentEvents", F.lit(0)).alias("recentEvents"),
        F.coalesce("previousEvents", F.lit(0)).alias("previousEvents"),
    )
    stage = (
        F.when(F.col("firstSeen") >= t28, "new")
        .when(F.col("recentEvents") < 0.8 * F.col("previousEvents"), "declining")
        .otherwise("stable")
    )
    return out.withColumn("stage", stage)


def discovery_paths(events: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent referrer-to-resource paths."""
    order = [F.desc("uses"), F.asc("referrer_url"), F.asc("resource_id")]
    pairs = events.filter(F.col("referrer_url").isNotNull()).groupBy("referrer_url", "resource_id").agg(F.count(F.lit(1)).alias("uses"))
    top = pairs.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.select("rank", "referrer_url", "resource_id", "uses")


def arrival_type() -> Column:
    """'search' for searches (query text or the search page as referrer), 'direct' without referrer, else 'link'."""
    searched = F.coalesce(F.col("search_query").rlike(r"(?U)\S"), F.lit(False)) | F.coalesce(
        F.startswith(F.col("referrer_url"), F.lit("/intranet/search")), F.lit(False)
    )
    return F.when(searched, "search").when(F.col("referrer_url").isNull(), "direct").otherwise("link")


def search_vs_navigation(events: DataFrame) -> DataFrame:
    """Share of arrivals by search, link and direct entry."""
    per_type = events.groupBy(arrival_type().alias("arrivalType")).agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy())
    return per_type.select("arrivalType", "events", (F.col("events") * 100.0 / total).alias("share"))


# Width of the wall-clock buckets a portal session is split into for ordering.
VISIT_BUCKET_SECONDS = 3600


def sessionize(events: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = VISIT_BUCKET_SECONDS) -> DataFrame:
    """Split each portal session into visits separated by more than ``gap_seconds`` of inactivity.

    Events are ordered inside (session, hour) buckets. The first event of a
    bucket compares with the last timestamp of the nearest earlier non-empty
    bucket, and visit numbers continue from the visits started in earlier
    buckets; both come from a small table with one row per (session, bucket),
    so no session is ordered in a single task.
    """
    bucket = F.floor(F.unix_micros("timestamp") / (int(bucket_seconds) * 1_000_000))
    keyed = events.select("session_id", "timestamp", "event_id", "resource_id", bucket.alias("_b"))
    in_bucket = Window.partitionBy("session_id", "_b").orderBy("timestamp", "event_id")
    staged = keyed.select("*", F.lag("timestamp").over(in_bucket).alias("_lag"), F.row_number().over(in_bucket).alias("_pos"))
    per_bucket = staged.groupBy("session_id", "_b").agg(F.max("timestamp").alias("_last"), F.min("timestamp").alias("_firstTs"))
    # visits opened in earlier buckets give the offset of a bucket's visit numbers
    by_bucket = Window.partitionBy("session_id").orderBy("_b")
    carry = per_bucket.select("session_id", "_b", "_firstTs", F.lag("_last").over(by_bucket).alias("_prevLast"))
    gap_micros = int(gap_seconds) * 1_000_000

    def starts_visit(prev):
        return prev.isNull() | ((F.unix_micros("timestamp") - F.unix_micros(prev)) > gap_micros)

    joined = staged.join(carry.drop("_firstTs"), ["session_id", "_b"], "left")
    prev = F.when(F.col("_pos") == 1, F.col("_prevLast")).otherwise(F.col("_lag"))
    flagged = joined.withColumn("_new", starts_visit(prev).cast("int"))
    opened = flagged.groupBy("session_id", "_b").agg(F.sum("_new").alias("_opened"))
    offsets = opened.select(
        "session_id",
        "_b",
        F.coalesce(F.sum("_opened").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    numbered = flagged.join(offsets, ["session_id", "_b"], "left").withColumn(
        "visitSeq",
        (F.col("_offset") + F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))).cast("int"),
    )
    return numbered.groupBy("session_id", "visitSeq").agg(
        F.min("timestamp").alias("visitStart"),
        F.max("timestamp").alias("visitEnd"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("resource_id").alias("resources"),
    )


_PREVIOUS = {
    "hour": lambda c: c - F.expr("INTERVAL 1 HOUR"),
    "day": lambda c: days_before(c, 1),
    "week": lambda c: days_before(c, 7),
    "month": lambda c: date_start(F.add_months(utc_date(c), -1)),
}


def period_metrics(events: DataFrame, time_period: str = "day") -> DataFrame:
    """Metric rows (events, unique visitors, downloads, failures) per period and category, with change.

    The change compares with the same category in the immediately preceding
    period (0 when the category had no events then) and is null for the
    first period present. Periods and categories form a small aggregate, so
    the comparison joins two small tables.
    """
    if time_period not in _PREVIOUS:
        raise ValueError(f"unknown period: {time_period}")
    per = events.groupBy(utc_trunc("timestamp", time_period).alias("period_start"), "resource_category").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("visitor_id").alias("unique_visitors"),
        F.count_if(F.col("event_type") == "download").alias("downloads"),
        F.count_if(F.col("event_status") == "failure").alias("failures"),
    )
    long = per.select(
        "period_start",
        "resource_category",
        F.stack(
            F.lit(4),
            F.lit("events"), F.col("events"),
            F.lit("unique_visitors"), F.col("unique_visitors"),
            F.lit("downloads"), F.col("downloads"),
            F.lit("failures"), F.col("failures"),
        ).alias("metric_name", "metric_value"),
    )
    prev = long.select(
        F.col("period_start").alias("_prev_start"),
        "resource_category",
        "metric_name",
        F.col("metric_value").alias("_prev_value"),
    )
    first_period = per.agg(F.min("period_start")).scalar()
    joined = long.withColumn("_prev_start", _PREVIOUS[time_period](F.col("period_start"))).join(
        prev, ["_prev_start", "resource_category", "metric_name"], "left"
    )
    change = F.when(
        F.col("period_start") != first_period, F.col("metric_value") - F.coalesce(F.col("_prev_value"), F.lit(0))
    )
    return joined.select(
        F.lit(time_period).alias("time_period"),
        "period_start",
        "resource_category",
        "metric_name",
        F.col("metric_value").cast("decimal(20,2)").alias("metric_value"),
        change.cast("decimal(20,2)").alias("metric_change"),
    )


def summary_cards(events: DataFrame, day) -> DataFrame:
    """Total events, active users, top resource and top category of one UTC day; one row even when empty.

    One pass counts the day's events by resource, by category and by visitor; the cards follow from these counts.
    """
    d = F.lit(day).cast("date")
    keys = ["resource_id", "resource_category", "visitor_id"]
    counts = events.filter(utc_date("timestamp") == d).groupingSets([[k] for k in keys], *keys).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )
    # grouping_id over the keys: 3 counts a resource, 5 a category, 6 a visitor
    by_visitor = F.col("gid") == 6

    def top(key: str, gid: int) -> Column:
        return F.min_by(key, F.when(F.col("gid") == gid, F.struct(-F.col("n"), key)))

    return counts.agg(
        F.coalesce(F.sum(F.when(by_visitor, F.col("n"))), F.lit(0)).alias("totalEvents"),
        F.count_if(by_visitor & F.col("visitor_id").isNotNull()).alias("activeUsers"),
        top("resource_id", 3).alias("topResource"),
        top("resource_category", 5).alias("topCategory"),
    ).select(d.alias("day"), "totalEvents", "activeUsers", "topResource", "topCategory")


def error_rates(events: DataFrame, interval_seconds: int = 300, threshold: float = 10.0) -> DataFrame:
    """Event rate and failure share per fixed interval aligned to 00:00 UTC, with an alert above ``threshold`` percent."""
    per = events.groupBy(utc_window_start("timestamp", interval_seconds).alias("intervalStart")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_status") == "failure").alias("failures"),
    )
    share = F.col("failures") * 100.0 / F.col("events")
    return per.select(
        "intervalStart",
        "events",
        (F.col("events") / float(interval_seconds)).alias("eventsPerSecond"),
        "failures",
        share.alias("failureShare"),
        (share > threshold).alias("alert"),
    )


def approx_resource_visitors(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct visitors per resource (HyperLogLog++, relative error ``rsd``)."""
    return events.groupBy("resource_id").agg(F.approx_count_distinct("visitor_id", rsd).alias("approxVisitors"))


def lifecycle_tier(as_of, live_days: int = 365, retention_days: int = 730) -> Column:
    """'live', 'archived' or 'expired' for an event time under the retention policy."""
    t = F.lit(as_of).cast("timestamp")
    return (
        F.when(F.col("timestamp") >= days_before(t, live_days), "live")
        .when(F.col("timestamp") >= days_before(t, retention_days), "archived")
        .otherwise("expired")
    )


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Rejected portal rows per reason, with the distinct event ids they carry."""
    return quarantined_portal_events(raw).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("event_id").alias("eventIds")
    )
