"""Alert jobs over ``pager_events`` and the ``on_call`` roster.

Rows equal in ``event_id`` are repeated deliveries of one alert. Paging picks
an engineer by a hash of the alert id, so the choice is the same on every retry
and on every replay of the stream. The roster is a handful of rows, and
Spark picks the join by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.hashing import md5_slot
from countwise.functions.timefn import hour_of
from countwise.operators.basic import one_per_key
from countwise.operators.ordered import whole_table_totals
from countwise.operators.sessions import session_buckets, sessions_of
from countwise.operators.sinks import write_table
from countwise.session import run_dir
from countwise.sources.tables import read_table

DISTINCT_ALERTS_SQL = "(SELECT DISTINCT event_id, application, description, date FROM pager_events)"


def alerts(events: DataFrame) -> DataFrame:
    """One row per alert."""
    return one_per_key(events, ["event_id"], "application", "description", "date")


def with_slot(alerts_df: DataFrame, n_slots: int) -> DataFrame:
    return alerts_df.withColumn("slot", md5_slot("event_id", n_slots))


def assign_on_call(events: DataFrame, on_call: DataFrame) -> DataFrame:
    """Each alert with the engineer and email of the roster slot its id hashes to."""
    n_slots = on_call.count()
    paged = with_slot(alerts(events).select("event_id", "application"), n_slots)
    return paged.join(on_call, "slot").select("event_id", "application", "engineer", "email")


def _slot_sql() -> str:
    return """(CAST(('0x' || substr(md5(event_id::VARCHAR), 1, 8)) AS UBIGINT) % (SELECT count(*) FROM on_call))"""


ASSIGN_ON_CALL_SQL = f"""
SELECT a.event_id, a.application, o.engineer, o.email
FROM (SELECT DISTINCT event_id, application FROM pager_events) a
JOIN on_call o ON o.slot = {_slot_sql()}
"""


def run_assign_on_call(spark: SparkSession, tables: str) -> DataFrame:
    """Page every alert and write one notification row per alert."""
    result = assign_on_call(read_table(spark, tables, "pager_events"),
                            read_table(spark, tables, "on_call"))
    return write_table(result, f"{run_dir(spark, 'assign_on_call')}/notifications")


def alerts_per_engineer(events: DataFrame, on_call: DataFrame) -> DataFrame:
    """Alerts paged to each roster row (0 when none)."""
    n_slots = on_call.count()
    per_slot = (with_slot(one_per_key(events, ["event_id"]), n_slots)
                .groupBy("slot").agg(F.count(F.lit(1)).alias("n_alerts")))
    return (on_call.join(per_slot, "slot", "left")
            .select("engineer", "email", F.coalesce("n_alerts", F.lit(0)).cast("bigint").alias("n_alerts")))


ALERTS_PER_ENGINEER_SQL = f"""
SELECT o.engineer, o.email, count(a.event_id)::BIGINT AS n_alerts
FROM on_call o LEFT JOIN (SELECT DISTINCT event_id FROM pager_events) a ON o.slot = {_slot_sql()}
GROUP BY o.engineer, o.email
"""


def run_alerts_per_engineer(spark: SparkSession, tables: str) -> DataFrame:
    return alerts_per_engineer(read_table(spark, tables, "pager_events"),
                               read_table(spark, tables, "on_call"))


def alerts_for_application(events: DataFrame, application: str = "checkout-api") -> DataFrame:
    """Alerts of one application, matched exactly; the filter reaches the parquet scan."""
    return alerts(events.filter(F.col("application") == application)).select(
        "event_id", "description", "date")


ALERTS_FOR_APPLICATION_SQL = """
SELECT DISTINCT event_id, description, date FROM pager_events WHERE application = 'checkout-api'
"""


def run_alerts_for_application(spark: SparkSession, tables: str,
                               application: str = "checkout-api") -> DataFrame:
    return alerts_for_application(read_table(spark, tables, "pager_events"), application)


def latest_alert_per_application(events: DataFrame) -> DataFrame:
    """The alert with the greatest date (then event_id) of each application."""
    latest = F.max_by(F.struct("event_id", "description", "date"), F.struct("date", "event_id"))
    return (events.groupBy("application").agg(latest.alias("_a"))
            .select("application", "_a.event_id", "_a.description", "_a.date"))


LATEST_ALERT_PER_APPLICATION_SQL = f"""
SELECT application, event_id, description, date FROM {DISTINCT_ALERTS_SQL}
QUALIFY row_number() OVER (PARTITION BY application ORDER BY date DESC, event_id DESC) = 1
"""


def run_latest_alert_per_application(spark: SparkSession, tables: str) -> DataFrame:
    return latest_alert_per_application(read_table(spark, tables, "pager_events"))


def alert_counts_by_hour(events: DataFrame) -> DataFrame:
    """Alerts per application and hour of raising; late arrivals count in their own hour."""
    return (one_per_key(events, ["event_id"], "application", hour_of("date").alias("hour"))
            .groupBy("application", "hour").agg(F.count(F.lit(1)).alias("n_alerts")))


ALERT_COUNTS_BY_HOUR_SQL = f"""
SELECT application, time_bucket(INTERVAL 1 HOUR, date) AS hour, count(*)::BIGINT AS n_alerts
FROM {DISTINCT_ALERTS_SQL} GROUP BY 1, 2
"""


def run_alert_counts_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    return alert_counts_by_hour(read_table(spark, tables, "pager_events"))


def alert_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of alerts per application, closed after ``gap_minutes`` quiet, with running totals."""
    once = alerts(events).select("application", "date", F.lit(1).alias("one"))
    buckets = session_buckets(once, "application", "date", "one", gap_minutes * 60)
    return (sessions_of(buckets, "application", gap_minutes * 60)
            .withColumnsRenamed({"total": "n_alerts", "cumulative": "cumulative_alerts"}))


ALERT_SESSIONS_SQL = """
WITH a AS (SELECT DISTINCT event_id, application, date FROM pager_events),
p AS (SELECT *, lag(date) OVER (PARTITION BY application ORDER BY date, event_id) AS prev FROM a),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY application ORDER BY date, event_id) AS sid FROM p),
g AS (SELECT application, sid, min(date) AS session_start, max(date) + INTERVAL 30 MINUTE AS session_end,
             count(*) AS n_alerts FROM s GROUP BY application, sid)
SELECT application, session_start, session_end, n_alerts::BIGINT AS n_alerts,
       (sum(n_alerts) OVER (PARTITION BY application ORDER BY session_start))::BIGINT AS cumulative_alerts
FROM g
"""


def run_alert_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return alert_sessions(read_table(spark, tables, "pager_events"))


def late_alerts(events: DataFrame) -> DataFrame:
    """Alerts raised before some alert that arrived earlier (smaller event_id), with the lateness.

    Lateness needs the running maximum of ``date`` over all earlier arrivals, a
    global order; it is computed range by range of ``event_id`` so the running
    maximum never runs in one task.
    """
    out = whole_table_totals(alerts(events).select("event_id", "application", "date")
                             .withColumn("_us", F.unix_micros("date")),
                             order=[F.col("event_id")], maxes=["_us"], exclusive=True)
    lateness = F.floor((F.col("_us_running") - F.col("_us")) / F.lit(1_000_000)).cast("bigint")
    return (out.withColumn("lateness_seconds", lateness)
            .filter(F.col("_us_running") > F.col("_us"))
            .select("event_id", "application", "date", "lateness_seconds"))


LATE_ALERTS_SQL = """
WITH a AS (SELECT DISTINCT event_id, application, date FROM pager_events),
m AS (SELECT *, max(date) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM a)
SELECT event_id, application, date,
       floor((epoch_us(prev_max) - epoch_us(date)) / 1000000)::BIGINT AS lateness_seconds
FROM m WHERE prev_max > date
"""


def run_late_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return late_alerts(read_table(spark, tables, "pager_events"))


def alert_cascades(events: DataFrame, window_seconds: int = 60) -> DataFrame:
    """How many alerts of each application come shortly before or after one of another application.

    Time is cut into buckets as wide as the window. An alert has a follower in its own bucket
    if the other application's last alert there is later, and in the next bucket if the first
    alert there is near enough; earlier alerts likewise. So the first and last alert of each
    application and bucket decide everything, and no pairs of alerts are built, however many
    a burst holds.
    """
    window = window_seconds * 1_000_000
    counted = (one_per_key(events, ["event_id"], "application", F.unix_micros("date").alias("at"))
               .groupBy("application", "at").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("bucket", F.floor(F.col("at") / window)))
    spans = counted.groupBy("application", "bucket").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    # Each span as seen from its own bucket (0), from the one before it (-1) and from the one after it (1).
    seen = spans.select("*", F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)])).alias("from"))
    around = seen.groupBy((F.col("bucket") + F.col("from")).alias("bucket"),
                          F.col("application").alias("other_application")).agg(
        F.max(F.when(F.col("from") == 0, F.col("last"))).alias("last_here"),
        F.min(F.when(F.col("from") == -1, F.col("first"))).alias("first_after"),
        F.min(F.when(F.col("from") == 0, F.col("first"))).alias("first_here"),
        F.max(F.when(F.col("from") == 1, F.col("last"))).alias("last_before"))
    at = F.col("at")
    followed = (F.col("last_here") > at) | (F.col("first_after") <= at + window)
    preceded = (F.col("first_here") < at) | (F.col("last_before") >= at - window)
    pairs = (counted.join(around, "bucket").filter(F.col("application") != F.col("other_application"))
             .groupBy("application", "other_application")
             .agg(F.sum(F.when(followed, F.col("n")).otherwise(0)).alias("n_followed"),
                  F.sum(F.when(preceded, F.col("n")).otherwise(0)).alias("n_preceded"))
             .filter("n_followed > 0 or n_preceded > 0"))
    totals = counted.groupBy("application").agg(F.sum("n").alias("n_alerts"))
    return pairs.join(totals, "application").select(
        "application", "other_application", "n_alerts", "n_followed", "n_preceded")


ALERT_CASCADES_SQL = """
WITH a AS (SELECT DISTINCT event_id, application, date FROM pager_events),
p AS (SELECT x.application, y.application AS other_application, x.event_id,
             bool_or(y.date > x.date) AS followed, bool_or(y.date < x.date) AS preceded
      FROM a x JOIN a y ON y.application <> x.application AND y.date <> x.date
                       AND y.date BETWEEN x.date - INTERVAL 1 MINUTE AND x.date + INTERVAL 1 MINUTE
      GROUP BY ALL)
SELECT application, other_application, (SELECT count(*) FROM a WHERE a.application = p.application) AS n_alerts,
       count_if(followed)::BIGINT AS n_followed, count_if(preceded)::BIGINT AS n_preceded
FROM p GROUP BY application, other_application
"""


def run_alert_cascades(spark: SparkSession, tables: str) -> DataFrame:
    return alert_cascades(read_table(spark, tables, "pager_events"))
