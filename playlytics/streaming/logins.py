"""Streaming jobs over login events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    element_at,
    explode,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    window,
)

from playlytics.functions import utc
from playlytics.functions.nulls import all_not_null
from playlytics.streaming.events import timed_events
from playlytics.streaming.live_table import LiveTable, append_by_day
from playlytics.streaming.runner import LiveJob, Pace
from playlytics.topics import AUTH, LISTENS

ALERT_WINDOW = "10 minutes"
ALERT_FAILURES = 5

LISTEN_WITHIN_SECONDS = 10 * utc.MINUTE
DEFAULT_SALTS = 4

PAIR_PARTITIONS = ("login_partition", "listen_partition")
"""Together with the two offsets, the unique key of a pair on multi-partition topics."""

_JOIN_PERIOD_SECONDS = 30 * utc.MINUTE


def start_login_failure_alerts(
    messages: DataFrame, root: str, pace: Pace = Pace()
) -> LiveJob:
    """Upsert an alert when a session reaches five failed logins in a ten-minute window.

    The state is the set of failure timestamps per window. The set deduplicates redelivered messages
    before the shuffle, and its size is bounded by the number of milliseconds in the window.
    """
    failure_times = col("times")
    alerts = (
        timed_events(messages, AUTH, ["sessionId", "ts", "success"], pace.horizon)
        .filter(all_not_null("sessionId") & ~col("success"))
        .groupBy("sessionId", window("ts", ALERT_WINDOW))
        .agg(sort_array(collect_set("ts")).alias("times"))
        .filter(size(failure_times) >= ALERT_FAILURES)
        .select(
            "sessionId",
            col("window.start").alias("window_start"),
            size(failure_times).cast("long").alias("failures"),
            element_at(failure_times, ALERT_FAILURES).alias("alert_ts"),
            element_at(failure_times, -1).alias("last_ts"),
        )
    )
    partition_by = {"t_date": utc.date("window_start")}
    return _Alerts(messages.sparkSession, root, alerts.schema, partition_by).follow(
        alerts, pace
    )


def start_login_listens(
    auth_messages: DataFrame,
    listen_messages: DataFrame,
    root: str,
    pace: Pace = Pace(),
    salts: int = DEFAULT_SALTS,
) -> LiveJob:
    """Join each login to its session's listens in the next ten minutes and append the pairs.

    The join key includes a 30-minute time bucket, so even a long-running session is spread across
    state partitions and each listen is compared only with nearby logins. To handle skew from
    duplicates within a bucket, listens are salted over ``salts`` keys and logins are replicated to
    each key. ``salts`` must not change once the job has a checkpoint.
    """
    session_keys = ["userId", "sessionId"]
    max_delay = make_dt_interval(secs=lit(LISTEN_WITHIN_SECONDS))
    period = utc.time_bucket("ts", _JOIN_PERIOD_SECONDS)
    last_period = utc.time_bucket(col("ts") + max_delay, _JOIN_PERIOD_SECONDS)
    # The input partition ID covers sources without offsets. Both are stable across retries.
    salt = pmod(F.hash("msg_offset", spark_partition_id()), lit(salts))
    logins = (
        timed_events(
            auth_messages, AUTH, [*session_keys, "ts", "success"], pace.horizon
        )
        .filter(all_not_null(*session_keys) & col("success"))
        .withColumn("period", explode(sequence(period, last_period)))
        .withColumn("salt", explode(lit(list(range(salts)))))
        .withColumnsRenamed({"msg_offset": "login_offset", "ts": "login_ts"})
        .withColumnRenamed("partition", "login_partition")
    )
    listens = (
        timed_events(
            listen_messages,
            LISTENS,
            [*session_keys, "ts", "artist", "song"],
            pace.horizon,
        )
        .filter(all_not_null(*session_keys))
        .withColumns(
            {"period": period, "salt": salt, "listen_partition": col("partition")}
        )
        .withColumnsRenamed({"msg_offset": "listen_offset", "ts": "listen_ts"})
    )
    login_ts = col("login_ts")
    offsets = ["login_offset", "listen_offset"]
    pairs = (
        logins.join(listens, [*session_keys, "period", "salt"])
        .filter(col("listen_ts").between(login_ts, login_ts + max_delay))
        .select(
            *offsets,
            *session_keys,
            login_ts,
            "listen_ts",
            "artist",
            "song",
            *PAIR_PARTITIONS
        )
    )
    return append_by_day(pairs, root, "listen_ts", pace)


class _Alerts(LiveTable):
    """Alert table, upserted by session and window start."""

    def merge(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(
            updates, ["sessionId", "window_start"], "left_anti"
        ).unionByName(updates)
