"""Login metrics: success rates, time to first listen and brute-force detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    floor,
    isnull,
    last,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_micros,
    when,
)

from playlytics.functions import utc
from playlytics.functions.events import state_code
from playlytics.functions.nulls import all_not_null
from playlytics.functions.ordering import first_by
from playlytics.operators.combine import union_all
from playlytics.operators.runs import merge_into_runs
from playlytics.operators.skew import apply_by_key, join_per_key

FIRST_LISTEN_SECONDS = 30 * utc.MINUTE

BURST_MAX_GAP_SECONDS = 5 * utc.MINUTE
BURST_MIN_FAILURES = 5

_PERIOD_KEYS = ("userId", "period")


def login_success_rates(staged_logins: DataFrame) -> DataFrame:
    """Compute login success rates and count accounts with only failed logins, per day and state."""
    success = col("success")
    successes = F.sum("successes")
    failures = F.sum("failures")
    account_stats = (
        staged_logins.filter(all_not_null("ts"))
        .distinct()
        .groupBy(
            utc.date("ts").alias("t_date"), state_code().alias("state_code"), "userId"
        )
        .agg(
            count("*").alias("attempts"),
            count_if(success).alias("successes"),
            count_if(~success).alias("failures"),
        )
    )
    is_locked_out = (
        all_not_null("userId") & (col("failures") > 0) & (col("successes") == 0)
    )
    return account_stats.groupBy("t_date", "state_code").agg(
        F.sum("attempts").alias("attempts"),
        successes.alias("successes"),
        failures.alias("failures"),
        try_divide(successes, successes + failures).alias("success_rate"),
        count_if(is_locked_out).alias("locked_out_users"),
    )


def login_to_first_listen(
    staged_logins: DataFrame, staged_listens: DataFrame
) -> DataFrame:
    """Match each successful login to the account's first listen in the next 30 minutes, if any.

    Joining on the account would produce a cross product of a shared account's logins and listens.
    Instead, both are unioned and sorted within 30-minute buckets, with each login replicated into
    the two buckets that its lookahead window overlaps.
    """
    period = utc.time_bucket("ts", FIRST_LISTEN_SECONDS)
    logins = staged_logins.filter("success").select(
        "userId", "ts", explode(array(period, period + 1)).alias("period")
    )
    listens = staged_listens.select(
        "userId",
        "ts",
        period.alias("period"),
        "artist",
        "song",
        lit(True).alias("is_listen"),
    )
    events = union_all([logins, listens]).filter(all_not_null("userId", "ts"))
    matches = apply_by_key(
        events, _PERIOD_KEYS, _logins_with_next_listen, _match_logins_in_skewed_periods
    )
    in_window = utc.seconds_between("ts", "listen.ts") <= FIRST_LISTEN_SECONDS
    wait_micros = unix_micros("listen.ts") - unix_micros("ts")
    return (
        matches.groupBy("userId", "ts")
        .agg(F.min(when(in_window, col("listen"))).alias("listen"))
        .select(
            "userId",
            col("ts").alias("login_ts"),
            col("listen.ts").alias("listen_ts"),
            "listen.artist",
            "listen.song",
            floor(wait_micros / 1000).alias("wait_ms"),
        )
    )


def failed_login_bursts(staged_logins: DataFrame) -> DataFrame:
    """Detect bursts of five or more failed logins per account, with gaps of at most five minutes.

    ``got_in`` is true if a login succeeded during the burst or within five minutes after it.
    """
    attempts = staged_logins.filter(all_not_null("userId", "ts", "success"))
    failures = attempts.filter(~col("success")).select("userId", "ts").distinct()
    ts = col("ts")
    intervals = failures.withColumns({"started": ts, "ended": ts, "failures": lit(1)})
    runs = merge_into_runs(intervals, ["userId"], BURST_MAX_GAP_SECONDS, ["failures"])
    # Join attempts to bursts on five-minute buckets; each bucket matches at most two bursts.
    periods = sequence(
        utc.time_bucket("started", BURST_MAX_GAP_SECONDS),
        utc.time_bucket("ended", BURST_MAX_GAP_SECONDS) + 1,
    )
    bursts = runs.filter(col("failures") >= BURST_MIN_FAILURES)
    bucketed_bursts = bursts.withColumn("period", explode(periods))
    in_window = (ts >= col("started")) & (
        utc.seconds_between("ended", ts) <= BURST_MAX_GAP_SECONDS
    )
    bucketed_attempts = attempts.withColumn(
        "period", utc.time_bucket("ts", BURST_MAX_GAP_SECONDS)
    )
    return (
        join_per_key(bucketed_attempts, bucketed_bursts, ["userId", "period"])
        .filter(in_window)
        .groupBy("userId", "started", "ended", "failures")
        .agg(
            count_distinct(when(~col("success"), col("sessionId"))).alias("sessions"),
            bool_or("success").alias("got_in"),
        )
        .withColumnsRenamed({"started": "first_ts", "ended": "last_ts"})
    )


def _match_logins_in_skewed_periods(events: DataFrame) -> DataFrame:
    """Return two rows per login: its next listen in the same second, and in a later second.

    To handle skewed periods, events are only sorted within one-second buckets. For the period-wide
    sort, each second is reduced to its first listen and one placeholder row for its logins,
    timestamped at the end of that second.
    """
    bucket_keys = [*_PERIOD_KEYS, "second"]
    bucketed_events = events.distinct().withColumn("second", utc.time_bucket("ts", 1))
    logins = bucketed_events.filter(isnull("is_listen"))
    first_listen = first_by(
        struct("ts", "artist", "song", "is_listen"), ["ts", "artist", "song"]
    )
    first_listens = (
        bucketed_events.filter("is_listen")
        .groupBy(*bucket_keys)
        .agg(first_listen.alias("first"))
    )
    placeholders = logins.select(
        *bucket_keys, timestamp_seconds(col("second") + 1).alias("ts")
    )
    reduced_events = union_all(
        [first_listens.select(*bucket_keys, "first.*"), placeholders.distinct()]
    )
    later_matches = _logins_with_next_listen(reduced_events).select(
        *bucket_keys, "listen"
    )
    same_second_matches = _logins_with_next_listen(bucketed_events, bucket_keys)
    return same_second_matches.unionByName(
        join_per_key(logins, later_matches, bucket_keys)
    ).drop("second")


def _logins_with_next_listen(
    events: DataFrame, keys: Sequence[str] = _PERIOD_KEYS
) -> DataFrame:
    """Backfill each login with its next listen, using the last non-null in reverse time order."""
    descending_window = (
        Window.partitionBy(*keys)
        .orderBy(
            desc("ts"), desc("is_listen"), *map(desc_nulls_first, ["artist", "song"])
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    listen = when(col("is_listen"), struct("ts", "artist", "song"))
    backfilled = events.withColumn(
        "listen", last(listen, ignorenulls=True).over(descending_window)
    )
    return backfilled.filter(isnull("is_listen"))
