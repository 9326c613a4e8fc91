"""Streaming counts of listens and listeners.

Each job takes a stream of raw listen messages and a dedicated output directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, when, window
from pyspark.sql.types import StructType

from playlytics.functions import utc
from playlytics.functions.events import full_name, is_qualified, state_code
from playlytics.functions.nulls import all_not_null
from playlytics.operators.conform import LISTEN_ORDER, SESSION_DAY, with_durations
from playlytics.operators.ranking import top_n_per_group
from playlytics.operators.skew import join_per_key
from playlytics.sources.literals import empty_dataframe
from playlytics.streaming.delta_table import DeltaTable
from playlytics.streaming.events import (
    ALLOWED_CLOCK_LEAD_SECONDS,
    first_occurrences,
    timed_events,
)
from playlytics.streaming.live_table import LiveTable
from playlytics.streaming.runner import LiveJob, Pace
from playlytics.topics import LISTENS, STAGED_DATE

ALLOWED_LATENESS_SECONDS = 2 * utc.HOUR

CHART_WINDOW = "1 hour"
CHART_STEP = "15 minutes"
CHART_SIZE = 5

_LEDGER_FIELDS = ["userId", "sessionId", *LISTEN_ORDER]


def start_daily_users(messages: DataFrame, root: str, pace: Pace = Pace()) -> LiveJob:
    """Maintain exact distinct listener counts per day, gender and account type."""
    fields = ["ts", "gender", "level", "firstName", "lastName"]
    listens = timed_events(messages, LISTENS, fields, pace.horizon)
    dedup_key = [
        window("ts", "1 day"),
        "gender",
        "level",
        full_name().alias("username"),
    ]
    new_listeners = first_occurrences(listens, dedup_key).select(
        utc.date("window.start").alias("t_date"),
        "gender",
        col("level").alias("type"),
        all_not_null("username").cast("long").alias("amount"),
    )
    key = "t_date date, gender string, type string"
    counts = _DailyTotals(messages.sparkSession, root, key, ["amount"], col("t_date"))
    return counts.follow(new_listeners, pace)


def start_hourly_state_listens(
    messages: DataFrame, root: str, pace: Pace = Pace()
) -> LiveJob:
    """Maintain total and paid listen counts per hour and state.

    Lateness is measured against each message's broker timestamp, so the counts do not depend on
    batch boundaries.
    """
    delay = utc.seconds_between("ts", "broker_ts")
    on_time = (
        timed_events(messages, LISTENS, ["ts", "state", "level"])
        .filter(delay.between(-ALLOWED_CLOCK_LEAD_SECONDS, ALLOWED_LATENESS_SECONDS))
        .select(
            utc.hour_start("ts").alias("hour_start"),
            state_code().alias("state_code"),
            lit(1).alias("listens"),
            col("level").eqNullSafe("paid").cast("int").alias("paid_listens"),
        )
    )
    key = "hour_start timestamp, state_code string"
    metrics = ["listens", "paid_listens"]
    counts = _DailyTotals(
        messages.sparkSession, root, key, metrics, utc.date("hour_start")
    )
    return counts.follow(on_time, pace.without_horizon())


def start_sliding_artist_chart(
    messages: DataFrame, root: str, pace: Pace = Pace()
) -> LiveJob:
    """Maintain the five most played artists per one-hour window, sliding every 15 minutes."""
    counts = (
        timed_events(messages, LISTENS, ["ts", "artist"], pace.horizon)
        .filter(all_not_null("artist"))
        .groupBy(window("ts", CHART_WINDOW, CHART_STEP), "artist")
        .agg(count("*").alias("listens"))
        .select(col("window.start").alias("window_start"), "artist", "listens")
    )
    return _Charts(messages.sparkSession, root).follow(counts, pace)


def start_artist_streams(
    messages: DataFrame, root: str, pace: Pace = Pace()
) -> LiveJob:
    """Maintain counts of listens and qualified streams per day and artist."""
    listens = _ledger_rows(timed_events(messages, LISTENS, _LEDGER_FIELDS))
    return ArtistStreams(messages.sparkSession, root).follow(
        listens, pace.without_horizon()
    )


class _DailyTotals(LiveTable):
    """Running totals per key, partitioned by ``day`` and incremented by each batch."""

    def __init__(
        self, spark: SparkSession, root: str, key: str, metrics: list[str], day: Column
    ):
        schema = StructType.fromDDL(key)
        self._key = schema.fieldNames()
        self._totals = metrics
        for name in metrics:
            schema.add(name, "long")
        super().__init__(spark, root, schema, {"t_date": day})

    def merge(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._totals)
        return existing.unionByName(changes).groupBy(*self._key).agg(*sums)


class _Charts(LiveTable):
    """Top artists per window.

    Counts only increase, so re-ranking needs just the previous top artists and the changed counts.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = "window_start timestamp, position int, artist string, listens bigint"
        partitions = {"t_date": utc.date("window_start")}
        super().__init__(spark, root, StructType.fromDDL(schema), partitions)

    def merge(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = existing.drop("position").join(
            changes, ["window_start", "artist"], "left_anti"
        )
        order = [desc("listens"), "artist"]
        return top_n_per_group(
            unchanged.unionByName(changes), ["window_start"], order, CHART_SIZE
        )


class ArtistStreams(DeltaTable):
    """Daily listen and qualified stream counts per artist.

    A listen can shorten the duration of the preceding one, however long ago that one arrived, so
    all listens are kept in a ledger partitioned by day. Each batch recomputes only the affected
    sessions, with and without its own listens, and writes the difference.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType.fromDDL(
            "t_date date, artist string, listens long, streams long"
        )
        super().__init__(spark, root, schema, _sum_artist_days)
        ledger_schema = _ledger_rows(
            empty_dataframe(spark, LISTENS.event_schema)
        ).schema
        self._ledger = DeltaTable(
            spark, f"{root}/ledger", ledger_schema, partition_by=[STAGED_DATE]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self._ledger.apply(batch, batch_id)
            super().apply(self._bookings(batch, batch_id), batch_id)
        finally:
            batch.unpersist()

    def _bookings(self, batch: DataFrame, batch_id: int) -> DataFrame:
        entries = batch.withColumn("sign", lit(1))
        sign = col("sign")
        if batch_id > 0:
            affected = self._earlier_in_sessions(batch, batch_id)
            entries = entries.unionByName(
                affected.withColumn("sign", explode(lit([-1, 1])))
            )
        return with_durations(entries, (*SESSION_DAY, "sign")).select(
            col(STAGED_DATE).alias("t_date"),
            "artist",
            sign.alias("listens"),
            when(is_qualified(), sign).otherwise(0).alias("streams"),
        )

    def _earlier_in_sessions(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return listens from earlier batches that match ``batch`` on session and day."""
        day_counts = dict(batch.groupBy(STAGED_DATE).count().collect())
        partition_glob = f"{STAGED_DATE}={{{','.join(map(str, day_counts))}}}"
        history = self._ledger.read_before(batch_id, partition_glob)
        sessions = batch.select(*SESSION_DAY).distinct()
        return join_per_key(
            history, sessions, SESSION_DAY, key_count=sum(day_counts.values())
        )


def _ledger_rows(listens: DataFrame) -> DataFrame:
    return listens.select(*_LEDGER_FIELDS, utc.date("ts").alias(STAGED_DATE))


def _sum_artist_days(deltas: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("listens", "streams"))
    return deltas.groupBy("t_date", "artist").agg(*sums)
