"""Audience metrics: active users, retention and subscriptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnull,
    lead,
    least,
    lit,
    lower,
    min_by,
    sequence,
    struct,
    when,
)

from playlytics.functions import utc
from playlytics.functions.nulls import all_not_null
from playlytics.operators.combine import union_all
from playlytics.operators.plays import streams
from playlytics.operators.skew import join_per_key
from playlytics.operators.timelines import Timelines, apply_with_timelines
from playlytics.topics import EVENT_DATE

ACTIVITY_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}
"""Lookback window, in calendar days, for each active-user metric."""

FUNNEL_DAYS = 7


def rolling_active_users(listens: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for every day with a listen.

    For each date, a user is attributed only to their most recent active day. This replaces three
    distinct counts with sums over a small histogram of active days and the gaps that follow them.
    """
    max_days = max(ACTIVITY_WINDOW_DAYS.values())
    next_active = lead(EVENT_DATE).over(
        Window.partitionBy("username").orderBy(EVENT_DATE)
    )
    gap_counts = (
        listens.select("username", EVENT_DATE)
        .filter(all_not_null("username", EVENT_DATE))
        .distinct()
        .withColumn("pause", least(datediff(next_active, EVENT_DATE), lit(max_days)))
        .groupBy(EVENT_DATE, "pause")
        .count()
    )
    active_user_aggs = (
        F.sum(when(col("age") < days, col("count"))).alias(name)
        for name, days in ACTIVITY_WINDOW_DAYS.items()
    )
    return (
        gap_counts.withColumn("age", explode(sequence(lit(0), col("pause") - 1)))
        .groupBy(date_add(EVENT_DATE, "age").alias("t_date"))
        .agg(*active_user_aggs)
        .filter(col("daily_users") > 0)
        .withColumn("stickiness", col("daily_users") / col("monthly_users"))
    )


def listening_streaks(listens: DataFrame) -> DataFrame:
    """Count each listener's days with a stream and find their longest consecutive-day streak."""
    active_days = (
        streams(listens, "username", "t_date").select("username", "t_date").distinct()
    )
    # Gaps and islands: with one row per user-day, date minus row number is constant in a streak.
    row_number = F.row_number().over(Window.partitionBy("username").orderBy("t_date"))
    streaks = (
        active_days.withColumn("streak", date_sub("t_date", row_number))
        .groupBy("username", "streak")
        .agg(
            count("*").alias("days"),
            F.min("t_date").alias("start"),
            F.max("t_date").alias("end"),
        )
    )
    return streaks.groupBy("username").agg(
        F.sum("days").alias("active_days"),
        count("*").alias("streaks"),
        F.max("days").alias("longest_streak"),
        min_by("start", struct(-col("days"), "start")).alias("longest_start"),
        F.max("end").alias("last_active"),
    )


def cohort_retention(staged_listens: DataFrame) -> DataFrame:
    """Compute weekly listener retention for each registration-week cohort."""
    registration_ts = F.min(utc.from_millis(col("registration")))
    accounts = (
        staged_listens.filter(all_not_null("userId"))
        .groupBy("userId")
        .agg(
            utc.week_start(registration_ts).alias("cohort_week"),
            collect_set(utc.week_start("ts")).alias("weeks"),
        )
        .filter(all_not_null("cohort_week"))
    )
    # Append a null sentinel week to every account, so that its count gives the cohort size.
    weekly_counts = (
        accounts.withColumn(
            "week", explode(array_append("weeks", lit(None).cast("date")))
        )
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
    )
    return weekly_counts.filter(col("week") >= col("cohort_week")).select(
        "cohort_week",
        (datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        "cohort_size",
        "active_users",
        (col("active_users") / col("cohort_size")).alias("retention"),
    )


def level_history(staged_views: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension (SCD) of each account's free and paid periods.

    A period is valid from its first page view until the next period starts. If an account has both
    levels at the same timestamp, ``paid`` takes precedence.
    """
    level = lower("level")
    views = (
        staged_views.filter(all_not_null("userId", "ts"))
        .filter(level.isin("free", "paid"))
        .select("userId", "ts", (level == "paid").alias("is_paid"))
    )
    return apply_with_timelines(views, ["userId"], _build_level_periods).select(
        "userId",
        col("version").cast("int"),
        when(col("is_paid"), "paid").otherwise("free").alias("level"),
        col("ts").alias("valid_from"),
        col("next.ts").alias("valid_to"),
        isnull("next").alias("is_current"),
    )


def subscriber_movements(history: DataFrame) -> DataFrame:
    """Compute daily changes in the number of paid accounts from :func:`level_history` output.

    ``first_seen_paid`` counts accounts that were already paying when they first appeared.
    ``subscribers`` counts accounts whose latest known level is paid at the end of the day.
    """
    is_paid = col("level") == "paid"
    is_first = col("version") == 1
    net_change = col("first_seen_paid") + col("upgrades") - col("downgrades")
    cumulative_window = Window.orderBy(
        "t_date"
    )  # Unpartitioned, but only one row per day.
    return (
        history.filter(is_paid | ~is_first)
        .groupBy(utc.date("valid_from").alias("t_date"))
        .agg(
            count_if(is_first).alias("first_seen_paid"),
            count_if(is_paid & ~is_first).alias("upgrades"),
            count_if(~is_paid).alias("downgrades"),
        )
        .withColumn("subscribers", F.sum(net_change).over(cumulative_window))
    )


def upgrade_funnel(staged_views: DataFrame) -> DataFrame:
    """Compute the 7-day upgrade funnel for free accounts, by date of first Plans page view."""
    views = staged_views.filter(all_not_null("userId", "ts"))
    page = col("page")
    entered = (
        views.filter((page == "Plans") & (col("level") == "free"))
        .groupBy("userId")
        .agg(F.min("ts").alias("entered_ts"), F.min("ts").alias("reached_ts"))
    )
    checked_out = _advance_funnel(entered, views.filter(page == "Checkout"))
    upgraded = _advance_funnel(checked_out, views.filter(page == "Upgraded"))
    steps = {"entered": entered, "checked_out": checked_out, "upgraded": upgraded}
    funnel = union_all(
        accounts.withColumn(name, lit(True)) for name, accounts in steps.items()
    )
    return (
        funnel.groupBy(utc.date("entered_ts").alias("t_date"))
        .agg(*(count(name).alias(name) for name in steps))
        .withColumn("conversion", col("upgraded") / col("entered"))
    )


def _build_level_periods(views: DataFrame, accounts: Timelines) -> DataFrame:
    deduped_views = views.groupBy("userId", "ts").agg(
        bool_or("is_paid").alias("is_paid")
    )
    is_unchanged = col("is_paid").eqNullSafe(col("previous.is_paid"))
    changes = accounts.with_previous(deduped_views, ["ts", "is_paid"]).filter(
        ~is_unchanged
    )
    return accounts.with_next(
        accounts.with_running_sum(changes, "version", lit(1), "ts"), ["ts"]
    )


def _advance_funnel(accounts: DataFrame, views: DataFrame) -> DataFrame:
    """Return the ``accounts`` with a view after their previous step, within the funnel window."""
    in_window = utc.seconds_between("entered_ts", "ts") <= FUNNEL_DAYS * utc.DAY
    # Adding the day to the join key reduces hot-account skew and drops out-of-window views early.
    first_day = utc.time_bucket("entered_ts", utc.DAY)
    account_days = accounts.withColumn(
        "slot", explode(sequence(first_day, first_day + FUNNEL_DAYS))
    )
    return (
        join_per_key(
            views.withColumn("slot", utc.time_bucket("ts", utc.DAY)),
            account_days,
            ["userId", "slot"],
        )
        .filter((col("ts") > col("reached_ts")) & in_window)
        .groupBy("userId", "entered_ts")
        .agg(F.min("ts").alias("reached_ts"))
    )
