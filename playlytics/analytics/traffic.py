"""Traffic analytics: sessions, navigation paths, clients and errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    stack,
    try_divide,
    when,
)

from playlytics.functions import utc
from playlytics.functions.nulls import all_not_null
from playlytics.functions.ordering import first_by, last_by
from playlytics.functions.text import client_app, client_device
from playlytics.graph.markov import reach_probabilities
from playlytics.operators.sessions import VIEW_ORDER, page_moves
from playlytics.operators.skew import apply_by_key


def session_summary(staged_views: DataFrame) -> DataFrame:
    """Summarise each session's time range, activity, errors, and entry and exit pages."""
    views = staged_views.filter(all_not_null("sessionId", "ts", "page"))
    views = views.select("sessionId", *VIEW_ORDER, "status", "userId")
    return apply_by_key(views, ["sessionId"], _summarise_sessions)


def page_transitions(staged_views: DataFrame) -> DataFrame:
    """Compute page transition counts and probabilities. Null marks a session's start or end."""
    transition_counts = page_moves(staged_views)
    count = col("transitions")
    # Each view has one outgoing transition, so outgoing minus incoming gives the session starts.
    session_starts = (
        transition_counts.select(
            stack(lit(2), "from_page", count, "to_page", -count).alias("page", "left")
        )
        .filter(all_not_null("page"))
        .groupBy(col("page").alias("to_page"))
        .agg(F.sum("left").alias("transitions"))
        .filter(count > 0)
    )
    transitions = transition_counts.unionByName(
        session_starts, allowMissingColumns=True
    )
    totals = (
        transitions.groupBy("from_page")
        .agg(F.sum(count).alias("total"))
        .toDF("page", "total")
    )
    return transitions.join(totals, col("from_page").eqNullSafe(col("page"))).select(
        "from_page", "to_page", count, (count / col("total")).alias("probability")
    )


def page_upgrade_probability(
    staged_views: DataFrame, target_page: str = "Upgraded"
) -> DataFrame:
    """Compute the probability of reaching ``target_page`` from each page within the session.

    Navigation is modelled as a first-order Markov chain: only the current page affects the next.
    """
    transition_counts = page_moves(staged_views).toDF("state", "successor", "count")
    return reach_probabilities(transition_counts, target_page).toDF(
        "page", "page_views", "probability"
    )


def client_usage(staged_views: DataFrame) -> DataFrame:
    """Count page views, sessions and accounts per day, app and device."""
    # The user agent is constant within a session, so pre-aggregate to parse far fewer strings.
    sessions = staged_views.groupBy(
        utc.date("ts").alias("t_date"), "userAgent", "sessionId", "userId"
    ).count()
    return sessions.groupBy(
        "t_date",
        client_app("userAgent").alias("app"),
        client_device("userAgent").alias("device"),
    ).agg(
        F.sum("count").alias("page_views"),
        count_distinct("sessionId").alias("sessions"),
        count_distinct("userId").alias("users"),
    )


def page_error_rates(staged_views: DataFrame) -> DataFrame:
    """Compute error counts, error rates and affected account counts per hour and page."""
    status = col("status")
    is_error = status.between(400, 599)
    return (
        staged_views.filter(all_not_null("ts"))
        .groupBy(utc.hour_start("ts").alias("hour_start"), "page")
        .agg(
            F.count("*").alias("page_views"),
            count_if(status.between(400, 499)).alias("client_errors"),
            count_if(status.between(500, 599)).alias("server_errors"),
            try_divide(count_if(is_error), F.count(status)).alias("error_rate"),
            count_distinct(when(is_error, col("userId"))).alias("affected_users"),
        )
    )


def _summarise_sessions(views: DataFrame) -> DataFrame:
    sessions = views.distinct().groupBy("sessionId")
    return sessions.agg(
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        F.count("*").alias("page_views"),
        count_if(col("page") == "Play").alias("plays"),
        count_if(col("status") >= 400).alias("errors"),
        count_distinct("userId").alias("accounts"),
        first_by("page", VIEW_ORDER).alias("entry_page"),
        last_by("page", VIEW_ORDER).alias("exit_page"),
    )
