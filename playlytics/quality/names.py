"""Checks for name issues that distort the marts: artist spelling variants and shared usernames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, first, when

from playlytics.functions import utc
from playlytics.functions.events import full_name
from playlytics.functions.nulls import all_not_null
from playlytics.functions.text import normalize_name


def artist_spelling_variants(listens: DataFrame) -> DataFrame:
    """Map spellings that differ only in case, spacing or Unicode form to the most common one."""
    spelling_counts = (
        listens.filter(col("artist").rlike(r"[^ \t\r\n]"))
        .groupBy("artist")
        .agg(count("*").alias("listens"))
        .withColumn("normal_form", normalize_name("artist"))
    )
    # Pre-aggregation limits the window input to one row per spelling, regardless of play count.
    variant_window = (
        Window.partitionBy("normal_form")
        .orderBy(desc("listens"), "artist")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return spelling_counts.select(
        "artist",
        first("artist").over(variant_window).alias("canonical"),
        "listens",
        F.sum("listens").over(variant_window).alias("group_listens"),
    ).filter(col("group_listens") > col("listens"))


def username_collisions(staged_listens: DataFrame) -> DataFrame:
    """Find usernames shared by multiple accounts and count the days the users mart merged them."""
    account_days = (
        staged_listens.select(
            full_name().alias("username"), "userId", utc.date("ts").alias("date")
        )
        .filter(all_not_null("username", "userId"))
        .groupBy("username", "userId", "date")
        .count()
    )
    # For each username, this yields one row per account (with a null date) and one row per date.
    subtotals = account_days.groupingSets(
        [["username", "userId"], ["username", "date"]], "username", "userId", "date"
    ).agg(F.sum("count").alias("listens"), count("*").alias("account_days"))
    return (
        subtotals.groupBy("username")
        .agg(
            count("userId").alias("accounts"),
            F.min("userId").alias("first_user_id"),
            F.sum(when(all_not_null("userId"), col("listens"))).alias("listens"),
            count_if(all_not_null("date") & (col("account_days") > 1)).alias(
                "shared_days"
            ),
        )
        .filter(col("accounts") > 1)
    )
