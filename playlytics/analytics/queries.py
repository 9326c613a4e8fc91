"""Report queries over a dataset. Queries that persist a table write it to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from playlytics.analytics import (
    abuse,
    activity,
    audience,
    catalog,
    charts,
    estimates,
    logins,
    traffic,
)
from playlytics.session import scratch_folder
from playlytics.sources.dataset import Dataset
from playlytics.sources.folders import save_table
from playlytics.topics import AUTH, LISTENS, PAGE_VIEWS, TOPICS


def top_artists_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most streamed artists per day, with their share of the day's streams."""
    return charts.top_artists_per_day(Dataset(spark, data_dir).core(LISTENS))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 40 songs, with last week's position and weeks on the chart."""
    return charts.weekly_song_chart(Dataset(spark, data_dir).core(LISTENS))


def top_songs_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most streamed songs per state, with their relative popularity there."""
    return charts.top_songs_per_state(Dataset(spark, data_dir).core(LISTENS))


def trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists per day by stream growth relative to the previous week."""
    return charts.trending_artists(Dataset(spark, data_dir).core(LISTENS))


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the song table: typical duration, audience, and first and last play."""
    songs = catalog.song_catalog(Dataset(spark, data_dir).staged(LISTENS))
    return save_table(songs, scratch_folder(spark, "songs")).read()


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is skipped before it counts as a stream."""
    return catalog.song_skip_rates(Dataset(spark, data_dir).core(LISTENS))


def song_like_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each song is liked right after it is played."""
    return catalog.song_like_rates(Dataset(spark, data_dir).staged(PAGE_VIEWS))


def artist_stream_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's pro-rata and user-centric share of monthly paid listening."""
    return catalog.artist_stream_shares(Dataset(spark, data_dir).core(LISTENS))


def artist_colistening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top ten related artists by session co-occurrence."""
    return catalog.artist_colistening(Dataset(spark, data_dir).staged(LISTENS))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four artists played in the same session."""
    return catalog.frequent_artist_sets(Dataset(spark, data_dir).staged(LISTENS))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active listeners for each day."""
    return audience.rolling_active_users(Dataset(spark, data_dir).core(LISTENS))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's active days and longest streak of days with a stream."""
    return audience.listening_streaks(Dataset(spark, data_dir).core(LISTENS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listening retention by registration-week cohort."""
    return audience.cohort_retention(Dataset(spark, data_dir).staged(LISTENS))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each account's history of free and paid periods."""
    history = audience.level_history(Dataset(spark, data_dir).staged(PAGE_VIEWS))
    return save_table(history, scratch_folder(spark, "level-history")).read()


def subscriber_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades, downgrades and the resulting paid accounts per day."""
    history = audience.level_history(Dataset(spark, data_dir).staged(PAGE_VIEWS))
    return audience.subscriber_movements(history)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free accounts that convert from the plans page to an upgrade within a week."""
    return audience.upgrade_funnel(Dataset(spark, data_dir).staged(PAGE_VIEWS))


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens, streams, page views, logins and active users per day and state."""
    dataset = Dataset(spark, data_dir)
    return activity.daily_overview(
        dataset.core(LISTENS), dataset.core(PAGE_VIEWS), dataset.core(AUTH)
    )


def streams_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up streams, listeners and listening time by day, state and city, with a grand total."""
    return activity.streams_geo_rollup(Dataset(spark, data_dir).core(LISTENS))


def hourly_stream_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streams per hour and flag outliers against the baseline for that hour of the day."""
    return activity.hourly_stream_anomalies(Dataset(spark, data_dir).core(LISTENS))


def peak_concurrent_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent listens per hour."""
    return activity.peak_concurrent_listens(Dataset(spark, data_dir).core(LISTENS))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's time range, activity, errors, and entry and exit pages."""
    return traffic.session_summary(Dataset(spark, data_dir).staged(PAGE_VIEWS))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page transition counts and probabilities, including session entries and exits."""
    return traffic.page_transitions(Dataset(spark, data_dir).staged(PAGE_VIEWS))


def page_upgrade_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visitor on each page upgrades in the same session."""
    return traffic.page_upgrade_probability(Dataset(spark, data_dir).staged(PAGE_VIEWS))


def client_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by app and device."""
    return traffic.client_usage(Dataset(spark, data_dir).staged(PAGE_VIEWS))


def page_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates and affected account counts per hour and page."""
    return traffic.page_error_rates(Dataset(spark, data_dir).staged(PAGE_VIEWS))


def login_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily login success rates per state and count accounts with no successful login."""
    return logins.login_success_rates(Dataset(spark, data_dir).staged(AUTH))


def login_to_first_listen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first listen after each successful login, with the elapsed time."""
    dataset = Dataset(spark, data_dir)
    return logins.login_to_first_listen(dataset.staged(AUTH), dataset.staged(LISTENS))


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed logins per account and flag those followed by a successful login."""
    return logins.failed_login_bursts(Dataset(spark, data_dir).staged(AUTH))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts seen at locations more than 500 km apart within 30 minutes."""
    return abuse.detect_impossible_travel(Dataset(spark, data_dir).staged(PAGE_VIEWS))


def repeat_play_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect listeners who inflate an artist's stream count with repeat plays."""
    return abuse.detect_repeat_play_abuse(Dataset(spark, data_dir).core(LISTENS))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts linked by shared device sessions, such as households and account farms."""
    return abuse.linked_accounts(*map(Dataset(spark, data_dir).staged, TOPICS))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that play nearly the same songs."""
    return abuse.find_similar_listeners(Dataset(spark, data_dir).staged(LISTENS))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost approximation of the users mart."""
    return estimates.daily_users(Dataset(spark, data_dir).core(LISTENS))


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily listener sketches per artist and merge them into weekly and monthly reach."""
    sketches = estimates.artist_day_sketches(Dataset(spark, data_dir).core(LISTENS))
    sketch_table = save_table(
        sketches, scratch_folder(spark, "artist-sketches"), ["t_date"]
    )
    return estimates.artist_reach(sketch_table.read())


def approx_listen_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of listening time by account type."""
    return estimates.listen_quantiles(Dataset(spark, data_dir).core(LISTENS))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter songs across the full history, with estimated stream counts."""
    return estimates.heavy_hitter_songs(Dataset(spark, data_dir).core(LISTENS))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared listeners for each pair of the top 50 artists."""
    return estimates.audience_overlap(Dataset(spark, data_dir).core(LISTENS))
