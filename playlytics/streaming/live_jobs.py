"""The jobs that keep a live table, by name."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from playlytics.sources.broker import MessageSource
from playlytics.sources.stage import StagedSource
from playlytics.streaming import accounts, counts, deduplicate, logins
from playlytics.streaming.runner import LiveJob, Pace
from playlytics.topics import AUTH, LISTENS, PAGE_VIEWS, Topic


@dataclass(frozen=True)
class LiveJobSpec:
    """A job's ``starter``, the ``topics`` that it follows and the staged ``history`` it needs."""

    starter: Callable[..., LiveJob]
    topics: Sequence[Topic]
    history: Sequence[Topic] = ()

    def start(
        self,
        source: MessageSource,
        staged: StagedSource,
        root: str,
        pace: Pace,
        **options: int
    ) -> LiveJob:
        """Start the job in the folder ``root``, from its checkpoint if it has one."""
        inputs = [*map(source, self.topics), *map(staged, self.history)]
        return self.starter(*inputs, root, pace, **options)


LIVE_JOBS = {
    "artist_discoveries": LiveJobSpec(
        accounts.start_artist_discoveries, [LISTENS], [LISTENS]
    ),
    "artist_streams": LiveJobSpec(counts.start_artist_streams, [LISTENS]),
    "daily_users": LiveJobSpec(counts.start_daily_users, [LISTENS]),
    "dedup_listens": LiveJobSpec(deduplicate.start_deduplicated_listens, [LISTENS]),
    "hourly_state_listens": LiveJobSpec(counts.start_hourly_state_listens, [LISTENS]),
    "login_failure_alerts": LiveJobSpec(logins.start_login_failure_alerts, [AUTH]),
    "login_listens": LiveJobSpec(logins.start_login_listens, [AUTH, LISTENS]),
    "top_artists_sliding": LiveJobSpec(counts.start_sliding_artist_chart, [LISTENS]),
    "user_profile_upsert": LiveJobSpec(
        accounts.start_user_profiles, [PAGE_VIEWS], [PAGE_VIEWS]
    ),
    "user_visits": LiveJobSpec(accounts.start_user_visits, [PAGE_VIEWS]),
}

DELTA_TABLES = {
    "artist_discoveries": accounts.Discoveries,
    "artist_streams": counts.ArtistStreams,
    "user_profile_upsert": accounts.Profiles,
    "user_visits": accounts.Visits,
}
"""How to open, with a session and a folder, the tables that are merged on reading."""
