"""Report database sessions that an administrator should terminate. No sessions are terminated here."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, hour, when

from tallyhouse.functions.text import has_affixes
from tallyhouse.functions.times import start_of_day, timestamp_lit


@dataclass(frozen=True)
class SessionRules:
    """Criteria for flagging idle SQL client sessions and long-running or overnight inserts."""

    idle_users: tuple[str, ...] = ("acrm", "acrm_s")
    idle_database: str = "acrm"
    idle_client_prefix: str = "dbeaver"
    idle_days: int = 2
    insert_prefix: str = "insert into dataset"
    insert_limit: timedelta = timedelta(hours=3)
    night_hours: tuple[int, int] = (0, 5)


def stale_sessions(
    sessions: DataFrame, as_of: datetime, rules: SessionRules = SessionRules()
) -> DataFrame:
    """Return one row per stale session and ``reason`` ('idle' or 'long insert')."""
    query_start = col("query_start")
    is_idle = (
        col("usename").isin(*rules.idle_users)
        & (col("datname") == rules.idle_database)
        & (col("state") == "idle")
        & has_affixes("application_name", rules.idle_client_prefix)
        & (query_start < start_of_day(as_of.date(), days_later=1 - rules.idle_days))
    )
    is_long_insert = has_affixes("query", rules.insert_prefix) & (
        (query_start <= timestamp_lit(as_of - rules.insert_limit))
        | hour(query_start).between(*rules.night_hours)
    )
    reasons = explode(array(when(is_idle, "idle"), when(is_long_insert, "long insert")))
    session_reasons = sessions.select(
        "server_name", "pid", "usename", "query_start", reasons.alias("reason")
    )
    return session_reasons.where("reason IS NOT NULL")
