"""Run parameters shared by the jobs.

Every published table of one run is computed against one ``as_of`` date. Jobs read it
from the session setting ``marketnest.asOf`` (``YYYY-MM-DD``); when the session does not
name one they use the current date (UTC), or the date given to ``pin_run_date`` for the whole
process, so that reruns can reproduce a snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

AS_OF_CONF = "marketnest.asOf"
INDEX_RUN_TIME_CONF = "marketnest.indexRunTime"

# Time of day (UTC) at which the nightly search-index build runs.
INDEX_RUN_HOUR = "06:00:00"

_pinned: dict[str, str] = {}


def pin_run_date(date: str | None) -> None:
    """Use ``date`` (``YYYY-MM-DD``) wherever a session names no run date; ``None`` goes back to today."""
    _pinned.clear()
    if date:
        _pinned["date"] = date


def pinned_run_date() -> str | None:
    """The date given to ``pin_run_date``."""
    return _pinned.get("date")


# Look-back periods in days: activities concept, job concept.
ACTIVITY_LOOKBACK_DAYS = 30
JOB_LOOKBACK_DAYS = 20
# Calendar months of offers that count as recent for a candidate.
RECENT_OFFER_MONTHS = 3

# Event types that make up the activities concept.
JOB_EVENT_TYPES = ("CandidatesListViewed", "CandidateViewed", "BidOnCandidate", "IntroducedToEmployer")
# Event types that count as an employer viewing candidates for a job.
VIEW_EVENT_TYPES = ("CandidatesListViewed", "CandidateViewed")
# Event type of an introduction of a candidate to an employer.
INTRODUCTION_EVENT_TYPE = "IntroducedToEmployer"

# Primary roles whose recently viewed jobs are published.
ALLOWED_JOB_ROLES = (1, 2, 3, 4, 20, 11, 12, 13)
# Companies whose jobs are never published unless new.
DENIED_JOB_COMPANIES = (258, 257, 7480, 11342)


def as_of_date(spark: SparkSession, as_of: str | dt.date | None = None) -> dt.date:
    """Resolve the run date: an explicit value, else the session setting, else the pinned date or today."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or _pinned.get("date") or dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def index_run_time(spark: SparkSession, run_time: str | None = None) -> str:
    """Resolve the search-index run time (UTC, ``YYYY-MM-DD HH:MM:SS``)."""
    return run_time or spark.conf.get(INDEX_RUN_TIME_CONF, None) or f"{as_of_date(spark)} {INDEX_RUN_HOUR}"
