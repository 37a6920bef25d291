"""Run parameters: which units, and which time window, a run covers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

UTC = timezone.utc

# A diff re-reads this much before the previous run, so rows committed while
# that run was reading are exported again rather than missed.
OVERLAP = timedelta(hours=5)

# Lower bound of a full load: earlier than any row.
BEGINNING_OF_TIME = datetime(1000, 1, 1, tzinfo=UTC)

STATE_PREFIX = "library"


@dataclass(frozen=True)
class RunWindow:
    """One run's scope request and time window.

    ``names`` is the comma list of unit shortnames; ``since`` is the strict
    lower bound of change times; ``as_of`` is the single run time that
    replaces every "now" (open holds, calendar year, report time).
    """

    names: str
    descendants: bool
    since: datetime
    as_of: datetime
    forced_full: bool = False
    job_type: str = "diff"

    def with_since(self, since: datetime, job_type: str | None = None) -> "RunWindow":
        return RunWindow(
            self.names, self.descendants, since, self.as_of, self.forced_full,
            job_type or self.job_type,
        )


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(year, month, day, hour, minute, tzinfo=UTC)
