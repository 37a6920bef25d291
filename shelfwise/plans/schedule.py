"""The consortium's scheduled export windows.

The nightly vendor feed covers the Lakemere system and the Tallpine branch
spelled ``Pines-Oak`` (with everything below them). Its previous run finished
at 2026-11-20 00:00 UTC and this run's time is 2026-12-01 00:00 UTC, so the
diff re-reads from 2026-11-19 19:00 UTC.
"""

from __future__ import annotations

from shelfwise.plans.window import BEGINNING_OF_TIME, OVERLAP, RunWindow, utc

NIGHTLY_NAMES = "LAKE, pines-oak"
NIGHTLY_LAST_RUN = utc(2026, 11, 20)
RUN_TIME = utc(2026, 12, 1)

NIGHTLY = RunWindow(
    names=NIGHTLY_NAMES,
    descendants=True,
    since=NIGHTLY_LAST_RUN - OVERLAP,
    as_of=RUN_TIME,
)

NIGHTLY_FULL = NIGHTLY.with_since(BEGINNING_OF_TIME, job_type="full")

NIGHTLY_FORCED_FULL = RunWindow(
    names=NIGHTLY_NAMES, descendants=True, since=BEGINNING_OF_TIME, as_of=RUN_TIME,
    forced_full=True, job_type="full",
)

# The coast system's first feed: no run state exists for it yet.
COAST_FIRST = RunWindow(
    names="COAST", descendants=True, since=BEGINNING_OF_TIME, as_of=RUN_TIME, job_type="full"
)

# Name list used to check shortname resolution against dirty unit names.
RESOLVE_NAMES = "LAKE, pines-oak , Hills North,nowhere"
