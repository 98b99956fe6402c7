"""Bronze refresh: load trips for both cities, then load weather if either trip table has new rows.

Intended to be triggered weekly by an external scheduler.
"""

from __future__ import annotations

import time
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from spokelake.operators.frames import create_local_df
from spokelake.plans.ingest.loader import LoadSummary, load
from spokelake.sources.feeds import TRIPS_JC, TRIPS_NY, WEATHER_YEAR, Feed
from spokelake.sources.lake import Lake, RunLogEntry

TRIPS_TASK = "TSK_BRONZE_TRIPS"
WEATHER_TASK = "TSK_BRONZE_WEATHER"
FEEDS_BY_TASK = {TRIPS_TASK: (TRIPS_NY, TRIPS_JC), WEATHER_TASK: (WEATHER_YEAR,)}

# A single DataFrame of uploads for all stages, or one per stage keyed by stage name.
Uploads = DataFrame | Mapping[str, DataFrame]


def refresh(
    lake: Lake,
    uploads: Uploads,
    scheduled_time: datetime | None = None,
    tasks: Collection[str] = tuple(FEEDS_BY_TASK),
    load_ts: datetime | None = None,
) -> dict[str, LoadSummary]:
    """Run the given refresh tasks (all by default) and return a load summary for each table that was not skipped.

    The weather task consumes changes to the trip tables and is skipped if neither has rows past its offset.
    Offsets advance only on success, so a failed weather load is retried on the next run.
    Steps are written to the run log and tasks to the task history. Errors are logged and re-raised.
    """
    if unknown_tasks := set(tasks) - set(FEEDS_BY_TASK):
        raise ValueError(f"Unknown tasks: {sorted(unknown_tasks)}")
    run = _RefreshRun(lake, uploads, scheduled_time, load_ts)
    if TRIPS_TASK in tasks:
        try:
            run.execute(TRIPS_TASK)
        except Exception:
            if WEATHER_TASK in tasks:
                run.skip(WEATHER_TASK, "the trip task failed")
            raise
    if WEATHER_TASK in tasks:
        trip_tables = [lake.bronze(feed) for feed in FEEDS_BY_TASK[TRIPS_TASK]]
        if any(table.unread_rows(WEATHER_TASK) for table in trip_tables):
            run.execute(WEATHER_TASK)
            for table in trip_tables:
                table.advance(WEATHER_TASK)
        else:
            run.skip(WEATHER_TASK, "no new rows")
    return run.loaded


def get_change_offsets(lake: Lake) -> DataFrame:
    """Return the latest batch ID, the weather task's offset and the unread row count for each trip table."""
    tables = (lake.bronze(feed) for feed in FEEDS_BY_TASK[TRIPS_TASK])
    return create_local_df(
        lake.spark,
        "table_name string, last_load bigint, read_through bigint, unread_rows bigint",
        (
            (
                t.feed.table,
                t.last_load(),
                t.position(WEATHER_TASK),
                t.unread_rows(WEATHER_TASK),
            )
            for t in tables
        ),
    )


def describe_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _build_load_step(feed: Feed, outcome: str, details: str) -> RunLogEntry:
    return RunLogEntry(f"LOAD_{feed.table.upper()}", outcome, details)


@dataclass
class _RefreshRun:
    """Task execution, state and logging for a single refresh run."""

    lake: Lake
    uploads: Uploads
    scheduled_time: datetime | None
    load_ts: datetime | None
    run_id: int = field(default_factory=lambda: time.time_ns() // 1000)
    loaded: dict[str, LoadSummary] = field(default_factory=dict)

    def execute(self, task: str) -> None:
        steps = []
        for feed in FEEDS_BY_TASK[task]:
            uploads = (
                self.uploads[feed.stage]
                if isinstance(self.uploads, Mapping)
                else self.uploads
            )
            try:
                self.loaded[feed.table] = load(
                    self.lake.bronze(feed), uploads, self.load_ts
                )
            except Exception as error:
                self._record(
                    task,
                    "FAILED",
                    [*steps, _build_load_step(feed, "ERROR", describe_error(error))],
                    describe_error(error),
                )
                raise
            steps.append(_build_load_step(feed, "OK", str(self.loaded[feed.table])))
        self._record(task, "SUCCEEDED", steps)

    def skip(self, task: str, reason: str) -> None:
        self._record(
            task,
            "SKIPPED",
            [_build_load_step(feed, "SKIPPED", reason) for feed in FEEDS_BY_TASK[task]],
        )

    def _record(
        self,
        task: str,
        state: str,
        steps: list[RunLogEntry],
        error_message: str | None = None,
    ) -> None:
        self.lake.log_steps(*steps)
        self.lake.log_task_run(
            self.run_id, task, state, self.scheduled_time, error_message
        )
