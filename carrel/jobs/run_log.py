"""The run log, which records the final state of each step and lets a restarted run skip completed steps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number

from carrel.functions.times import utc_now
from carrel.sources.tables import create_small_df
from carrel.sources.warehouse import Warehouse, new_load_id

RUN_LOG_TABLE = "run_log"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"

_SCHEMA = (
    "run_id string, name string, state string, "
    "scheduled_time timestamp_ntz, completed_time timestamp_ntz, error_message string"
)

logger = logging.getLogger(__name__)


class Run:
    """A single job run. Reusing a ``run_id`` resumes that run."""

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str | None = None,
        scheduled_time: datetime | None = None,
    ):
        self.log = warehouse.operations.table(RUN_LOG_TABLE)
        self.run_id = run_id or new_load_id()
        self.scheduled_time = scheduled_time or utc_now()

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Record whether the enclosed block succeeds or fails. Exceptions are logged and re-raised."""
        try:
            yield
        except Exception as error:
            self._record(name, FAILED, str(error))
            raise
        self._record(name, SUCCEEDED, None)

    def resume(
        self, stages: Mapping[str, Callable[[], object]], stop_after: str | None = None
    ) -> dict[str, object]:
        """Run the remaining stages in order, stopping at the first failure, and return their results."""
        if stop_after is not None and stop_after not in stages:
            raise ValueError(
                f"Unknown stage {stop_after!r}; the stages are {', '.join(stages)}"
            )
        finished, results = self._finished_steps(), {}
        for name, stage in stages.items():
            if name not in finished:
                with self.step(name):
                    results[name] = stage()
            if name == stop_after:
                break
        return results

    def _finished_steps(self) -> set[str]:
        if not self.log.exists():
            return set()
        succeeded_steps = self.log.read().filter(
            (col("run_id") == self.run_id) & (col("state") == SUCCEEDED)
        )
        return {row.name for row in succeeded_steps.select("name").collect()}

    def _record(self, name: str, state: str, error: str | None) -> None:
        logger.info("Run %s: step %s %s", self.run_id, name, state)
        row = (self.run_id, name, state, self.scheduled_time, utc_now(), error)
        self.log.append(create_small_df(self.log.spark, [row], _SCHEMA))


def get_latest_runs(
    run_log: DataFrame, limit: int, names: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently scheduled steps with their ``position``, optionally filtered by step name."""
    newest_first = [desc("scheduled_time"), asc("name")]
    steps = run_log.filter(col("name").isin(*names)) if names else run_log
    latest = steps.orderBy(*newest_first).limit(limit)
    return latest.select(
        row_number().over(Window.orderBy(*newest_first)).alias("position"), "*"
    )
