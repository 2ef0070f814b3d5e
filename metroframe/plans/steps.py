"""Run named steps in a fixed order, stop dependants of a failed step, and log each step."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from metroframe.sources.warehouse import Warehouse

LOG_SCHEMA = ("step_order int, step_name string, status string, rows_processed bigint, error_message string, "
              "started_at timestamp, finished_at timestamp")


@dataclass
class Step:
    name: str
    run: Callable[[], int]
    depends_on: list[str] = field(default_factory=list)


def run_steps(spark: SparkSession, steps: list[Step], wh: Warehouse | None = None, log_table: str = "pipeline_runs") -> DataFrame:
    """Run ``steps`` in order; a step whose dependency did not succeed is skipped.

    Each step returns the number of rows it processed.  The result has one
    row per step and is appended to ``log_table`` when a warehouse is given.
    """
    status: dict[str, str] = {}
    rows = []
    for i, step in enumerate(steps, start=1):
        start = dt.datetime.now(dt.timezone.utc)
        if any(status.get(d) != "success" for d in step.depends_on):
            status[step.name] = "skipped"
            rows.append((i, step.name, "skipped", 0, None, start, start))
            continue
        try:
            n = int(step.run())
            status[step.name] = "success"
            rows.append((i, step.name, "success", n, None, start, dt.datetime.now(dt.timezone.utc)))
        except Exception as exc:
            status[step.name] = "failed"
            rows.append((i, step.name, "failed", 0, str(exc), start, dt.datetime.now(dt.timezone.utc)))
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    if wh is not None:
        wh.write(log, log_table, mode="append")
    return log
