"""Nightly close: publish the daily summary, then run the reconciliation gate."""

import logging
from dataclasses import dataclass

from pyspark.sql import Row

from swipelake.jobs.chain import publish
from swipelake.jobs.gate import run_reconciliation
from swipelake.lake import Lake
from swipelake.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyCloseResult:
    """The status of each task: `succeeded`, `failed` or `skipped`.

    `verdict` holds the reconciliation result, including any mismatch. `error` holds the exception
    if a task raised one.
    """

    summary: str
    gate: str
    verdict: Row | None = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.summary == self.gate == "succeeded"


def close_day(lake: Lake, exact: bool = False) -> DailyCloseResult:
    """Summarise new Silver rows and, on success, reconcile. The summary is never rolled back."""
    result = _run_tasks(lake, exact)
    level = logging.INFO if result.succeeded else logging.WARNING
    log.log(
        level,
        "daily summary %s, gate %s",
        result.summary,
        result.gate,
        exc_info=result.error,
    )
    return result


def _run_tasks(lake: Lake, exact: bool) -> DailyCloseResult:
    try:
        await_all(publish(lake, "daily_summary", AVAILABLE_NOW_TRIGGER))
    except Exception as error:
        return DailyCloseResult("failed", "skipped", error=error)
    try:
        result = run_reconciliation(lake, exact)
    except Exception as error:
        return DailyCloseResult("succeeded", "failed", error=error)
    return DailyCloseResult(
        "succeeded", "succeeded" if result.passed else "failed", result
    )
