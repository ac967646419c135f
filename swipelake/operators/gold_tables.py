"""Batch definitions of the three Gold tables, computed from Silver."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from swipelake.operators.metrics import (
    DAILY_GROUPS,
    WATERMARK_DELAY,
    final_watermark,
    daily_summary,
    merchant_metrics,
)
from swipelake.operators.velocity import velocity_alerts


@dataclass(frozen=True)
class GoldTable:
    """An aggregate by window (`start` to `end`) and `groups`, with its payment count in `count`."""

    compute: Callable[[DataFrame], DataFrame]
    groups: tuple[str, ...]
    start: str = "window_start"
    end: str = "window_end"
    count: str = "transaction_count"

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.start, *self.groups)

    def closed(
        self, payments: DataFrame, delay: timedelta = WATERMARK_DELAY
    ) -> DataFrame:
        """Return the closed windows a stream would have emitted if no late data was dropped."""
        return self.compute(payments).where(
            col(self.end) <= final_watermark(payments, delay)
        )


GOLD_TABLES = {
    "merchant_metrics": GoldTable(merchant_metrics, ("merchant_id",)),
    "velocity_alerts": GoldTable(
        velocity_alerts, ("card_id",), count="txn_count_in_window"
    ),
    "daily_summary": GoldTable(daily_summary, DAILY_GROUPS, "day_start", "day_end"),
}
