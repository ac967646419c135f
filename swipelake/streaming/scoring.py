"""Streaming fraud scoring for payments."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swipelake.functions.rules import DEFAULT_RULES, Rule, is_valid
from swipelake.models.fraud import MODEL_INPUTS, with_score
from swipelake.operators.cleaning import PAYMENT_KEY
from swipelake.schemas import ARRIVAL_ORDER, DOUBLE, POSITION, TEXT, columns
from swipelake.sources.merging import insert_new
from swipelake.sources.tables import Batch, BatchTable
from swipelake.streaming.replay import in_time_slices
from swipelake.streaming.runner import (
    CONTINUOUS_BATCH_TRIGGER,
    Trigger,
    start_foreach_batch,
)

SCORE = columns(transaction_id=TEXT, card_id=TEXT, score=DOUBLE)


def start_scoring(
    bronze: DataFrame,
    model: PipelineModel,
    table: BatchTable,
    checkpoint: str,
    trigger: Trigger = CONTINUOUS_BATCH_TRIGGER,
    rules: Sequence[Rule] = DEFAULT_RULES,
    batch_rows: int | None = None,
) -> StreamingQuery:
    """Score each transaction once, on its first valid delivery, with a model from `fraud.train`."""
    add_score = partial(with_score, model=model)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with in_time_slices(batch_df, batch, batch_rows) as (_, slices):
            for slice_df, slice_batch in slices:
                insert_new(
                    table, slice_df, PAYMENT_KEY, ARRIVAL_ORDER, slice_batch, add_score
                )

    valid_df = bronze.where(is_valid(rules)).select(
        *PAYMENT_KEY, "card_id", *MODEL_INPUTS, *POSITION
    )
    return start_foreach_batch(valid_df, process_batch, checkpoint, trigger)
