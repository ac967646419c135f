"""Gold corrections for late-arriving payments and changes caused by Silver rebuilds.

Published rows are immutable because consumers may have acted on them. Corrections are appended to
a separate table, which also serves as the audit trail. Each run that produces corrections is one
`revision`, and a correction marked `retracted` is a tombstone for its row.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from swipelake.functions.clock import timestamp_literal
from swipelake.lake import GOLD_SCHEMAS, Lake
from swipelake.operators import reports
from swipelake.operators.gold_tables import GOLD_TABLES
from swipelake.operators.keyed import first_per_key
from swipelake.operators.metrics import final_watermark

# Floating-point sums vary slightly with summation order.
AMOUNT_TOLERANCE = 0.005


def restate_gold_table(
    payments: DataFrame,
    lake: Lake,
    name: str,
    since: datetime | None = None,
    open_windows: bool = False,
) -> None:
    """Add, revise and retract rows of Gold table `name` so that it matches Silver's `payments`.

    Windows the stream has yet to publish are skipped unless `open_windows` is set. With `since`,
    only windows starting at or after that time are checked. The operation is idempotent.
    """
    spec = GOLD_TABLES[name]
    corrections = lake.corrections(name)
    payments = reports.since(payments, since) if since else payments
    expected = spec.compute(payments)
    published = read_restated(lake, name)
    if not open_windows:
        # A rebuild may have removed the payments that closed the last published windows.
        last_published_end = published.agg(F.max(spec.end)).scalar()
        closed_until = greatest(
            final_watermark(payments, lake.delay), last_published_end
        )
        expected = expected.where(col(spec.end) <= closed_until)
    if since:
        in_scope = col(spec.start) >= timestamp_literal(since)
        expected = expected.where(in_scope)
        published = published.where(in_scope)

    next_revision = corrections.read().agg(zeroifnull(F.max("revision")) + 1).scalar()
    changed = diff_gold_table(published, expected, name).where(
        col("change") != "unchanged"
    )
    updates = changed.select(
        coalesce("new", "old").alias("row"), isnull("new").alias("retracted")
    )
    corrections.append(
        updates.select("row.*", next_revision.alias("revision"), "retracted"),
        keep_empty=False,
    )


def diff_gold_table(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """Return the `old` row, `new` row and `change` for each window and group of Gold table `name`.

    `change` is `added`, `retracted`, `revised` or `unchanged`. NaN equals only NaN.
    """
    spec = GOLD_TABLES[name]
    column_names = GOLD_SCHEMAS[name].names
    old, new = col("old"), col("new")

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            struct(*spec.keys).alias("key"), struct(*column_names).alias(alias)
        )

    is_match: Column = old[spec.count] == new[spec.count]
    if "total_amount" in column_names:
        old_amount = old["total_amount"]
        new_amount = new["total_amount"]
        is_match &= (old_amount == new_amount) | (
            F.abs(old_amount - new_amount) <= AMOUNT_TOLERANCE
        )
        is_match &= old["approval_rate"] == new["approval_rate"]
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "retracted")
        .when(is_match, "unchanged")
    )
    joined = to_keyed_struct(before, "old").join(
        to_keyed_struct(after, "new"), "key", "full"
    )
    return joined.select(
        "key", "old", "new", change_type.otherwise("revised").alias("change")
    )


def read_restated(lake: Lake, name: str) -> DataFrame:
    """Read Gold table `name` with the latest correction applied to each row."""
    published = lake.gold(name).read()
    corrections = lake.corrections(name)
    if not corrections.exists():
        return published
    originals = published.withColumns({"revision": lit(0), "retracted": lit(False)})
    versions = originals.unionByName(corrections.read())
    latest = first_per_key(versions, GOLD_TABLES[name].keys, [desc("revision")])
    return latest.where(~col("retracted")).select(*published.columns)
