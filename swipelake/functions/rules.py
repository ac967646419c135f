"""Validation rules. A rule set is ordered, and a row is rejected for the first rule it breaks."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

from swipelake.functions.clock import event_delay, parse_iso
from swipelake.functions.payload import is_malformed

CURRENCY = "INR"
LATE_AFTER_SECONDS = 120


class Rule(NamedTuple):
    """`broken_when` is a condition on a Bronze row, as SQL or as a function that makes a column.

    Where it gives null, the rule holds.
    """

    reason: str
    broken_when: str | Callable[[], Column]


def payment_rules(
    currencies: Sequence[str] = (CURRENCY,), currency_required: bool = False
) -> tuple[Rule, ...]:
    """The usual rules. Junk has no card, so it falls under the first. NaN is above 0 and passes."""
    return (
        Rule("missing_card_id", "card_id IS NULL"),
        Rule("missing_merchant_id", "merchant_id IS NULL"),
        Rule("unparseable_json", "transaction_id IS NULL"),
        Rule("missing_amount", "amount IS NULL"),
        Rule("non_positive_amount", "amount <= 0"),
        _currency_rule(currencies, currency_required),
    )


def strict_rules(currencies: Sequence[str] = (CURRENCY,)) -> tuple[Rule, ...]:
    """Rules that also demand a well-formed payload, a finite amount, a currency and a time."""
    return (
        Rule("unparseable_json", lambda: is_malformed(col("raw_json"))),
        Rule("missing_card_id", "card_id IS NULL"),
        Rule("missing_merchant_id", "merchant_id IS NULL"),
        Rule("missing_transaction_id", "transaction_id IS NULL"),
        Rule("missing_amount", "amount IS NULL"),
        Rule("non_finite_amount", "isnan(amount) OR abs(amount) = double('inf')"),
        Rule("non_positive_amount", "amount <= 0"),
        _currency_rule(currencies, required=True),
        Rule("invalid_event_time", lambda: parse_iso(col("event_time")).isNull()),
    )


def _currency_rule(currencies: Sequence[str], required: bool) -> Rule:
    def is_unlisted() -> Column:
        return coalesce(~col("currency").isin(*currencies), lit(required))

    return Rule("invalid_currency", is_unlisted)


DEFAULT_RULES = payment_rules()
STRICT_RULES = strict_rules()


def first_rejection_reason(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """The reason of the first rule that the row breaks, or null if it is valid."""
    reasons = [
        when(test() if callable(test) else expr(test), reason) for reason, test in rules
    ]
    return coalesce(*reasons, lit(None).cast("string"))


def is_valid(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    return first_rejection_reason(rules).isNull()


def is_late(after_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Whether the event reached the broker over `after_seconds` late; null if that is unknown."""
    return event_delay() > after_seconds
