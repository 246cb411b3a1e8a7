"""Money columns: exported text to exact cents.

Amounts are kept as ``decimal(18,2)``.  Text is read as an exact decimal
and rounded half-up to cents, so ``1.005`` is 1.01 (binary floating point
would give 1.00).  Text that is not a number gives null; a caller that must
tell "missing" from "unreadable" compares the text with the result.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MONEY = "decimal(18,2)"


def parse_money(text: Column, thousands: str = ",") -> Column:
    """Exported money text (thousands separators allowed) as decimal cents."""
    cleaned = F.translate(text, thousands, "") if thousands else text
    return cleaned.try_cast(MONEY)


def parse_decimal(text: Column) -> Column:
    """Plain decimal text (as a float writer prints it) as decimal cents."""
    return text.try_cast(MONEY)


def unreadable(text: Column, parsed: Column) -> Column:
    """True when text is present but did not parse."""
    return text.isNotNull() & parsed.isNull()


def fee_from(net: Column, gross: Column) -> Column:
    """The fee implied by net and gross: ``net - gross`` (a charge is negative)."""
    return (net - gross).cast(MONEY)
