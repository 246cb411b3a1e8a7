"""Column expressions that recode text: franchise labels, locality ids,
transaction kinds and map colours.  All are built-in expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, functions as F

# Franchises that get their own colour on the franchise map; everything else
# is shown as NONE.
MAP_FRANCHISES = ("BMW", "KAWASAKI", "KTM")
NO_FRANCHISE = "NONE"

# Map colour of each franchise label on the franchise map.
FRANCHISE_COLOURS = {
    "BMW": "#0166B1",
    "KAWASAKI": "#6BBF23",
    "KTM": "#FF6600",
    "NONE": "lightgrey",
}

# Map colour of each territory by priority (1 first), and of the rest.
TERRITORY_COLOURS_BY_PRIORITY = {1: "red", 2: "blue"}
OTHER_TERRITORY = "Other"
OTHER_COLOUR = "rgba(0,0,0,0)"


def franchise_label(col: Column, allowed: Iterable[str] = MAP_FRANCHISES) -> Column:
    """Upper-case a typed brand (no trimming); unlisted or null gives NONE."""
    upper = F.upper(col)
    return F.when(upper.isin(list(allowed)), upper).otherwise(F.lit(NO_FRANCHISE))


def prefixed_digits(col: Column, prefix: str = "NSW") -> Column:
    """The ASCII digits after an exact prefix, leading zeros kept, else null.

    ``\\z`` anchors at the true end, so a trailing newline does not match.
    """
    pattern = "^" + prefix + r"([0-9]+)\z"
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, 1))


def transaction_kind(col: Column, purchase: Iterable[str], refund: Iterable[str]) -> Column:
    """Purchase, Refund, or Fee for anything else (null included); exact match."""
    return (F.when(col.isin(list(purchase)), F.lit("Purchase"))
            .when(col.isin(list(refund)), F.lit("Refund"))
            .otherwise(F.lit("Fee")))


def lookup(col: Column, table: Mapping[str, str]) -> Column:
    """Dictionary lookup as a map literal; missing keys give null."""
    pairs = []
    for key, value in table.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), col)
