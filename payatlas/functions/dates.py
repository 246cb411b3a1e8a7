"""Date columns from exported text, one strict parser per layout.

Every parser returns null for text it does not accept (the ``try_`` forms
never raise under ANSI mode); callers tell "missing" from "unreadable" by
comparing with the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def day_month_short_year(text: Column) -> Column:
    """English ``d-MMM-yy`` (``5-Oct-24``); years 69-99 are 19yy, 00-68 20yy.

    Spark reads two-digit years as 2000-2099, so dates from 2069 on are
    moved back a century.
    """
    parsed = F.when(text.rlike(r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\z"), F.try_to_date(text, "d-MMM-yy"))
    return F.when(F.year(parsed) >= 2069, F.add_months(parsed, -1200)).otherwise(parsed)


def _slashed(text: Column, layout: str) -> Column:
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(text, layout))


def day_first(text: Column) -> Column:
    """Day-first ``d/M/yyyy`` with one- or two-digit day and month."""
    return _slashed(text, "d/M/yyyy")


def iso_date(text: Column) -> Column:
    """Exactly ``yyyy-MM-dd`` and a real calendar date, else null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def iso_or_stamped_or_month_first(text: Column) -> Column:
    """``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss +hhmm`` (the written date, zone
    ignored) or month-first ``M/d/yyyy``; anything else gives null."""
    stamped = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z")
        & F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss xx")).isNotNull(),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    return F.coalesce(iso_date(text), stamped, _slashed(text, "M/d/yyyy"))
