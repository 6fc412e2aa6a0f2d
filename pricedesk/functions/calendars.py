"""Business calendar expressions for report due dates and reference dates.

Business days are Monday to Friday, including holidays. A business day's rank within its month is computed
from the date alone, so no job needs a calendar table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricedesk.functions.columns import reusable
from pricedesk.rules import DEFAULT_RULES, FRIDAY, Rules


def is_business_day(date: Column) -> Column:
    """Return whether the date falls on Monday to Friday."""
    return F.weekday(date) <= FRIDAY


def business_days(start_date: Column, end_date: Column) -> Column:
    """Return an array of the business days in the inclusive range, or null if ``end_date`` precedes ``start_date``."""
    return F.when(
        start_date <= end_date,
        F.filter(F.sequence(start_date, end_date), is_business_day),
    )


def business_day_index(date: Column) -> Column:
    """Count the business days before the date, so that consecutive business days differ by one."""
    days = F.datediff(date, F.lit("0001-01-01"))  # 0001-01-01 is a Monday.
    return (days / 7).cast("int") * 5 + F.least(days % 7, F.lit(5))


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def friday_on_or_before(date: Column) -> Column:
    """Return the Friday on or before the date."""
    return F.date_sub(date, F.pmod(F.weekday(date) - FRIDAY, 7))


def month_start(date: Column) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def next_month_start(date: Column) -> Column:
    """Return the first day of the following month."""
    return F.date_add(F.last_day(date), 1)


def month_index(date: Column) -> Column:
    """Return a sequential month index for counting calendar months between dates."""
    return F.year(date) * 12 + F.month(date) - 1


def business_day_of_month(date: Column) -> Column:
    """Return 1 for the first business day of a month, 2 for the second, and so on."""
    return business_day_index(date) - business_day_index(month_start(date)) + 1


def business_day_from_month_end(date: Column) -> Column:
    """Return 1 for the last business day of a month, 2 for the second to last, and so on."""
    return business_day_index(next_month_start(date)) - business_day_index(date)


def is_weekly_due(date: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the report for this date includes a weekly line."""
    return F.weekday(date).isin(*rules.weekly_weekdays)


@reusable
def weekly_reference_date(date: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the Friday that the weekly line refers to, or null if no weekly line is due."""
    return F.when(is_weekly_due(date, rules), friday_on_or_before(date))


def is_monthly_due(date: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the report for this date includes a monthly line."""
    return monthly_reference_date(date, rules).isNotNull()


@reusable
def monthly_reference_date(date: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the contract month's first day: next month at month end, this month at month start, otherwise null."""
    return (
        F.when(~is_business_day(date), None)
        .when(
            business_day_from_month_end(date) <= rules.month_last_days,
            next_month_start(date),
        )
        .when(business_day_of_month(date) <= rules.month_first_days, month_start(date))
    )
