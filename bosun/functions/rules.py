"""Classification rules of the fleet compliance domain, as Column expressions.

In every chain the first matching branch wins. `today` is the UTC date of the
reporting instant (`as_of`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from bosun import params


def as_column(as_of) -> Column:
    """An instant given as Column, datetime or ISO text, as a TIMESTAMP column."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        text = as_of.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(as_of, _dt.date):
        text = as_of.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(as_of).replace("T", " ").rstrip("Z")
    return F.to_timestamp(F.lit(text))


def today_of(as_of) -> Column:
    return F.to_date(as_column(as_of))


def certificate_status(expires_at: Column, today: Column,
                       critical: int = params.CERT_CRITICAL_DAYS,
                       warning: int = params.CERT_WARNING_DAYS) -> Column:
    """unknown / expired / critical / expiring_soon / valid from days to expiry."""
    days = F.datediff(expires_at, today)
    return (F.when(expires_at.isNull(), F.lit("unknown"))
            .when(days < 0, F.lit("expired"))
            .when(days <= critical, F.lit("critical"))
            .when(days <= warning, F.lit("expiring_soon"))
            .otherwise(F.lit("valid")))


def job_status(source: Column, closed_at: Column, due_date: Column, today: Column) -> Column:
    """done when reported by the history feed or closed; overdue past due; else open."""
    return (F.when((source == "history") | closed_at.isNotNull(), F.lit("done"))
            .when(due_date < today, F.lit("overdue"))
            .otherwise(F.lit("open")))


def rest_severity(deficit: Column) -> Column:
    """Severity of an (unrounded) rest deficit: none, minor, major, critical."""
    return (F.when(deficit <= 0, F.lit("none"))
            .when(deficit < 1, F.lit("minor"))
            .when(deficit < 2, F.lit("major"))
            .otherwise(F.lit("critical")))


def qhse_status(closed_at: Column, due_date: Column, today: Column,
                horizon: int = params.QHSE_DUE_SOON_DAYS) -> Column:
    """closed / overdue / due_soon / open of a QHSE report."""
    return (F.when(closed_at.isNotNull(), F.lit("closed"))
            .when(due_date < today, F.lit("overdue"))
            .when(F.datediff(due_date, today) <= horizon, F.lit("due_soon"))
            .otherwise(F.lit("open")))


def below_minimum(quantity: Column, min_quantity: Column) -> Column:
    """quantity < min_quantity, false when either is NULL."""
    return F.coalesce(quantity < min_quantity, F.lit(False))


def stock_tier(quantity: Column, min_quantity: Column) -> Column:
    """out_of_stock / low / ok of a spare-part stock row."""
    below = below_minimum(quantity, min_quantity)
    return (F.when(below & (quantity <= 0), F.lit("out_of_stock"))
            .when(below, F.lit("low"))
            .otherwise(F.lit("ok")))


def voyage_status(arrival_date: Column) -> Column:
    """active while no arrival is known, else completed."""
    return F.when(arrival_date.isNull(), F.lit("active")).otherwise(F.lit("completed"))


def contract_band(days_left: Column, bands=params.CONTRACT_BANDS) -> Column:
    """expired / ending_30d / ending_60d / ok from days left on a contract."""
    near, far = bands
    return (F.when(days_left.isNull(), F.lit(None).cast("string"))
            .when(days_left < 0, F.lit("expired"))
            .when(days_left <= near, F.lit(f"ending_{near}d"))
            .when(days_left <= far, F.lit(f"ending_{far}d"))
            .otherwise(F.lit("ok")))


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; NULL when either is NULL."""
    return F.concat(first, F.lit(" "), last)
