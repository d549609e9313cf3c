"""Lenient date parsing for the string date fields of complaint records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_record_date(c: Column) -> Column:
    """A calendar date from 'yyyy-MM-dd' in the first 10 characters, else from
    the whole value as 'MM/dd/yyyy'; NULL when neither reads as a valid date."""
    iso = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    us = F.try_to_date(c, "MM/dd/yyyy")
    return F.coalesce(iso, us)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
