"""Reading the layers' date text (``AKTUALIT``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a date: ISO, compact and German day-first, each with
# the Spark pattern that reads it.
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{8}$", "yyyyMMdd"),
    (r"^\d{2}\.\d{2}\.\d{4}$", "dd.MM.yyyy"),
]


def parse_layer_date(text: Column) -> Column:
    """A real calendar date from YYYY-MM-DD, YYYYMMDD or DD.MM.YYYY, else null."""
    result = F.lit(None).cast("date")
    for regex, pattern in reversed(DATE_FORMATS):
        result = F.when(text.rlike(regex), F.try_to_date(text, pattern)).otherwise(result)
    # Year zero does not exist in the calendar the dates are written in.
    return F.when(F.year(result) >= 1, result)


def unreadable_date(text: Column) -> Column:
    """True for non-blank text that gives no date."""
    return text.isNotNull() & (F.trim(text) != "") & parse_layer_date(text).isNull()
