"""Date parsing and elapsed-time arithmetic.

Dates are parsed strictly: only text written exactly ``YYYY-MM-DD`` that names
a real calendar day becomes a date.  Elapsed time is whole days, floored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layout of a date in the snapshot export.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_FORMAT = "yyyy-MM-dd"

MICROS_PER_DAY = 86_400_000_000


def strict_date(text: Column) -> Column:
    """``text`` as a date when it is exactly ``YYYY-MM-DD`` and a real day, else null."""
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, ISO_DATE_FORMAT))


def elapsed_days(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` for date columns (negative if reversed)."""
    return F.datediff(later, earlier)


def elapsed_days_between_timestamps(later: Column, earlier: Column) -> Column:
    """Whole days between timestamps, floored: 47 hours gives 1, minus one hour gives -1."""
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def elapsed_weeks(later: Column, earlier: Column) -> Column:
    """Days between two dates divided by seven, unrounded."""
    return F.datediff(later, earlier) / F.lit(7.0)
