"""Snapshot preparation: channel totals and date typing.

``prepare_customers`` parses every column whose name contains ``date`` and
adds ``total_order`` and ``total_value`` (online plus offline; null when
either part is null).  Applying it to its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage import config as C
from patronage.functions.dates import strict_date


def channel_totals(
    df: DataFrame,
    orders=(C.ORDERS_ONLINE, C.ORDERS_OFFLINE),
    values=(C.VALUE_OFFLINE, C.VALUE_ONLINE),
    total_order: str = C.TOTAL_ORDER,
    total_value: str = C.TOTAL_VALUE,
) -> DataFrame:
    """Add total orders and total spend across both channels."""
    return df.withColumns(
        {
            total_order: F.col(orders[0]) + F.col(orders[1]),
            total_value: F.col(values[0]) + F.col(values[1]),
        }
    )


def parse_date_columns(df: DataFrame, marker: str = "date") -> DataFrame:
    """Parse every text column whose name contains ``marker`` (case-sensitive) as a date.

    Columns that are already dates are left alone, so the step is idempotent.
    """
    text_dates = {
        f.name: strict_date(F.col(f.name))
        for f in df.schema.fields
        if marker in f.name and isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(text_dates) if text_dates else df


def prepare_customers(df: DataFrame) -> DataFrame:
    """Type the date columns and add the two channel totals."""
    return channel_totals(parse_date_columns(df))
