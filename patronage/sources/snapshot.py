"""The customer snapshot: schema, typed load and quarantine of invalid rows.

The snapshot arrives with dates as text.  A row is valid when its first and
latest order dates are real days written ``YYYY-MM-DD`` and the first is not
after the latest.  Valid rows are typed (the four date columns become dates);
every other row goes to a quarantine table with its key and a reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage import config as C
from patronage.functions.dates import strict_date
from patronage.sources.tables import read_table

SHOPPERS_SCHEMA = T.StructType(
    [
        T.StructField(C.KEY, T.StringType()),
        T.StructField(C.CHANNEL, T.StringType()),
        T.StructField(C.LAST_CHANNEL, T.StringType()),
        T.StructField(C.FIRST_DATE, T.StringType()),
        T.StructField(C.LAST_DATE, T.StringType()),
        T.StructField(C.LAST_DATE_ONLINE, T.StringType()),
        T.StructField(C.LAST_DATE_OFFLINE, T.StringType()),
        T.StructField(C.ORDERS_ONLINE, T.DoubleType()),
        T.StructField(C.ORDERS_OFFLINE, T.DoubleType()),
        T.StructField(C.VALUE_OFFLINE, T.DoubleType()),
        T.StructField(C.VALUE_ONLINE, T.DoubleType()),
        T.StructField(C.CATEGORIES, T.StringType()),
    ]
)

SHOPPER_COLUMNS = [f.name for f in SHOPPERS_SCHEMA.fields]

# Reasons recorded for quarantined snapshot rows.
REASON_FIRST_DATE = "invalid_first_order_date"
REASON_LAST_DATE = "invalid_last_order_date"
REASON_DATE_ORDER = "first_after_last"


class LoadedSnapshot(NamedTuple):
    valid: DataFrame
    quarantine: DataFrame


def read_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw snapshot, as stored, read with its explicit schema."""
    return read_table(spark, base_dir, "shoppers", schema=SHOPPERS_SCHEMA)


def _reason(first: Column, last: Column) -> Column:
    return (
        F.when(first.isNull(), F.lit(REASON_FIRST_DATE))
        .when(last.isNull(), F.lit(REASON_LAST_DATE))
        .when(first > last, F.lit(REASON_DATE_ORDER))
    )


def split_snapshot(raw: DataFrame) -> LoadedSnapshot:
    """Type the raw snapshot and split it into valid rows and quarantined rows.

    Valid rows keep every column; the four date columns become dates (the
    optional online/offline dates become null when not a real date).  The
    quarantine holds ``master_id``, the raw date text and a ``reason``.
    """
    typed = raw.select(
        *[
            strict_date(F.col(c)).alias(c) if c in C.DATE_COLUMNS else F.col(c)
            for c in raw.columns
        ],
        _reason(strict_date(F.col(C.FIRST_DATE)), strict_date(F.col(C.LAST_DATE))).alias(
            "_reason"
        ),
    )
    valid = typed.where(F.col("_reason").isNull()).drop("_reason")
    quarantine = raw.select(
        C.KEY,
        C.FIRST_DATE,
        C.LAST_DATE,
        _reason(strict_date(F.col(C.FIRST_DATE)), strict_date(F.col(C.LAST_DATE))).alias(
            "reason"
        ),
    ).where(F.col("reason").isNotNull())
    return LoadedSnapshot(valid, quarantine)


def load_shoppers(spark: SparkSession, base_dir: str) -> LoadedSnapshot:
    """Read the stored snapshot and split it into typed valid rows and quarantine."""
    return split_snapshot(read_shoppers(spark, base_dir))


def valid_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed valid snapshot rows."""
    return load_shoppers(spark, base_dir).valid
