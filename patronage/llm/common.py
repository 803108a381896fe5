"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.session import new_output_path
from patronage.sources.tables import write_table

# A join side is broadcast only when its counted rows need less than this.
BROADCAST_BYTES = 32 << 20

# A word: a run of characters other than blank, tab, line feed, vertical tab,
# form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared output folder and continue from the stored table.

    Later steps then read the same rows even if executors are lost, and none of
    the earlier steps runs twice.
    """
    return write_table(df, new_output_path(df.sparkSession, name))


def side(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows are few, else leave it to a shuffle join."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def word_count(text: Column) -> Column:
    """Number of words of a text as long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
