"""Binning by quantile edges and by rank.

Edges of ``k`` bins are the exact quantiles at ``i/k``.  A value's bin is one
plus the number of interior edges strictly below it, so bins are closed on the
right, the first holds the minimum, equal values share a bin, and bins may be
uneven or empty.  Repeated edges (minimum and maximum included) make the split
ambiguous and raise :class:`DuplicateEdgesError`.

Edges are a handful of numbers: they are computed by one aggregate, brought to
the driver and applied as literals, so scoring is a narrow projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.stats import exact_quantiles
from patronage.operators.ranking import rank_bin, rank_first


class DuplicateEdgesError(ValueError):
    """Quantile edges repeat, so the bins are not well defined."""


def edge_probabilities(k: int) -> list[float]:
    return [i / k for i in range(k + 1)]


def check_edges(column: str, edges: Sequence[float | None]) -> None:
    present = [e for e in edges if e is not None]
    if len(set(present)) != len(present):
        raise DuplicateEdgesError(f"bin edges of {column!r} repeat: {list(edges)}")


def quantile_edges(df: DataFrame, columns: Sequence[str], k: int) -> dict[str, list[float | None]]:
    """The ``k + 1`` exact quantile edges of each column, from one aggregate."""
    return exact_quantiles(df, columns, edge_probabilities(k))


def bin_by_edges(value: Column, edges: Sequence[float | None]) -> Column:
    """``1 +`` number of interior edges strictly below ``value``; null stays null."""
    interior = list(edges[1:-1])
    if not interior or interior[0] is None:
        return F.lit(None).cast("int")
    count = F.lit(1)
    for edge in interior:
        count = count + F.when(value > F.lit(float(edge)), 1).otherwise(0)
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(count.cast("int"))


def bin_label(bin_number: Column, labels: Sequence) -> Column:
    """Label of a 1-based bin number; null stays null."""
    expr = None
    for i, label in enumerate(labels, start=1):
        cond = bin_number == F.lit(i)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def quantile_bins(
    df: DataFrame,
    column: str,
    k: int = 10,
    name: str = "bin",
    labels: Sequence | None = None,
) -> DataFrame:
    """Add ``name``: the quantile-edge bin of ``column`` (1..k, or ``labels[bin-1]``)."""
    edges = quantile_edges(df, [column], k)[column]
    check_edges(column, edges)
    b = bin_by_edges(F.col(column), edges)
    if labels is not None:
        b = bin_label(b, labels)
    return df.withColumn(name, b)


def rank_bins(
    df: DataFrame,
    column: str,
    key: str,
    k: int = 10,
    name: str = "bin",
    rank_name: str | None = None,
) -> DataFrame:
    """Add ``name``: near-equal-size bins by rank of (``column``, ``key``); ties split by key."""
    rank_col = rank_name or f"__{name}_rank"
    ranked = rank_first(df, column, key, rank_col, total_name="__n")
    out = ranked.withColumn(name, rank_bin(F.col(rank_col), F.col("__n"), k)).drop("__n")
    return out if rank_name else out.drop(rank_col)
