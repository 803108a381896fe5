"""Campaign audiences: customers of chosen segments interested in chosen categories.

Category interest is a case-sensitive substring test on the stored category
string (a longer token containing the pattern matches; a null string selects
nobody).  The whole population is scored before an audience is selected, so
filters never change the edges or ranks behind a score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage import config as C

# Women's-category campaign: loyal customers and champions.
LOYAL_SEGMENTS = ("champions", "loyal_customers")
LOYAL_CATEGORIES = ("KADIN",)

# Children's and men's win-back campaign: lapsing, must-not-lose and new customers.
WINBACK_SEGMENTS = ("hibernating", "cant_loose", "new_customers")
WINBACK_CATEGORIES = ("COCUK", "ERKEK")


def category_match(column: str, patterns: Sequence[str]):
    """True when the text contains any of ``patterns`` literally (case-sensitive)."""
    cond = None
    for p in patterns:
        c = F.col(column).contains(F.lit(p))
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def audience(
    df: DataFrame,
    segments: Sequence[str],
    patterns: Sequence[str],
    key: str = C.KEY,
    segment: str = "segment",
    categories: str = C.CATEGORIES,
) -> DataFrame:
    """Customers whose segment is in ``segments`` and whose categories contain any pattern."""
    return df.where(
        F.col(segment).isin(list(segments)) & category_match(categories, patterns)
    ).select(key, segment, categories)
