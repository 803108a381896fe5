"""Reports over customer tables: value counts, group summaries, top-k lists.

Counts over a fixed label list (scores, codes, segments, tiers) list every
label, empty ones with 0, by joining the observed counts onto the label list.
Top-k lists are a ``TakeOrderedAndProject`` (per-partition top-k, merged), not
a full sort; every order ends with the key so ties are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Rows per non-null value of ``column`` (exact text), most common first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(column).asc())
    )


def counts_over_labels(
    df: DataFrame,
    column: str,
    labels: Sequence,
    label_type: T.DataType = T.StringType(),
    name: str = "n",
) -> DataFrame:
    """Rows per label of a fixed label list, including labels nobody has (n = 0)."""
    spark = df.sparkSession
    label_df = spark.createDataFrame(
        [(x, i) for i, x in enumerate(labels)],
        T.StructType([T.StructField(column, label_type), T.StructField("__order", T.IntegerType())]),
    )
    observed = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(name)
    )
    return (
        label_df.join(observed, column, "left")
        .select(column, F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name), "__order")
        .orderBy("__order")
        .drop("__order")
    )


def group_means(
    df: DataFrame, group: str, columns: Sequence[str], count_name: str = "n_customers"
) -> DataFrame:
    """Per non-null group: row count and the mean of each column over non-null values."""
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias(count_name),
            *[F.avg(c).alias(f"{c}_mean") for c in columns],
        )
        .orderBy(group)
    )


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` (end it with the key), with ``rank`` 1..k.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k merged in
    one small task; the rank is numbered on those ``k`` rows only.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order_by).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)))
    return ranked.select(rank_name, *df.columns)


def channel_switches(segmented: DataFrame, main: str, latest: str, group: str = "segment") -> DataFrame:
    """Rows per (group, main channel, latest channel) where the two channels differ.

    Channel text is compared after trimming and lower-casing, so ``' Store'``
    and ``store`` are one channel; rows with a null channel never switch but
    count toward their group's size.  ``segment_share`` is the pair's share of
    all rows of its group.  Counts are combined per partition before the
    shuffle, and the group total is a window over the grouped table (at most
    groups x channels^2 rows), never over customer rows.
    """
    from pyspark.sql import Window

    per_pair = (
        segmented.where(F.col(group).isNotNull())
        .select(
            group,
            F.lower(F.trim(F.col(main))).alias("main_channel"),
            F.lower(F.trim(F.col(latest))).alias("latest_channel"),
        )
        .groupBy(group, "main_channel", "latest_channel")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )
    size = F.sum("n_customers").over(Window.partitionBy(group))
    return (
        per_pair.withColumn("segment_share", F.col("n_customers") / size)
        .where(F.col("main_channel") != F.col("latest_channel"))
        .orderBy(group, "main_channel", "latest_channel")
    )
