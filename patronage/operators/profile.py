"""Profiling a customer table: shape, types, nulls and summary statistics.

Every statistic of every column comes from one aggregate over the table (a
partial aggregate per task, merged once), and is then unpivoted to one row per
column.  No customer rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage import config as C
from patronage.functions.stats import exact_quantiles, quantile_column

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _stack(spark, rows, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def table_info(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, position, data_type, n_rows, n_non_null``."""
    fields = df.schema.fields
    row = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("__n").alias("n_rows"),
                        F.col(f"c{i}").alias("n_non_null"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, n_null, has_null``.  Empty text is not null."""
    fields = df.schema.fields
    row = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col(f"c{i}").cast("long").alias("n_null"),
                        (F.col(f"c{i}") > 0).alias("has_null"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )


def column_summary(df: DataFrame) -> DataFrame:
    """One row per column: position, type, row and null counts, and statistics of numeric columns.

    Counts and moments of all columns come from one aggregate, beside the passes that
    find the quartiles.  Statistics are null for other types and for columns without values.
    """
    numeric = numeric_columns(df)
    quartiles = exact_quantiles(df, numeric, _DESCRIBE_PROBS)
    rows = []
    for i, f in enumerate(df.schema.fields, start=1):
        c = F.col(f.name).cast("double") if f.name in numeric else F.lit(None).cast("double")
        at = quartiles.get(f.name, [None] * 3)
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col(f.name).isNull()).alias("n_null"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("std"),
                F.min(c).alias("min"),
                *[F.lit(q).cast("double").alias(p) for p, q in zip(("p25", "p50", "p75"), at)],
                F.max(c).alias("max"),
            )
        )
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def sample_values(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """One row per column: ``column_name``, and its values as text in the first (``head``) and last (``tail``) rows by ``key``."""

    def ends(order, name: str) -> DataFrame:
        rows = df.orderBy(order).limit(n)
        values = [F.sort_array(F.collect_list(F.struct(F.col(key).alias("k"), F.col(c).cast("string").alias("v")))) for c in df.columns]
        columns = [F.struct(F.lit(c).alias("column_name"), v["v"].alias(name)) for c, v in zip(df.columns, values)]
        return rows.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))

    return ends(F.asc(key), "head").join(ends(F.desc(key), "tail"), "column_name")


def table_has_null(df: DataFrame) -> DataFrame:
    """One row: whether any value of the table is null."""
    return null_profile(df).agg(F.coalesce(F.max("has_null"), F.lit(False)).alias("has_null"))


_DESCRIBE_PROBS = (0.25, 0.5, 0.75)


def _quantile_rows(spark, cols, qs, probs, schema_extra):
    return spark.createDataFrame(
        [(c, *[float(v) if v is not None else None for v in qs[c]]) for c in cols], schema_extra
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column.

    Moments come from one aggregate; quartiles from :func:`exact_quantiles`
    (bounded memory for any number of distinct values).  Quantiles
    interpolate linearly at ``(n-1)p``; std is null below two values;
    everything but the count is null for a column without values.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    qs = exact_quantiles(df, cols, _DESCRIBE_PROBS)
    quartiles = _quantile_rows(
        df.sparkSession, cols, qs, _DESCRIBE_PROBS, "column_name string, p25 double, p50 double, p75 double"
    )
    row = df.agg(*[_describe_aggs(c, i) for i, c in enumerate(cols)])
    moments = row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"s{i}.n").alias("n"),
                        F.col(f"s{i}.mean").alias("mean"),
                        F.col(f"s{i}.std").alias("std"),
                        F.col(f"s{i}.min").alias("min"),
                        F.col(f"s{i}.max").alias("max"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )
    # Both sides have one row per column.
    return moments.join(quartiles, "column_name").select(
        "column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def _describe_aggs(column: str, i: int):
    c = F.col(column).cast("double")
    return F.struct(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    ).alias(f"s{i}")


DEFAULT_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.90, 0.95, 0.96, 0.97, 0.98, 0.99)


def _with_median(percentiles: Sequence[float]) -> list[float]:
    ps = sorted(set(float(p) for p in percentiles) | {0.5})
    return ps


def describe_percentiles(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    percentiles: Sequence[float] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """One row per (column, percentile): the exact interpolated quantile; median always included."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    ps = _with_median(percentiles)
    qs = exact_quantiles(df, cols, ps)
    return df.sparkSession.createDataFrame(
        [(c, p, None if v is None else float(v)) for c in cols for p, v in zip(ps, qs[c])],
        "column_name string, percentile double, value double",
    )


def approx_describe_percentiles(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    percentiles: Sequence[float] = DEFAULT_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles in one pass with bounded memory per task.

    Each value is an element of the column whose rank lies within
    ``n / accuracy`` of the exact position; sketches merge across tasks.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    ps = _with_median(percentiles)
    row = df.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), [float(p) for p in ps], accuracy).alias(
                f"q{i}"
            )
            for i, c in enumerate(cols)
        ]
    )
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(p).alias("percentile"),
                        F.element_at(F.col(f"q{i}"), j + 1).alias("value"),
                    )
                    for i, c in enumerate(cols)
                    for j, p in enumerate(ps)
                ]
            )
        )
    )


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """One row: ``n_rows`` and the exact number of distinct non-null values of ``column``."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col(column)).alias("n_customers")
    )


def approx_distinct_count(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """One row: exact ``n_rows`` and a HyperLogLog++ estimate of distinct non-null values."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.col(column), rsd).alias("n_customers_approx"),
    )


def describe_dates(
    df: DataFrame, columns=C.DATE_COLUMNS, percents=(1, 25, 50, 90, 95, 96, 97, 98, 99)
) -> DataFrame:
    """One row per date column: count, mean, extremes and percentiles, as days since 1970-01-01.

    One aggregate; its percentile buffers hold at most one entry per calendar day.
    """
    rows = []
    for c in columns:
        day = F.unix_date(F.col(c))
        at = quantile_column(day, [p / 100 for p in percents])
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"), F.count(c).alias("n"), F.avg(day).alias("mean"),
                F.min(c).alias("min"), *[at[i].alias(f"p{p:02d}") for i, p in enumerate(percents)],
                F.max(c).alias("max"),
            )
        )
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
