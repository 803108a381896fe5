"""CSV input and output.

The snapshot CSV is read with an explicit schema: every field is read as text,
common missing-value tokens become null, and numbers are cast afterwards.
Exports are written by the executors as a headed CSV folder of part files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text read as missing in the snapshot CSV.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read a headed CSV with quoted fields into ``schema``.

    Missing tokens in non-text columns become null before the cast; text
    columns keep their text.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(text_schema)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(c)
        else:
            cleaned = F.when(F.trim(c).isin(list(missing_tokens)), None).otherwise(F.trim(c))
            cols.append(cleaned.cast(f.dataType).alias(f.name))
    # Text keeps its blanks; other columns are cast after missing tokens become null.
    return raw.select(*cols)


# Fields that count as missing when types are found from the data.  Case matters.
INFERRED_MISSING = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
WHOLE = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"
TRUTH = ("true", "True", "TRUE", "false", "False", "FALSE")


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with every field as text; missing fields are null."""
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    known = [F.when(~F.col(f"`{c}`").isin(*INFERRED_MISSING), F.col(f"`{c}`")).alias(c) for c in raw.columns]
    return raw.select(*known)


def csv_types(spark: SparkSession, path: str) -> DataFrame:
    """Find the type of each column of a headed CSV that comes without a schema.

    All fields decide, in one aggregate, so neither row order nor the division into
    files matters.  A column is ``bigint`` if all fields are whole 64-bit numbers and
    none is missing; ``double`` if all that aren't missing are numbers; ``boolean`` if all
    are true or false and none is missing; else ``string``.  Dates stay text.

    Returns ``position`` (from 1), ``column_name``, ``n_rows``, ``n_missing``, ``data_type``.
    """
    text = _read_text(spark, path)
    counts = []
    for i, c in enumerate(text.columns):
        field = F.col(f"`{c}`")
        whole = field.rlike(WHOLE) & F.expr(f"try_cast(`{c}` as bigint)").isNotNull()
        counts += [
            F.count(field).alias(f"n{i}"), F.count_if(whole).alias(f"w{i}"),
            F.count_if(field.rlike(NUMBER)).alias(f"d{i}"), F.count_if(field.isin(*TRUTH)).alias(f"t{i}"),
        ]
    found = text.agg(F.count("*").alias("n_rows"), *counts)
    columns = []
    for i, c in enumerate(text.columns):
        n, whole, number, truth = (F.col(f"{k}{i}") for k in "nwdt")
        full = n == F.col("n_rows")
        kind = (
            F.when(full & (whole == n) & (n > 0), "bigint").when(number == n, "double")
            .when(full & (truth == n), "boolean").otherwise("string")
        )
        columns.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), "n_rows",
            (F.col("n_rows") - n).alias("n_missing"), kind.alias("data_type"),
        ))
    return found.select(F.inline(F.array(*columns)))


def read_untyped_csv(spark: SparkSession, path: str, types: DataFrame | None = None) -> DataFrame:
    """Read a headed CSV with the types that :func:`csv_types` finds, missing fields as null."""
    kinds = {r["column_name"]: r["data_type"] for r in (types or csv_types(spark, path)).collect()}  # a row per column
    return _read_text(spark, path).select(*(F.col(f"`{c}`").cast(kind).alias(c) for c, kind in kinds.items()))


def export_csv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write ``columns`` of ``df`` as a headed CSV folder at the new path ``path``."""
    (
        df.select(*columns)
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
