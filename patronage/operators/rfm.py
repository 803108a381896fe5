"""Recency, frequency and monetary (RFM) metrics, scores and segments.

* ``recency``: days from the latest order to the analysis date.
* ``frequency``: lifetime orders, online plus offline (never capped).
* ``monetary``: lifetime spend, online plus offline (never capped).

Scores run 1-5.  Recency and monetary are binned by their quintile edges
(recency reversed, so the most recent customers score 5); frequency is binned
by rank, ties broken by the customer key, so its five bins are near-equal.
The two-digit recency-frequency code names one of ten segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage import config as C
from patronage.functions.dates import elapsed_days
from patronage.operators.binning import bin_by_edges, check_edges, quantile_edges
from patronage.operators.ranking import key_parts, rank_bin, rank_first, rows_at_places
from patronage.session import durable

# Segment of each recency-frequency code: ordered (regular expression, name)
# pairs matched against the whole two-digit code, first match wins.  The
# spellings are output values and are kept as they are.
SEGMENT_RULES = [
    (r"[1-2][1-2]", "hibernating"),
    (r"[1-2][3-4]", "at_Risk"),
    (r"[1-2]5", "cant_loose"),
    (r"3[1-2]", "about_to_sleep"),
    (r"33", "need_attention"),
    (r"[3-4][4-5]", "loyal_customers"),
    (r"41", "promising"),
    (r"51", "new_customers"),
    (r"[4-5][2-3]", "potential_loyalists"),
    (r"5[4-5]", "champions"),
]

SEGMENT_NAMES = [name for _, name in SEGMENT_RULES]

ALL_RF_CODES = [f"{r}{f}" for r in range(1, 6) for f in range(1, 6)]

SCORES = 5


def latest_order_date(df: DataFrame, last_date: str = C.LAST_DATE) -> Column:
    """Scalar subquery: the greatest ``last_date`` of ``df``."""
    return df.select(F.max(last_date)).scalar()


def default_as_of(df: DataFrame, last_date: str = C.LAST_DATE) -> Column:
    """Analysis date: the latest order day plus two days (never the clock)."""
    return df.select(F.date_add(F.max(last_date), C.AS_OF_LAG_DAYS)).scalar()


def _as_of_column(df: DataFrame, as_of, last_date: str) -> Column:
    if as_of is None:
        return default_as_of(df, last_date)
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date")


def rfm_metrics(
    df: DataFrame,
    as_of=None,
    key: str = C.KEY,
    last_date: str = C.LAST_DATE,
    orders=(C.ORDERS_ONLINE, C.ORDERS_OFFLINE),
    values=(C.VALUE_OFFLINE, C.VALUE_ONLINE),
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per customer: ``recency`` (int days), ``frequency``, ``monetary``.

    Row-wise, no grouping.  ``as_of`` is a date, a date string, a Column, or
    ``None`` for the latest ``last_date`` plus two days.
    """
    as_of_col = _as_of_column(df, as_of, last_date)
    return df.select(
        F.col(key),
        elapsed_days(as_of_col, F.col(last_date)).cast("int").alias("recency"),
        (F.col(orders[0]) + F.col(orders[1])).cast("double").alias("frequency"),
        (F.col(values[0]) + F.col(values[1])).cast("double").alias("monetary"),
        *keep,
    )


def rfm_scores(df: DataFrame, key: str = C.KEY, k: int = SCORES) -> DataFrame:
    """Add ``recency_score``, ``frequency_score`` and ``monetary_score`` (1..k).

    Recency and monetary edges come from one aggregate and raise
    :class:`~patronage.operators.binning.DuplicateEdgesError` if they repeat.
    Frequency is binned by its rank on (frequency, key).  The metrics are
    persisted first: the edge aggregate and the rank read them several times.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    edges = quantile_edges(df, ["recency", "monetary"], k)
    for column, e in edges.items():
        check_edges(column, e)
    ranked = rank_first(df, "frequency", key, "__freq_rank", total_name="__n")
    return ranked.withColumns(
        {
            "recency_score": (
                F.lit(k + 1) - bin_by_edges(F.col("recency"), edges["recency"])
            ).cast("int"),
            "frequency_score": rank_bin(F.col("__freq_rank"), F.col("__n"), k),
            "monetary_score": bin_by_edges(F.col("monetary"), edges["monetary"]),
        }
    ).drop("__freq_rank", "__n")


def approx_rfm_scores(df: DataFrame, k: int = SCORES, accuracy: int = 10_000) -> DataFrame:
    """Recency and monetary scores from approximate quantile edges, for very large tables.

    Each interior edge is a value of the column whose rank is within
    ``n / accuracy`` of the rank nearest to the exact position (a mergeable sketch per
    task, so memory stays bounded whatever the number of distinct values).  A score can
    differ from the exact one only for values between an approximate and the
    exact edge, and then by one.
    """
    counts = df.agg(F.count("recency"), F.count("monetary")).first()
    # The sketch answers p with the value at rank ceil(p * n), counted from 1.
    r_probs, m_probs = ([(round(i * (n - 1) / k) + 0.5) / n if n else 0.0 for i in range(1, k)] for n in counts)
    row = df.agg(
        F.min(F.col("recency").cast("double")).alias("r_lo"),
        F.max(F.col("recency").cast("double")).alias("r_hi"),
        F.percentile_approx(F.col("recency").cast("double"), r_probs, accuracy).alias("r_q"),
        F.min("monetary").alias("m_lo"),
        F.max("monetary").alias("m_hi"),
        F.percentile_approx(F.col("monetary"), m_probs, accuracy).alias("m_q"),
    ).first()
    edges = {}
    for name, prefix in (("recency", "r"), ("monetary", "m")):
        if row[f"{prefix}_q"] is None:
            edges[name] = [None] * (k + 1)
        else:
            edges[name] = [row[f"{prefix}_lo"], *row[f"{prefix}_q"], row[f"{prefix}_hi"]]
        check_edges(name, edges[name])
    return df.withColumns(
        {
            "recency_score": (
                F.lit(k + 1) - bin_by_edges(F.col("recency"), edges["recency"])
            ).cast("int"),
            "monetary_score": bin_by_edges(F.col("monetary"), edges["monetary"]),
        }
    )


def rf_code(recency_score: Column, frequency_score: Column) -> Column:
    """Two-character code: recency digit then frequency digit; null if either is null."""
    return F.concat(recency_score.cast("string"), frequency_score.cast("string"))


def segment_expression(code: Column, rules: Sequence[tuple[str, str]] = SEGMENT_RULES) -> Column:
    """Name of the first rule whose pattern matches the whole code.

    A code no rule matches keeps the code itself; a null code gives null.
    """
    expr = None
    for pattern, name in rules:
        cond = code.rlike(f"^(?:{pattern})$")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return code if expr is None else expr.otherwise(code)


def label_segments(
    df: DataFrame,
    rules: Sequence[tuple[str, str]] = SEGMENT_RULES,
    code_name: str = "RF_SCORE",
    segment_name: str = "segment",
) -> DataFrame:
    """Add the recency-frequency code and its segment name."""
    code = rf_code(F.col("recency_score"), F.col("frequency_score"))
    return df.withColumn(code_name, code).withColumn(
        segment_name, segment_expression(F.col(code_name), rules)
    )


def rules_from_table(rules: DataFrame) -> list[tuple[str, str]]:
    """The segment of every recency-frequency code, from a stored table of ordered patterns.

    Spark matches the rules with the 25 possible codes, and each code takes the segment
    of its first rule.  So at most 25 pairs of a code and its segment reach the driver,
    however many rules the table has.
    """
    codes = rules.sparkSession.createDataFrame([(c,) for c in ALL_RF_CODES], "code string")
    matched = rules.join(F.broadcast(codes), F.expr("code rlike concat('^(?:', pattern, ')$')"))
    first = matched.groupBy("code").agg(F.min(F.struct("rule_no", "segment")).alias("rule"))
    return [(r["code"], r["segment"]) for r in first.select("code", "rule.segment").collect()]


def rfm_segmented(
    df: DataFrame,
    as_of=None,
    key: str = C.KEY,
    rules: Sequence[tuple[str, str]] = SEGMENT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Metrics, scores, code and segment for every customer of a prepared snapshot."""
    metrics = rfm_metrics(df, as_of=as_of, key=key, keep=keep)
    return label_segments(rfm_scores(metrics, key=key), rules)


def group_quantile_edges(df: DataFrame, group: str, value: str, probs: Sequence[float], name: str) -> DataFrame:
    """Exact interpolated quantiles of ``value`` at ``probs`` within each group, as an array column.

    Values are counted on a logarithmic scale first, then exactly near the wanted places.
    """
    v = F.col(value).cast("double")
    scale = F.rint(F.signum(v) * F.log1p(F.abs(v)) * 256)

    def position(size: Column, p: float) -> Column:
        return (size - 1).cast("double") * F.lit(float(p))

    def around(size: Column) -> Column:
        return F.array(*[end(position(size, p)).cast("long") for p in probs for end in (F.floor, F.ceil)])

    present = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    found = rows_at_places(present, group, [scale, v], around)

    def edge(p: float) -> Column:
        at = position(F.col("size"), p)
        lo, hi = (F.max(F.when(F.col("place") == end(at), F.col("part_1"))) for end in (F.floor, F.ceil))
        fraction = F.max(at - F.floor(at))
        return F.when((fraction == 0) | (lo == hi), lo).otherwise(lo + fraction * (hi - lo))

    return found.groupBy(group).agg(F.array(*[edge(p) for p in probs]).alias(name))


def group_rank_edges(df: DataFrame, group: str, value: str, key: str, k: int, name: str) -> DataFrame:
    """The last (``value``, ``key``) of each group's rank bins 1 to ``k - 1``, as an array column.

    The bins are those of :func:`~patronage.operators.ranking.rank_bin`.
    """
    def last(size: Column, b: int) -> Column:
        return F.floor((size - 1) * b / k).cast("long")

    present = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    parts = [F.col(value), *key_parts(present, key)]
    found = rows_at_places(present, group, parts, lambda size: F.array(*[last(size, b) for b in range(1, k)]))
    row = F.struct(F.col("part_0").alias(value), F.col(f"part_{len(parts) - 1}").alias(key))
    ends = [F.max(F.when(F.col("place") == last(F.col("size"), b), row)) for b in range(1, k)]
    return found.groupBy(group).agg(F.array(*ends).alias(name))


def rfm_scores_by_group(
    df: DataFrame, group: str, key: str = C.KEY, k: int = SCORES
) -> DataFrame:
    """RFM scores computed separately within each ``group`` (for example a channel).

    Edges are exact per-group quantiles.  Where a group's edges for a metric repeat, that
    metric's score is null for the whole group.  Frequency ranks restart in every group.
    All edges are found by counting, and rows meet them in a table with one row per group,
    so the rows themselves are never shuffled.  ``df`` is read about ten times.
    """
    probs = [i / k for i in range(k + 1)]
    edge_table = (
        group_quantile_edges(df, group, "recency", probs, "__re")
        .join(group_quantile_edges(df, group, "monetary", probs, "__me"), group, "full_outer")
        .join(group_rank_edges(df, group, "frequency", key, k, "__fe"), group, "full_outer")
    )

    def distinct_edges(edges: Column) -> Column:
        return F.size(F.array_distinct(edges)) == F.size(edges)

    def bin_above(value: Column, edges: Sequence[Column]) -> Column:
        count = F.lit(1)
        for edge in edges:
            count = count + F.when(value > edge, 1).otherwise(0)
        return count.cast("int")

    def binned(metric: str, edges: str) -> Column:
        inner = [F.element_at(edges, i + 1) for i in range(1, k)]
        return F.when(F.col(metric).isNotNull() & F.col(f"{edges}_ok"), bin_above(F.col(metric), inner))

    edge_table = durable(edge_table.withColumns({f"{e}_ok": distinct_edges(F.col(e)) for e in ("__re", "__me")}))
    ranks = [F.element_at("__fe", b) for b in range(1, k)]
    frequency = F.when(F.col("frequency").isNotNull() & F.col("__fe").isNotNull(), bin_above(F.struct("frequency", key), ranks))
    return df.join(F.broadcast(edge_table), group, "left").withColumns(
        {
            "recency_score": (F.lit(k + 1) - binned("recency", "__re")).cast("int"),
            "frequency_score": frequency,
            "monetary_score": binned("monetary", "__me"),
        }
    ).drop("__re", "__me", "__fe", "__re_ok", "__me_ok")
