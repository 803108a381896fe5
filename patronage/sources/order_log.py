"""The raw order log: current order versions, validation and customer roll-ups.

The log may deliver a row twice (identical copies) and may re-send an order
later with a corrected amount.  The current version of an order is its row
with the latest ``ingested_at``.  All roll-ups work on current versions.

Roll-ups group by customer.  One shared walk-in account can hold a large share
of all orders; every aggregate used here is partial (combined in each task
before the shuffle), so that account costs one small record per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage import config as C
from patronage.session import durable
from patronage.sources.tables import read_table

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField(C.ORDER_ID, T.LongType()),
        T.StructField(C.KEY, T.StringType()),
        T.StructField(C.ORDER_TS, T.TimestampNTZType()),
        T.StructField(C.INGESTED_AT, T.TimestampNTZType()),
        T.StructField(C.ORDER_CHANNEL, T.StringType()),
        T.StructField(C.STORE_CODE, T.StringType()),
        T.StructField(C.AMOUNT, T.DoubleType()),
        T.StructField(C.ITEMS, T.IntegerType()),
        T.StructField(C.ORDER_CATEGORIES, T.ArrayType(T.StringType())),
    ]
)

PURCHASE_COLUMNS = [f.name for f in PURCHASES_SCHEMA.fields]

# What order counts, spend, days and channels of customers are computed from.
TOTALS_COLUMNS = [C.ORDER_ID, C.KEY, C.ORDER_TS, C.INGESTED_AT, C.ORDER_CHANNEL, C.AMOUNT]

# Reasons of failed order rows, in the order the rules are tried.
ORDER_RULES = ("missing_amount", "bad_amount", "bad_items", "time_order", "missing_store")

MONEY = "decimal(38,6)"


def read_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order log as stored, read with its explicit schema."""
    return read_table(spark, base_dir, "purchases", schema=PURCHASES_SCHEMA)


def current_orders(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``order_id``: its row with the latest ``ingested_at``, columns unchanged.

    ``columns`` (default: all) are the columns to keep besides ``order_id``; others are
    not read from the stored log.  ``max_by`` is combined within each task before the
    shuffle, so repeated deliveries of an order cost one record per task.
    """
    cols = [c for c in columns or log.columns if c != C.ORDER_ID]
    latest = log.groupBy(C.ORDER_ID).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(C.INGESTED_AT)).alias("__row")
    )
    return latest.select(C.ORDER_ID, *[F.col(f"__row.{c}").alias(c) for c in cols])


def failed_rule() -> Column:
    """The first rule an order row breaks, or null."""
    amount, items, cats = F.col(C.AMOUNT), F.col(C.ITEMS), F.col(C.ORDER_CATEGORIES)
    return (
        F.when(amount.isNull(), F.lit("missing_amount"))
        .when(amount < 0, F.lit("bad_amount"))
        .when((items < 1) | (F.size(cats) != items), F.lit("bad_items"))
        .when(F.col(C.INGESTED_AT) < F.col(C.ORDER_TS), F.lit("time_order"))
        .when(
            (F.col(C.ORDER_CHANNEL) == F.lit(C.STORE_CHANNEL)) & F.col(C.STORE_CODE).isNull(),
            F.lit("missing_store"),
        )
    )


def validate_orders(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct (order_id, ingested_at) rows into passing rows and failures with a reason."""
    distinct = log.dropDuplicates([C.ORDER_ID, C.INGESTED_AT]).withColumn("reason", failed_rule())
    passing = distinct.where(F.col("reason").isNull()).drop("reason")
    failing = distinct.where(F.col("reason").isNotNull()).select(C.ORDER_ID, C.INGESTED_AT, "reason")
    return passing, failing


def _is_online() -> Column:
    return F.col(C.ORDER_CHANNEL) != F.lit(C.STORE_CHANNEL)


def _day() -> Column:
    return F.col(C.ORDER_TS).cast("date")


def _money_sum(cond: Column) -> Column:
    return F.coalesce(
        F.sum(F.when(cond, F.col(C.AMOUNT).cast(MONEY))), F.lit(0).cast(MONEY)
    ).cast("double")


def customer_order_totals(orders: DataFrame) -> DataFrame:
    """Per customer: first and latest order day, latest day per kind, latest channel, counts and spend."""
    online = _is_online()
    return orders.groupBy(C.KEY).agg(
        F.min(_day()).alias(C.FIRST_DATE),
        F.max(_day()).alias(C.LAST_DATE),
        F.max(F.when(online, _day())).alias(C.LAST_DATE_ONLINE),
        F.max(F.when(~online, _day())).alias(C.LAST_DATE_OFFLINE),
        F.max_by(F.col(C.ORDER_CHANNEL), F.struct(F.col(C.ORDER_TS), F.col(C.ORDER_ID))).alias(
            C.LAST_CHANNEL
        ),
        F.count_if(online).cast("double").alias(C.ORDERS_ONLINE),
        F.count_if(~online).cast("double").alias(C.ORDERS_OFFLINE),
        _money_sum(~online).alias(C.VALUE_OFFLINE),
        _money_sum(online).alias(C.VALUE_ONLINE),
    )


def customer_months(current: DataFrame) -> DataFrame:
    """Orders, spend and latest order day of every customer in every month with orders of theirs.

    Partial aggregation comes first, so a customer with a huge order count is at most one
    row per task and month.
    """
    online, money = _is_online(), F.col(C.AMOUNT).cast(MONEY)
    return current.where(F.col(C.KEY).isNotNull() & F.col(C.ORDER_TS).isNotNull()).groupBy(
        C.KEY, F.trunc(_day(), "month").alias("month")
    ).agg(
        F.count_if(online).alias("n_on"),
        F.count_if(~online).alias("n_off"),
        F.sum(F.when(online, money)).alias("v_on"),
        F.sum(F.when(~online, money)).alias("v_off"),
        F.max(_day()).alias("last_day"),
        F.count("*").alias("n_orders"),
        F.sum(money).alias("spend"),
    )


def month_end_rfm_metrics(current: DataFrame, lag_days: int = C.AS_OF_LAG_DAYS) -> DataFrame:
    """RFM metrics of every customer at the end of every month of the order log.

    See :func:`month_end_metrics_of`.
    """
    return month_end_metrics_of(customer_months(current), lag_days)


def month_end_metrics_of(monthly: DataFrame, lag_days: int = C.AS_OF_LAG_DAYS, quiet_months: bool = True) -> DataFrame:
    """RFM metrics at month ends, from the orders combined by :func:`customer_months`.

    One row per (customer, ``month_end``) from the customer's first order
    month to the log's last month, with the metrics the snapshot of the orders
    placed on or before that day would give: ``frequency`` and ``monetary``
    over those orders (online plus offline), ``recency`` from the latest of
    them to that month end's analysis day (the log's latest order day up to
    the month end plus ``lag_days``).  ``quiet_months=False`` leaves out months in
    which nobody ordered.

    The running totals are kept with one row per customer and month with orders.
    Rows of the months between are made anew by each job that reads the result.
    """
    by_customer = Window.partitionBy(C.KEY).orderBy("month")
    running = by_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c).over(running), F.lit(0).cast(MONEY)).cast("double")

    totals = durable(
        monthly.select(
            C.KEY,
            "last_day",
            (F.sum("n_on").over(running).cast("double") + F.sum("n_off").over(running).cast("double")).alias("frequency"),
            (total("v_off") + total("v_on")).alias("monetary"),
            F.col("month").alias("__from"),
            F.add_months(F.lead("month").over(by_customer), -1).alias("__to"),
        )
    )
    # One row per month of the log: the latest order day up to each month end.
    latest_in_month = totals.groupBy(F.col("__from").alias("month")).agg(F.max("last_day").alias("__latest"))
    span = totals.agg(F.min("__from").alias("first"), F.max("__from").alias("last"))
    months = span.select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    # The month table has one row per calendar month of the log; ordering it in one task is cheap.
    up_to = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    as_of = months.join(latest_in_month, "month", "left" if quiet_months else "inner").select(
        "month", F.date_add(F.max("__latest").over(up_to), lag_days).alias("__as_of")
    )
    as_of = durable(as_of)
    last_month = as_of.select(F.max("month")).scalar()
    carried = totals.select(
        C.KEY, "last_day", "frequency", "monetary",
        F.explode(F.sequence("__from", F.coalesce("__to", last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    # One row per calendar month, so the join never shuffles customers by month.
    return carried.join(F.broadcast(as_of), "month").select(
        C.KEY,
        F.last_day("month").alias("month_end"),
        F.datediff("__as_of", "last_day").cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


def cohort_activity(current: DataFrame) -> DataFrame:
    """Customers per (first-order month, months since it) who ordered in that later month.

    ``cohort_month`` is the month of a customer's first order,
    ``months_since`` 0, 1, 2, ... the calendar months after it, and
    ``n_active`` the cohort's customers with an order in that month;
    ``cohort_size`` is the cohort's customer count and ``retention`` the share.
    Orders are reduced to distinct (customer, month) pairs with partial
    aggregation first, so the per-customer first month is a window over at
    most one row per month of the customer.
    """
    month = F.trunc(_day(), "month")
    active = (
        current.where(F.col(C.KEY).isNotNull() & F.col(C.ORDER_TS).isNotNull())
        .groupBy(C.KEY, month.alias("month"))
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    first = F.min("month").over(Window.partitionBy(C.KEY))
    since = active.select(
        first.alias("cohort_month"),
        F.months_between("month", first).cast("int").alias("months_since"),
    )
    counts = since.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("n_active"))
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("n_active").alias("cohort_size")
    )
    return (
        counts.join(sizes, "cohort_month")
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
        .select("cohort_month", "months_since", "cohort_size", "n_active", "retention")
    )


def store_segment_mix(current: DataFrame, segments: DataFrame) -> DataFrame:
    """Per (store code, customer segment): customers, store orders, spend and share.

    Reads store orders with a store code and a customer; ``segments`` maps
    each customer (``master_id``) to a segment, and customers without one
    count under a null segment.  ``segment_share`` is the segment's share of
    the store's customers.  Orders are combined per (store, customer) with
    partial aggregation first, so a store or a walk-in account holding a
    large share of the orders is one row per (store, customer) before the
    join and the per-store totals.
    """
    store_orders = current.where(
        (F.col(C.ORDER_CHANNEL) == F.lit(C.STORE_CHANNEL))
        & F.col(C.STORE_CODE).isNotNull()
        & F.col(C.KEY).isNotNull()
    )
    per_customer = store_orders.groupBy(C.STORE_CODE, C.KEY).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col(C.AMOUNT).cast(MONEY)).alias("spend"),
    )
    per_segment = (
        per_customer.join(segments.select(C.KEY, "segment"), C.KEY, "left")
        .groupBy(C.STORE_CODE, "segment")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("n_orders").alias("n_orders"),
            F.coalesce(F.sum("spend"), F.lit(0).cast(MONEY)).cast("double").alias("revenue"),
        )
    )
    # One row per (store, segment): the store total is a window over that table.
    store_total = F.sum("n_customers").over(Window.partitionBy(C.STORE_CODE))
    return per_segment.withColumn("segment_share", F.col("n_customers") / store_total)


def category_interest(orders: DataFrame, since_exclusive: Column) -> DataFrame:
    """Per customer: sorted distinct categories (trimmed, upper-cased) of orders after a day, as ``[A, B]``.

    Category elements are exploded and de-duplicated per customer before the
    list is built, so a customer's list is bounded by the number of categories.
    """
    recent = orders.where(_day() > since_exclusive).select(
        C.KEY, F.explode(F.col(C.ORDER_CATEGORIES)).alias("__cat")
    )
    return recent.groupBy(C.KEY).agg(
        F.concat(
            F.lit("["),
            F.array_join(F.array_sort(F.collect_set(F.upper(F.trim(F.col("__cat"))))), ", "),
            F.lit("]"),
        ).alias(C.CATEGORIES)
    )


SNAPSHOT_COLUMNS = [
    C.KEY, C.LAST_CHANNEL, C.FIRST_DATE, C.LAST_DATE, C.LAST_DATE_ONLINE, C.LAST_DATE_OFFLINE,
    C.ORDERS_ONLINE, C.ORDERS_OFFLINE, C.VALUE_OFFLINE, C.VALUE_ONLINE, C.CATEGORIES,
]


def snapshot_from_orders(current: DataFrame, until=None, interest_months: int = 12) -> DataFrame:
    """One snapshot row per customer from current order versions.

    ``until`` (a date) keeps orders placed on or before it.  Categories come
    from orders placed after the latest kept order day minus ``interest_months``;
    orders without the categories column give a snapshot without it.
    """
    orders = current.where(F.col(C.KEY).isNotNull())
    if until is not None:
        orders = orders.where(_day() <= F.lit(until).cast("date"))
    if C.ORDER_CATEGORIES not in current.columns:
        return customer_order_totals(orders).select(*[c for c in SNAPSHOT_COLUMNS if c != C.CATEGORIES])
    # Totals, categories and the latest day all read the kept orders:
    # materialise them once instead of de-duplicating the log three times.
    orders = durable(
        orders.select(C.KEY, C.ORDER_ID, C.ORDER_TS, C.ORDER_CHANNEL, C.AMOUNT, C.ORDER_CATEGORIES)
    )
    totals = customer_order_totals(orders)
    latest = orders.select(F.max(_day())).scalar()
    interest = category_interest(orders, F.add_months(latest, -interest_months))
    return (
        totals.join(interest, C.KEY, "left")
        .withColumn(C.CATEGORIES, F.coalesce(F.col(C.CATEGORIES), F.lit("[]")))
        .select(*SNAPSHOT_COLUMNS)
    )


def changed_customers(log: DataFrame, since) -> DataFrame:
    """Customers whose orders may differ from those known when ``since`` was the latest ``ingested_at``.

    An order that moved to another customer changes both.
    """
    arrived = log.where(F.col(C.INGESTED_AT) >= F.lit(since)).select(C.ORDER_ID).distinct()
    return log.join(arrived, C.ORDER_ID, "left_semi").where(F.col(C.KEY).isNotNull()).select(C.KEY).distinct()


def refresh_customers(snapshot: DataFrame, previous: DataFrame, log: DataFrame, since) -> DataFrame:
    """Bring ``previous``, an earlier refresh of ``snapshot``, up to date with the grown order log.

    Only customers with orders ingested since then are merged again, from their snapshot
    row and all their later orders, so late and corrected orders count once.  The result
    equals one refresh with the whole log, without shuffling the whole log.
    """
    changed = durable(changed_customers(log, since))
    # Every version of an order is needed to tell which customer it belongs to now.
    theirs = log.join(changed, C.KEY, "left_semi").select(C.ORDER_ID).distinct()
    current = current_orders(log.join(theirs, C.ORDER_ID, "left_semi"), TOTALS_COLUMNS)
    merged = refresh_snapshot(
        snapshot.join(changed, C.KEY, "left_semi"),
        current.join(changed, C.KEY, "left_semi"),
        cutoff=snapshot.select(F.max(C.LAST_DATE)).scalar(),
    )
    return previous.join(changed, C.KEY, "left_anti").unionByName(merged)


def refresh_snapshot(snapshot: DataFrame, current: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """Merge orders placed after the snapshot's latest order day into the snapshot.

    Existing customers with new orders get their counts and spend added and
    their latest days and channel moved forward; new customers are inserted
    with ``order_channel`` null and ``[]`` categories.  Running it again on
    its own output changes nothing.  ``cutoff`` is that day where ``snapshot``
    holds only some of the customers.
    """
    if cutoff is None:
        cutoff = snapshot.select(F.max(C.LAST_DATE)).scalar()
    fresh = current.where(F.col(C.KEY).isNotNull() & (_day() > cutoff))
    new = customer_order_totals(fresh).select(
        F.col(C.KEY), *[F.col(c).alias(f"__new_{c}") for c in SNAPSHOT_COLUMNS if c not in (C.KEY, C.CATEGORIES)]
    )
    merged = snapshot.withColumn("__old", F.lit(True)).join(new, C.KEY, "full_outer")
    has_new = F.col(f"__new_{C.FIRST_DATE}").isNotNull()
    is_old = F.col("__old").isNotNull()

    def later(old: str) -> Column:
        n = F.col(f"__new_{old}")
        return F.when(n.isNull(), F.col(old)).when(F.col(old).isNull(), n).otherwise(F.greatest(F.col(old), n))

    def added(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0)) + F.col(f"__new_{c}")

    out = merged.select(
        C.KEY,
        F.col(C.CHANNEL),
        F.when(has_new, F.col(f"__new_{C.LAST_CHANNEL}")).otherwise(F.col(C.LAST_CHANNEL)).alias(C.LAST_CHANNEL),
        F.when(is_old, F.col(C.FIRST_DATE)).otherwise(F.col(f"__new_{C.FIRST_DATE}")).alias(C.FIRST_DATE),
        *[
            F.when(has_new, later(c)).otherwise(F.col(c)).alias(c)
            for c in (C.LAST_DATE, C.LAST_DATE_ONLINE, C.LAST_DATE_OFFLINE)
        ],
        *[
            F.when(has_new, added(c)).otherwise(F.col(c)).alias(c)
            for c in (C.ORDERS_ONLINE, C.ORDERS_OFFLINE, C.VALUE_OFFLINE, C.VALUE_ONLINE)
        ],
        F.when(is_old, F.col(C.CATEGORIES)).otherwise(F.lit("[]")).alias(C.CATEGORIES),
    )
    return out
