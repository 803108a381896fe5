"""Jobs about customers' behaviour: second orders, cross-sales, control groups and clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage import config as C
from patronage.operators import audience as aud
from patronage.operators.outliers import cap_outliers
from patronage.operators.ranking import rank_within_groups
from patronage.operators.rfm import default_as_of
from patronage.plans.common import segmented_snapshot, valid_snapshot
from patronage.plans.forecast_jobs import known_orders
from patronage.session import durable, new_output_path
from patronage.sources.csv_io import export_csv
from patronage.sources.order_log import read_purchases
from patronage.sources.tables import write_table


def second_order_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of new customers who have ordered again after so many days, per channel of their first order.

    Customers who have not returned yet count as at risk until the log ends.  Customers
    whose snapshot shows an order before the log begins are not new.
    """
    orders = durable(known_orders(spark, base_dir, C.ORDER_CHANNEL).select(C.KEY, C.ORDER_ID, C.ORDER_TS, C.ORDER_CHANNEL, "day"))
    begin, end = orders.agg(F.min("day"), F.max("day")).first()
    old = valid_snapshot(spark, base_dir).where(F.col(C.FIRST_DATE) < F.lit(begin)).select(C.KEY)
    # Days are counted first, so a customer with very many orders has a row per day at most.
    days = orders.groupBy(C.KEY, "day").agg(
        F.count("*").alias("n"), F.min(F.struct(C.ORDER_TS, C.ORDER_ID, C.ORDER_CHANNEL)).alias("first")
    )
    customers = days.groupBy(C.KEY).agg(
        F.min(F.struct("day", "n", "first")).alias("start"), F.slice(F.sort_array(F.collect_list("day")), 1, 2).alias("days")
    ).join(old, C.KEY, "left_anti")
    second = F.when(F.col("start.n") > 1, F.col("start.day")).otherwise(F.try_element_at("days", F.lit(2)))
    waited = customers.select(
        F.col(f"start.first.{C.ORDER_CHANNEL}").alias("first_channel"), second.isNotNull().alias("returned"),
        F.datediff(F.coalesce(second, F.lit(end)), "start.day").alias("days"),
    )
    counts = waited.groupBy("first_channel", "days").agg(F.count("*").alias("n"), F.count_if("returned").alias("n_returned"))
    # These tables have a row per channel and day.
    channel = Window.partitionBy("first_channel")
    risk = counts.withColumn("n_at_risk", F.sum("n").over(channel.orderBy(F.desc("days")))).where("n_returned > 0")
    all_back = F.max(F.col("n_returned") == F.col("n_at_risk")).over(channel.orderBy("days"))
    stayed_away = F.exp(F.sum(F.ln(1 - F.col("n_returned") / F.col("n_at_risk"))).over(channel.orderBy("days")))
    share = F.when(all_back, 1.0).otherwise(1 - stayed_away)
    return risk.select("first_channel", "days", "n_at_risk", "n_returned", share.alias("share_returned"))


def category_cross_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each pair of categories, how many buyers of one also buy the other, and how that compares with all buyers."""
    log = read_purchases(spark, base_dir).select(C.ORDER_ID, C.KEY, C.INGESTED_AT, C.ORDER_CATEGORIES)
    current = log.groupBy(C.ORDER_ID).agg(F.max_by(F.struct(C.KEY, C.ORDER_CATEGORIES), C.INGESTED_AT).alias("o")).select("o.*")
    bought = current.where(F.col(C.KEY).isNotNull()).select(C.KEY, F.explode(C.ORDER_CATEGORIES).alias("category"))
    bought = bought.select(C.KEY, F.upper(F.trim("category")).alias("category")).where("category != ''").distinct()
    # Customers with the same categories are counted together; only their distinct sets are paired.
    sets = bought.groupBy(C.KEY).agg(F.sort_array(F.collect_list("category")).alias("set")).groupBy("set").agg(F.count("*").alias("n"))
    sets = durable(sets)
    buyers = sets.select(F.explode("set").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("n_customers"))
    every = sets.agg(F.flatten(F.collect_set("set")).alias("set"), F.sum("n").alias("n_all"))
    names = every.select(F.array_distinct("set").alias("set"), "n_all").select("set", "n_all", F.explode("set").alias("category"))
    pairs = names.select("category", "n_all", F.explode("set").alias("other_category")).where("category != other_category")
    both = sets.select("set", "n", F.explode("set").alias("category")).select("n", "category", F.explode("set").alias("other_category"))
    both = both.groupBy("category", "other_category").agg(F.sum("n").alias("n_both"))
    other = buyers.select(F.col("category").alias("other_category"), F.col("n_customers").alias("n_other"))
    joined = pairs.join(both, ["category", "other_category"], "left").join(buyers, "category").join(other, "other_category")
    n_both = F.coalesce("n_both", F.lit(0))
    share = n_both / F.col("n_customers")
    return joined.select(
        "category", "other_category", "n_customers", n_both.alias("n_both"), share.alias("share"),
        (share / (F.col("n_other") / F.col("n_all"))).alias("lift"),
    )


def campaign_control_groups(spark: SparkSession, base_dir: str, share: float = 0.1, seed: int = 0) -> DataFrame:
    """Hold back a random control group of each audience's segments and export the others' ids.

    The draw depends on ``seed`` and the customer keys alone, so it can be repeated.  Writes
    a headed CSV folder per audience and the control group.
    """
    segmented = durable(segmented_snapshot(spark, base_dir, keep=[C.CATEGORIES]))
    chosen = [("loyal", aud.LOYAL_SEGMENTS, aud.LOYAL_CATEGORIES), ("winback", aud.WINBACK_SEGMENTS, aud.WINBACK_CATEGORIES)]
    parts = [
        aud.audience(segmented, segments, patterns).select(C.KEY, F.lit(name).alias("audience"), "segment")
        for name, segments, patterns in chosen
    ]
    drawn = parts[0].union(parts[1]).withColumns(
        {"group": F.concat_ws("/", "audience", "segment"), "draw": F.xxhash64(F.lit(seed), F.lit("control"), C.KEY)}
    )
    ranked = rank_within_groups(drawn, "group", "draw", C.KEY, "place")
    treated = F.col("place") > F.floor(F.col("place_n") * F.lit(share))
    result = write_table(ranked.select(C.KEY, "audience", "segment", treated.alias("treated")), new_output_path(spark, "campaign_groups"))
    for name, _, _ in chosen:
        export_csv(result.where(F.col("treated") & (F.col("audience") == name)), new_output_path(spark, f"campaign_{name}"), [C.KEY])
    write_table(result.where("not treated"), new_output_path(spark, "campaign_control"))
    return result


def behaviour_clusters(spark: SparkSession, base_dir: str, k: int = 10, seeds: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Group customers by recency, orders and spend alone, beside their RFM segments.

    The metrics come from capped totals and are scaled to 0..1.  Of several starts the
    clusters with the smallest squared distances are kept; they are numbered by mean spend.
    """
    customers = valid_snapshot(spark, base_dir)
    metrics = ["recency", "frequency", "monetary"]
    capped = cap_outliers(customers, C.CHANNEL_COLUMNS).select(
        C.KEY, F.datediff(default_as_of(customers), C.LAST_DATE).alias("recency"),
        (F.col(C.ORDERS_ONLINE) + F.col(C.ORDERS_OFFLINE)).alias("frequency"),
        (F.col(C.VALUE_ONLINE) + F.col(C.VALUE_OFFLINE)).alias("monetary"),
    ).dropna(subset=metrics)
    capped = durable(capped)
    ends = capped.agg(*(f(m).alias(f"{n}_{m}") for m in metrics for n, f in (("lo", F.min), ("hi", F.max)))).first()
    scaled = {
        f"scaled_{m}": (F.col(m) - ends[f"lo_{m}"]) / F.lit(float(ends[f"hi_{m}"] - ends[f"lo_{m}"]) or 1.0) for m in metrics
    }
    points = durable(VectorAssembler(inputCols=list(scaled), outputCol="features").transform(capped.withColumns(scaled)).drop(*scaled))
    models = [KMeans(k=k, seed=s, maxIter=200, tol=1e-7).fit(points) for s in seeds]
    best = min(models, key=lambda m: m.summary.trainingCost)
    found = durable(best.transform(points).drop("features"))
    # One row per cluster.
    order = found.groupBy("prediction").agg(F.avg("monetary").alias("mean")).select(
        "prediction", F.row_number().over(Window.orderBy("mean", "prediction")).alias("cluster")
    )
    segments = segmented_snapshot(spark, base_dir).select(C.KEY, "segment")
    return found.join(F.broadcast(order), "prediction").join(segments, C.KEY).select(C.KEY, *metrics, "segment", "cluster")
