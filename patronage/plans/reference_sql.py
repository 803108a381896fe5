"""Reference SQL (DuckDB dialect) stating what the snapshot jobs return.

Each constant computes one job's result over tables registered under their
stored names (``shoppers``, ``segment_rules``, ``orders``, ``purchases``).
Tests run them in DuckDB and compare with the Spark jobs.  They are written
for clarity, not speed: a global ``row_number`` here is exactly what the Spark
jobs avoid.
"""


def _strict_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


_F, _L = _strict_date("first_order_date"), _strict_date("last_order_date")

VALID_SHOPPERS_CTE = f"""
valid AS (
  SELECT master_id, order_channel, last_order_channel,
         {_F} AS first_order_date,
         {_L} AS last_order_date,
         {_strict_date("last_order_date_online")} AS last_order_date_online,
         {_strict_date("last_order_date_offline")} AS last_order_date_offline,
         order_num_total_ever_online, order_num_total_ever_offline,
         customer_value_total_ever_offline, customer_value_total_ever_online,
         interested_in_categories_12
  FROM shoppers
  WHERE {_F} IS NOT NULL AND {_L} IS NOT NULL AND {_F} <= {_L}
)"""

PREPARED_CTE = VALID_SHOPPERS_CTE + """,
prepared AS (
  SELECT *, order_num_total_ever_online + order_num_total_ever_offline AS total_order,
         customer_value_total_ever_offline + customer_value_total_ever_online AS total_value
  FROM valid
)"""

def _metrics_cte(keep: str = "") -> str:
    return VALID_SHOPPERS_CTE + f""",
metrics AS (
  SELECT master_id, order_channel, {keep}interested_in_categories_12,
         CAST((SELECT max(last_order_date) FROM valid) + 2 - last_order_date AS INTEGER) AS recency,
         order_num_total_ever_online + order_num_total_ever_offline AS frequency,
         customer_value_total_ever_offline + customer_value_total_ever_online AS monetary
  FROM valid
)"""


METRICS_CTE = _metrics_cte()


def _edge_bin(value: str, edges: str, k: int = 5) -> str:
    terms = " + ".join(f"CAST({value} > {edges}[{i}] AS INTEGER)" for i in range(1, k))
    return f"CASE WHEN {value} IS NOT NULL THEN 1 + {terms} END"


def _rank_bin(i: str, n: str, k: int) -> str:
    return (
        f"CASE WHEN {i} IS NULL THEN NULL WHEN {n} = 1 THEN 1 "
        f"ELSE CAST(greatest(1, ceil({k}.0 * ({i} - 1) / ({n} - 1))) AS INTEGER) END"
    )


def _scores_cte(metrics_cte: str) -> str:
    return metrics_cte + f""",
edges AS (
  SELECT quantile_cont(CAST(recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS me
  FROM metrics
),
franked AS (
  SELECT master_id, row_number() OVER (ORDER BY frequency, master_id) AS i, count(*) OVER () AS n
  FROM metrics WHERE frequency IS NOT NULL
),
scores AS (
  SELECT m.*,
         6 - ({_edge_bin("m.recency", "e.re")}) AS recency_score,
         {_rank_bin("f.i", "f.n", 5)} AS frequency_score,
         {_edge_bin("m.monetary", "e.me")} AS monetary_score
  FROM metrics m CROSS JOIN edges e LEFT JOIN franked f USING (master_id)
)"""


SCORES_CTE = _scores_cte(METRICS_CTE)

# Segment of each recency-frequency code, first match wins.
_GRID = [
    ("[1-2][1-2]", "hibernating"),
    ("[1-2][3-4]", "at_Risk"),
    ("[1-2]5", "cant_loose"),
    ("3[1-2]", "about_to_sleep"),
    ("33", "need_attention"),
    ("[3-4][4-5]", "loyal_customers"),
    ("41", "promising"),
    ("51", "new_customers"),
    ("[4-5][2-3]", "potential_loyalists"),
    ("5[4-5]", "champions"),
]
_GRID_CASE = (
    "CASE "
    + " ".join(f"WHEN regexp_full_match(RF_SCORE, '{p}') THEN '{s}'" for p, s in _GRID)
    + " ELSE RF_SCORE END"
)


def _segmented_cte(scores_cte: str) -> str:
    return scores_cte + f""",
coded AS (
  SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS RF_SCORE
  FROM scores
),
segmented AS (SELECT *, {_GRID_CASE} AS segment FROM coded)"""


SEGMENTED_CTE = _segmented_cte(SCORES_CTE)

RULE_SEGMENTED_CTE = SCORES_CTE + """,
coded AS (
  SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS RF_SCORE
  FROM scores
),
segmented AS (
  SELECT *, coalesce((SELECT r.segment FROM segment_rules r
                      WHERE regexp_full_match(coded.RF_SCORE, r.pattern)
                      ORDER BY r.rule_no LIMIT 1), RF_SCORE) AS segment
  FROM coded
)"""

LOAD_SHOPPERS = f"WITH {VALID_SHOPPERS_CTE} SELECT * FROM valid"

PREPARE_CUSTOMERS = f"WITH {PREPARED_CTE} SELECT * FROM prepared"

_SHOPPER_COLUMNS = [
    ("master_id", "string"), ("order_channel", "string"), ("last_order_channel", "string"),
    ("first_order_date", "date"), ("last_order_date", "date"),
    ("last_order_date_online", "date"), ("last_order_date_offline", "date"),
    ("order_num_total_ever_online", "double"), ("order_num_total_ever_offline", "double"),
    ("customer_value_total_ever_offline", "double"), ("customer_value_total_ever_online", "double"),
    ("interested_in_categories_12", "string"),
]

TABLE_INFO = f"WITH {VALID_SHOPPERS_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, "
    f"count(*) AS n_rows, count({c}) AS n_non_null FROM valid"
    for i, (c, t) in enumerate(_SHOPPER_COLUMNS)
)

NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null, "
    f"count(*) - count({c}) > 0 AS has_null FROM shoppers"
    for c, _ in _SHOPPER_COLUMNS
)

_NUMERIC = [
    "order_num_total_ever_online", "order_num_total_ever_offline",
    "customer_value_total_ever_offline", "customer_value_total_ever_online",
    "total_order", "total_value",
]

DESCRIBE_NUMERIC = f"WITH {PREPARED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM prepared"
    for c in _NUMERIC
)

_PCTS = [0.01, 0.05, 0.25, 0.5, 0.90, 0.95, 0.96, 0.97, 0.98, 0.99]

DESCRIBE_PERCENTILES = f"WITH {PREPARED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {p} AS percentile, quantile_cont({c}, {p}) AS value FROM prepared"
    for c in _NUMERIC
    for p in _PCTS
)

DISTINCT_CUSTOMERS = (
    "SELECT count(*) AS n_rows, count(DISTINCT master_id) AS n_customers FROM shoppers"
)

CHANNEL_VALUE_COUNTS = """
SELECT order_channel, count(*) AS n FROM shoppers WHERE order_channel IS NOT NULL
GROUP BY order_channel ORDER BY n DESC, order_channel"""

CATEGORY_STRING_COUNTS = """
SELECT interested_in_categories_12, count(*) AS n FROM shoppers
WHERE interested_in_categories_12 IS NOT NULL
GROUP BY interested_in_categories_12 ORDER BY n DESC, interested_in_categories_12"""

CHANNEL_SUMMARY = f"""WITH {PREPARED_CTE}
SELECT order_channel, count(total_order) AS total_order_count,
       coalesce(sum(total_order), 0) AS total_order_sum, count(*) AS master_id_count,
       coalesce(sum(total_value), 0) AS total_value_sum, avg(total_value) AS total_value_mean
FROM prepared WHERE order_channel IS NOT NULL GROUP BY order_channel ORDER BY order_channel"""

ANALYSIS_DATE = f"""WITH {VALID_SHOPPERS_CTE}
SELECT max(last_order_date) AS latest_order_date, max(last_order_date) + 2 AS as_of_date FROM valid"""


def _histogram(k_expr: str) -> str:
    return f"""
WITH v AS (SELECT customer_value_total_ever_online AS x FROM shoppers
           WHERE customer_value_total_ever_online IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS mn, max(x) AS mx,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
k AS (SELECT *, {k_expr} AS k FROM s WHERE n > 0),
r AS (SELECT k, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM k),
w AS (SELECT k, lo, hi, (hi - lo) / k AS width FROM r),
bins AS (SELECT b AS bin, lo + (b - 1) * width AS lower,
                CASE WHEN b = k THEN hi ELSE lo + b * width END AS upper
         FROM w, range(1, CAST(k AS BIGINT) + 1) t(b)),
counted AS (SELECT least(greatest(CAST(floor((x - lo) / width) AS BIGINT) + 1, 1), k) AS bin,
                   count(*) AS n FROM v, w GROUP BY 1)
SELECT CAST(bins.bin AS INTEGER) AS bin, lower, upper, coalesce(n, 0) AS n
FROM bins LEFT JOIN counted USING (bin) ORDER BY bin"""


HISTOGRAM_FIXED = _histogram("10")

HISTOGRAM_AUTO = _histogram(
    "CASE WHEN mx = mn THEN 1 ELSE greatest(1, CAST(ceil((mx - mn) / least("
    "greatest(2 * (q3 - q1) * pow(n, -1.0 / 3), (mx - mn) / (2 * sqrt(n))), "
    "(mx - mn) / (log2(n) + 1))) AS BIGINT)) END"
)

BOX_SUMMARY = """
WITH v AS (SELECT customer_value_total_ever_online AS x FROM shoppers
           WHERE customer_value_total_ever_online IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v),
l AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT count(x) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       any_value(iqr) AS iqr, min(x) FILTER (WHERE x >= lo) AS whisker_low,
       max(x) FILTER (WHERE x <= hi) AS whisker_high,
       count(*) FILTER (WHERE x < lo) AS n_low_outliers,
       count(*) FILTER (WHERE x > hi) AS n_high_outliers
FROM l LEFT JOIN v ON TRUE"""

TOP_BY_VALUE = f"""WITH {PREPARED_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, master_id) AS INTEGER) AS rank,
       master_id, total_value, total_order, order_channel
FROM prepared WHERE total_value IS NOT NULL ORDER BY total_value DESC, master_id LIMIT 10"""

TOP_BY_ORDERS = f"""WITH {PREPARED_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_order DESC, master_id) AS INTEGER) AS rank,
       master_id, total_order, total_value, order_channel
FROM prepared WHERE total_order IS NOT NULL ORDER BY total_order DESC, master_id LIMIT 10"""

RANK_CUSTOMERS_BY_METRIC = f"""WITH {PREPARED_CTE}
SELECT master_id, total_value,
       row_number() OVER (ORDER BY total_value DESC NULLS LAST, master_id) AS position
FROM prepared"""

_CH = [
    "order_num_total_ever_online", "order_num_total_ever_offline",
    "customer_value_total_ever_offline", "customer_value_total_ever_online",
]

_FENCES_CTE = VALID_SHOPPERS_CTE + ",\nfences AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.01) AS p01, quantile_cont({c}, 0.99) AS p99 "
    f"FROM valid"
    for c in _CH
) + "),\nf AS (SELECT *, p01 - 1.5 * (p99 - p01) AS low_fence, p99 + 1.5 * (p99 - p01) AS up_fence FROM fences)"

OUTLIER_FENCES = f"WITH {_FENCES_CTE} " + " UNION ALL ".join(
    f"SELECT f.column_name, any_value(p01) AS p01, any_value(p99) AS p99, "
    f"any_value(low_fence) AS low_fence, any_value(up_fence) AS up_fence, "
    f"count(*) FILTER (WHERE {c} < low_fence) AS n_low, count(*) FILTER (WHERE {c} > up_fence) AS n_high "
    f"FROM f, valid WHERE f.column_name = '{c}' GROUP BY f.column_name"
    for c in _CH
)


def _capped(c: str) -> str:
    return (
        f"CASE WHEN {c} < (SELECT low_fence FROM f WHERE column_name = '{c}') "
        f"THEN round_even((SELECT low_fence FROM f WHERE column_name = '{c}'), 0) "
        f"WHEN {c} > (SELECT up_fence FROM f WHERE column_name = '{c}') "
        f"THEN round_even((SELECT up_fence FROM f WHERE column_name = '{c}'), 0) ELSE {c} END"
    )


CAP_OUTLIERS = f"WITH {_FENCES_CTE} SELECT master_id, " + ", ".join(
    f"CAST({_capped(c)} AS DOUBLE) AS {c}" for c in _CH
) + " FROM valid"

RANK_FIRST_FREQUENCY = f"""WITH {VALID_SHOPPERS_CTE},
f AS (SELECT master_id, order_num_total_ever_online + order_num_total_ever_offline AS frequency FROM valid)
SELECT master_id, frequency,
       CASE WHEN frequency IS NOT NULL THEN row_number() OVER (
         ORDER BY frequency IS NULL, frequency, master_id) END AS freq_rank
FROM f"""

RFM_METRICS = f"WITH {METRICS_CTE} SELECT master_id, recency, frequency, monetary FROM metrics"

RFM_SCORES = (
    f"WITH {SCORES_CTE} SELECT master_id, recency_score, frequency_score, monetary_score FROM scores"
)

RFM_SEGMENTS = f"WITH {SEGMENTED_CTE} SELECT master_id, RF_SCORE, segment FROM segmented"

SEGMENT_BY_RULE_TABLE = f"WITH {RULE_SEGMENTED_CTE} SELECT master_id, RF_SCORE, segment FROM segmented"

RF_CODE_COUNTS = f"""WITH {SEGMENTED_CTE},
codes AS (SELECT CAST(r AS VARCHAR) || CAST(f AS VARCHAR) AS RF_SCORE
          FROM range(1, 6) a(r), range(1, 6) b(f))
SELECT codes.RF_SCORE, count(segmented.master_id) AS n
FROM codes LEFT JOIN segmented USING (RF_SCORE) GROUP BY codes.RF_SCORE ORDER BY codes.RF_SCORE"""

SCORE_COUNTS = f"""WITH {SCORES_CTE},
long AS (
  SELECT 'recency_score' AS score_name, recency_score AS score FROM scores
  UNION ALL SELECT 'frequency_score', frequency_score FROM scores
  UNION ALL SELECT 'monetary_score', monetary_score FROM scores
),
labels AS (SELECT score_name, CAST(s AS INTEGER) AS score
           FROM (VALUES ('recency_score'), ('frequency_score'), ('monetary_score')) t(score_name),
                range(1, 6) r(s))
SELECT labels.score_name, labels.score, count(long.score) AS n
FROM labels LEFT JOIN long USING (score_name, score)
GROUP BY labels.score_name, labels.score ORDER BY 1, 2"""

_SEGMENT_NAMES = ", ".join(f"('{s}')" for _, s in _GRID)

SEGMENT_COUNTS = f"""WITH {SEGMENTED_CTE},
names AS (SELECT * FROM (VALUES {_SEGMENT_NAMES}) t(segment))
SELECT names.segment, count(segmented.master_id) AS n
FROM names LEFT JOIN segmented USING (segment) GROUP BY names.segment ORDER BY 1"""

RFM_SEGMENT_PROFILE = f"""WITH {SEGMENTED_CTE}
SELECT segment, count(*) AS n_customers, avg(recency) AS recency_mean,
       avg(frequency) AS frequency_mean, avg(monetary) AS monetary_mean
FROM segmented WHERE segment IS NOT NULL GROUP BY segment ORDER BY segment"""

AUDIENCE_LOYAL = f"""WITH {SEGMENTED_CTE}
SELECT master_id, segment, interested_in_categories_12 FROM segmented
WHERE segment IN ('champions', 'loyal_customers')
  AND contains(interested_in_categories_12, 'KADIN')"""

AUDIENCE_WINBACK = f"""WITH {SEGMENTED_CTE}
SELECT master_id, segment, interested_in_categories_12 FROM segmented
WHERE segment IN ('hibernating', 'cant_loose', 'new_customers')
  AND (contains(interested_in_categories_12, 'COCUK') OR contains(interested_in_categories_12, 'ERKEK'))"""

AUDIENCE_BY_RULES = AUDIENCE_LOYAL

QUANTILE_BINS = f"""WITH {METRICS_CTE},
e AS (SELECT quantile_cont(monetary, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS me FROM metrics)
SELECT master_id, monetary, {_edge_bin("monetary", "e.me", 10)} AS bin FROM metrics, e"""

RANK_BINS = f"""WITH {VALID_SHOPPERS_CTE},
f AS (SELECT master_id, order_num_total_ever_online + order_num_total_ever_offline AS frequency FROM valid),
r AS (SELECT master_id, row_number() OVER (ORDER BY frequency, master_id) AS i, count(*) OVER () AS n
      FROM f WHERE frequency IS NOT NULL)
SELECT master_id, frequency, {_rank_bin("r.i", "r.n", 10)} AS bin FROM f LEFT JOIN r USING (master_id)"""

RFM_CAMPAIGN_JOB = f"""WITH {RULE_SEGMENTED_CTE}
SELECT master_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score,
       RF_SCORE, segment FROM segmented"""

EXPORT_AUDIENCE_IDS = f"""WITH {RULE_SEGMENTED_CTE}
SELECT master_id FROM segmented
WHERE segment IN ('champions', 'loyal_customers') AND contains(interested_in_categories_12, 'KADIN')"""

BEST_AND_WORST_CUSTOMERS = f"""WITH {RULE_SEGMENTED_CTE}
SELECT master_id, RF_SCORE, segment, recency, frequency, monetary FROM segmented
WHERE RF_SCORE IN ('55', '11')"""

SEGMENT_CHANNEL_CROSSTAB = f"""WITH {SEGMENTED_CTE}
SELECT order_channel, segment, count(*) AS n_customers FROM segmented
WHERE order_channel IS NOT NULL AND segment IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

CHANNEL_SWITCHERS = f"""WITH {_segmented_cte(_scores_cte(_metrics_cte("last_order_channel, ")))},
labelled AS (
  SELECT segment, lower(trim(order_channel)) AS main_channel,
         lower(trim(last_order_channel)) AS latest_channel
  FROM segmented WHERE segment IS NOT NULL
),
sizes AS (SELECT segment, count(*) AS segment_size FROM labelled GROUP BY 1)
SELECT l.segment, main_channel, latest_channel, count(*) AS n_customers,
       count(*) / any_value(s.segment_size) AS segment_share
FROM labelled l JOIN sizes s USING (segment)
WHERE main_channel <> latest_channel
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

CATEGORY_TOKEN_SEGMENT_COUNTS = f"""WITH {SEGMENTED_CTE},
inner_text AS (
  SELECT master_id, segment,
         regexp_replace(regexp_replace(interested_in_categories_12, '^\\[', ''), '\\]$', '') AS body
  FROM segmented WHERE segment IS NOT NULL AND interested_in_categories_12 IS NOT NULL
),
tokens AS (
  SELECT DISTINCT master_id, segment, trim(t, ' ') AS token
  FROM inner_text, unnest(string_split(body, ',')) u(t)
)
SELECT segment, token, count(*) AS n_customers FROM tokens WHERE token <> ''
GROUP BY 1, 2 ORDER BY 1, 2"""

ENTRY_SEGMENT_PROFILE = """
WITH rolled AS (
  SELECT o_custkey AS master_id, max(CAST(o_orderdate AS DATE)) AS last_day,
         CAST(count(*) AS DOUBLE) AS frequency,
         CAST(coalesce(sum(CAST(o_totalprice AS DECIMAL(38, 6))), 0) AS DOUBLE) AS monetary
  FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
),
metrics AS (
  SELECT master_id, CAST((SELECT max(last_day) FROM rolled) + 2 - last_day AS INTEGER) AS recency,
         frequency, monetary FROM rolled
),
edges AS (SELECT quantile_cont(CAST(recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS re FROM metrics),
franked AS (
  SELECT master_id, row_number() OVER (ORDER BY frequency, master_id) AS i, count(*) OVER () AS n
  FROM metrics
),
scores AS (
  SELECT m.*, 6 - (""" + _edge_bin("m.recency", "e.re") + """) AS recency_score,
         """ + _rank_bin("f.i", "f.n", 5) + """ AS frequency_score
  FROM metrics m CROSS JOIN edges e JOIN franked f USING (master_id)
),
coded AS (SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS RF_SCORE
          FROM scores),
segmented AS (
  SELECT *, coalesce((SELECT r.segment FROM segment_rules r
                      WHERE regexp_full_match(coded.RF_SCORE, r.pattern)
                      ORDER BY r.rule_no LIMIT 1), RF_SCORE) AS segment
  FROM coded
)
SELECT segment, count(*) AS n_customers, avg(recency) AS recency_mean,
       avg(frequency) AS frequency_mean, avg(monetary) AS monetary_mean
FROM segmented GROUP BY segment ORDER BY segment"""


def _capped_column(c: str) -> str:
    return (
        f"CASE WHEN {c} < (SELECT low_fence FROM f WHERE column_name = '{c}') "
        f"THEN round_even((SELECT low_fence FROM f WHERE column_name = '{c}'), 0) "
        f"WHEN {c} > (SELECT up_fence FROM f WHERE column_name = '{c}') "
        f"THEN round_even((SELECT up_fence FROM f WHERE column_name = '{c}'), 0) ELSE {c} END"
    )


FEATURES_CTE = _FENCES_CTE + """,
capped AS (
  SELECT master_id, order_channel, first_order_date, last_order_date, """ + ", ".join(
    f"CAST({_capped_column(c)} AS DOUBLE) AS {c}" for c in _CH
) + """ FROM valid
),
feats AS (
  SELECT master_id AS customer_id,
         CAST(last_order_date - first_order_date AS DOUBLE) / 7 AS recency_cltv_weekly,
         CAST((SELECT max(last_order_date) FROM valid) + 2 - first_order_date AS DOUBLE) / 7 AS T_weekly,
         order_num_total_ever_online + order_num_total_ever_offline AS frequency,
         (customer_value_total_ever_offline + customer_value_total_ever_online)
           / (order_num_total_ever_online + order_num_total_ever_offline) AS monetary_cltv_avg
  FROM capped WHERE order_num_total_ever_online + order_num_total_ever_offline > 1
)"""

LIFETIME_FEATURES = f"""WITH {FEATURES_CTE}
SELECT customer_id, recency_cltv_weekly, T_weekly, frequency, monetary_cltv_avg FROM feats"""

# Default BG/NBD parameters and the Gamma-Gamma test parameters.
_R, _ALPHA, _A, _B = 0.66, 0.91, 2.13, 6.90
_P, _Q, _V = 6.0, 4.0, 15.0

BGNBD_LOG_LIKELIHOOD = f"""WITH {FEATURES_CTE},
ll AS (
  SELECT lgamma({_R} + frequency) - lgamma({_R}) + {_R} * ln({_ALPHA})
         + lgamma({_A} + {_B}) + lgamma({_B} + frequency) - lgamma({_B})
         - lgamma({_A} + {_B} + frequency)
         + ln(pow({_ALPHA} + T_weekly, -({_R} + frequency))
              + CASE WHEN frequency > 0 THEN {_A} / ({_B} + frequency - 1)
                     * pow({_ALPHA} + recency_cltv_weekly, -({_R} + frequency)) ELSE 0 END) AS l
  FROM feats
  WHERE frequency IS NOT NULL AND recency_cltv_weekly IS NOT NULL AND T_weekly IS NOT NULL
)
SELECT count(*) AS n_customers, sum(l) AS log_likelihood, avg(l) AS mean_log_likelihood FROM ll"""

GAMMA_GAMMA_LOG_LIKELIHOOD = f"""WITH {FEATURES_CTE},
ll AS (
  SELECT lgamma({_P} * frequency + {_Q}) - lgamma({_P} * frequency) - lgamma({_Q})
         + {_Q} * ln({_V}) + ({_P} * frequency - 1) * ln(monetary_cltv_avg)
         + {_P} * frequency * ln(frequency)
         - ({_P} * frequency + {_Q}) * ln(frequency * monetary_cltv_avg + {_V}) AS l
  FROM feats WHERE monetary_cltv_avg IS NOT NULL AND monetary_cltv_avg > 0
)
SELECT count(*) AS n_customers, sum(l) AS log_likelihood, avg(l) AS mean_log_likelihood FROM ll"""

EXPECTED_ORDER_VALUE = f"""WITH {FEATURES_CTE}
SELECT customer_id, {_P} * ({_V} + frequency * monetary_cltv_avg) / ({_P} * frequency + {_Q} - 1)
       AS exp_average_value FROM feats"""

_SERIES_TERMS = 1500


PROBABILITY_ALIVE = f"""WITH {FEATURES_CTE}
SELECT customer_id, frequency, recency_cltv_weekly, T_weekly,
       1 / (1 + CASE WHEN frequency > 0 THEN {_A} / ({_B} + frequency - 1)
                     * exp(({_R} + frequency) * (ln({_ALPHA} + T_weekly) - ln({_ALPHA} + recency_cltv_weekly)))
                ELSE 0 END) AS p_alive
FROM feats"""


def _expected_cte(horizons: list[tuple[int, float]]) -> str:
    """E(h) per customer and horizon: Euler-form hypergeometric series by cumulative log ratios."""
    values = ", ".join(f"({i}, {h!r})" for i, h in horizons)
    big_a, big_b = f"({_A} + {_B} - 1 - {_R})", f"({_A} - 1)"
    return f""",
hz AS (SELECT * FROM (VALUES {values}) t(hid, h)),
base AS (
  SELECT customer_id, frequency, recency_cltv_weekly, T_weekly, monetary_cltv_avg,
         {_A} + {_B} + frequency - 1 AS c,
         1 + CASE WHEN frequency > 0 THEN {_A} / ({_B} + frequency - 1)
                  * exp(({_R} + frequency) * (ln({_ALPHA} + T_weekly) - ln({_ALPHA} + recency_cltv_weekly)))
             ELSE 0 END AS d
  FROM feats
),
zs AS (SELECT customer_id, c, d, hid, h / ({_ALPHA} + T_weekly + h) AS z FROM base, hz),
ratios AS (
  SELECT customer_id, hid, j,
         ln(z) + ln({big_a} + j) + ln({big_b} + j) - ln(c + j) - ln(j + 1) AS lr
  FROM zs, range(0, {_SERIES_TERMS}) r(j)
),
terms AS (
  SELECT customer_id, hid,
         exp(sum(lr) OVER (PARTITION BY customer_id, hid ORDER BY j
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS u
  FROM ratios
),
series AS (SELECT customer_id, hid, 1 + sum(u) AS f FROM terms GROUP BY customer_id, hid),
expected AS (
  SELECT zs.customer_id, zs.hid,
         c / ({_A} - 1) * (1 - pow(1 - z, {_A} - 1) * f) / d AS e
  FROM zs JOIN series USING (customer_id, hid)
)"""


EXPECTED_PURCHASES = f"""WITH {FEATURES_CTE}{_expected_cte([(1, 1.0), (2, 4.0)])}
SELECT customer_id, max(e) FILTER (WHERE hid = 1) AS exp_1_week,
       max(e) FILTER (WHERE hid = 2) AS exp_4_week
FROM expected GROUP BY customer_id"""

SALES_FORECAST = f"""WITH {FEATURES_CTE}{_expected_cte([(1, 12.0), (2, 24.0)])}
SELECT customer_id, max(e) FILTER (WHERE hid = 1) AS exp_sales_3_month,
       max(e) FILTER (WHERE hid = 2) AS exp_sales_6_month
FROM expected GROUP BY customer_id"""

_MONTH_WEEKS = 4.345

CLV_CTE = FEATURES_CTE + _expected_cte([(i, i * _MONTH_WEEKS) for i in range(1, 7)]) + f""",
discounted AS (
  SELECT customer_id,
         sum((e - coalesce(prev, 0)) / pow(1.01, hid)) AS s
  FROM (SELECT customer_id, hid, e, lag(e) OVER (PARTITION BY customer_id ORDER BY hid) AS prev
        FROM expected)
  GROUP BY customer_id
),
clv AS (
  SELECT feats.customer_id,
         {_P} * ({_V} + frequency * monetary_cltv_avg) / ({_P} * frequency + {_Q} - 1) * s AS clv
  FROM feats JOIN discounted USING (customer_id)
)"""

CUSTOMER_LIFETIME_VALUE = f"WITH {CLV_CTE} SELECT customer_id, clv FROM clv"

_TIERS_CTE = CLV_CTE + """,
tier_edges AS (SELECT quantile_cont(clv, [0.25, 0.5, 0.75]) AS q FROM clv),
tiers AS (
  SELECT customer_id, clv,
         CASE WHEN clv IS NULL THEN NULL
              ELSE ['D', 'C', 'B', 'A'][1 + CAST(clv > q[1] AS INTEGER) + CAST(clv > q[2] AS INTEGER)
                                         + CAST(clv > q[3] AS INTEGER)] END AS segment
  FROM clv, tier_edges
)"""

CLV_TIERS = f"WITH {_TIERS_CTE} SELECT customer_id, clv, segment FROM tiers"

CLV_TIER_SUMMARY = f"""WITH {_TIERS_CTE},
labels AS (SELECT * FROM (VALUES ('D', 1), ('C', 2), ('B', 3), ('A', 4)) t(segment, o))
SELECT labels.segment, count(tiers.customer_id) AS n, avg(clv) AS clv_mean,
       min(clv) AS clv_min, max(clv) AS clv_max
FROM labels LEFT JOIN tiers USING (segment) GROUP BY labels.segment, o ORDER BY o"""

TOP_BY_CLV = f"""WITH {_TIERS_CTE}
SELECT CAST(row_number() OVER (ORDER BY clv DESC, customer_id) AS INTEGER) AS rank,
       customer_id, clv, segment
FROM tiers WHERE clv IS NOT NULL ORDER BY clv DESC, customer_id LIMIT 20"""

CLV_BY_RFM_SEGMENT = (
    "WITH "
    + VALID_SHOPPERS_CTE
    + SEGMENTED_CTE[len(VALID_SHOPPERS_CTE):]
    + CLV_CTE[len(VALID_SHOPPERS_CTE):]
    + """,
joined AS (
  SELECT clv.customer_id, clv.clv, segmented.segment
  FROM clv JOIN segmented ON segmented.master_id = clv.customer_id
  WHERE clv.clv IS NOT NULL AND segmented.segment IS NOT NULL
)
SELECT segment, count(*) AS n_customers, avg(clv) AS clv_mean, sum(clv) AS clv_sum,
       sum(clv) / (SELECT sum(clv) FROM joined) AS clv_share
FROM joined GROUP BY segment ORDER BY segment"""
)


CLV_BY_CHANNEL = f"""WITH {CLV_CTE},
joined AS (
  SELECT clv.clv, lower(trim(valid.order_channel)) AS channel
  FROM clv JOIN valid ON valid.master_id = clv.customer_id
  WHERE clv.clv IS NOT NULL AND valid.order_channel IS NOT NULL
)
SELECT channel, count(*) AS n_customers, avg(clv) AS clv_mean, sum(clv) AS clv_sum,
       sum(clv) / (SELECT sum(clv) FROM joined) AS clv_share
FROM joined GROUP BY channel ORDER BY channel"""


def _frequency_calibration() -> str:
    probs = []
    for k in range(7):
        n_k = (
            f"exp(lgamma({_R} + {k}) - lgamma({_R}) - lgamma({k + 1}) "
            f"+ {_R} * ln(1 - w) + {k} * ln(w))"
        )
        beta_k = f"exp(lgamma({_B} + {k}) - lgamma({_B}) + lgamma({_A} + {_B}) - lgamma({_A} + {_B} + {k}))"
        if k == 0:
            probs.append(f"{beta_k} * {n_k}")
        else:
            shifted = (
                f"exp(lgamma({_A} + 1) + lgamma({_B} + {k} - 1) - lgamma({_A} + {_B} + {k}) "
                f"- lgamma({_A}) - lgamma({_B}) + lgamma({_A} + {_B}))"
            )
            cum = " + ".join(
                f"exp(lgamma({_R} + {j}) - lgamma({_R}) - lgamma({j + 1}) + {_R} * ln(1 - w) + {j} * ln(w))"
                for j in range(k)
            )
            probs.append(f"{beta_k} * {n_k} + {shifted} * (1 - ({cum}))")
    cols = ", ".join(f"sum({p}) AS e{k}" for k, p in enumerate(probs))
    rows = " UNION ALL ".join(
        f"SELECT {k} AS k, (SELECT count(*) FROM obs WHERE least(frequency, 7) = {k}) AS n_actual, "
        + (f"e{k}" if k < 7 else "n - (" + " + ".join(f"e{j}" for j in range(7)) + ")")
        + " AS n_expected FROM expected_counts"
        for k in range(8)
    )
    return f"""WITH {FEATURES_CTE},
obs AS (SELECT frequency, T_weekly, T_weekly / ({_ALPHA} + T_weekly) AS w FROM feats
        WHERE frequency IS NOT NULL AND T_weekly IS NOT NULL),
expected_counts AS (SELECT count(*) AS n, {cols} FROM obs)
{rows}"""


FREQUENCY_CALIBRATION = _frequency_calibration()

CURRENT_ORDERS_CTE = """
cur AS (
  SELECT order_id, master_id, order_ts, ingested_at, channel, store_code, amount, items, categories
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
        FROM purchases)
  WHERE rn = 1
)"""

DEDUP_PURCHASES = f"WITH {CURRENT_ORDERS_CTE} SELECT * FROM cur"

VALIDATE_PURCHASES = """
SELECT DISTINCT order_id, ingested_at, reason FROM (
  SELECT order_id, ingested_at,
         CASE WHEN amount IS NULL THEN 'missing_amount'
              WHEN amount < 0 THEN 'bad_amount'
              WHEN items < 1 OR len(categories) <> items THEN 'bad_items'
              WHEN ingested_at < order_ts THEN 'time_order'
              WHEN channel = 'store' AND store_code IS NULL THEN 'missing_store' END AS reason
  FROM purchases
) WHERE reason IS NOT NULL"""


def _order_snapshot_ctes(s: str = "", until: str | None = None) -> str:
    """CTEs o{s} (kept orders) and snap{s} (one snapshot row per customer)."""
    keep = f" AND CAST(order_ts AS DATE) <= DATE '{until}'" if until else ""
    return f""",
o{s} AS (
  SELECT *, CAST(order_ts AS DATE) AS d, channel <> 'store' AS online FROM cur
  WHERE master_id IS NOT NULL{keep}
),
totals{s} AS (
  SELECT master_id,
         first(channel ORDER BY order_ts DESC, order_id DESC) AS last_order_channel,
         min(d) AS first_order_date, max(d) AS last_order_date,
         max(d) FILTER (WHERE online) AS last_order_date_online,
         max(d) FILTER (WHERE NOT online) AS last_order_date_offline,
         CAST(count(*) FILTER (WHERE online) AS DOUBLE) AS order_num_total_ever_online,
         CAST(count(*) FILTER (WHERE NOT online) AS DOUBLE) AS order_num_total_ever_offline,
         CAST(coalesce(sum(CAST(amount AS DECIMAL(38, 6))) FILTER (WHERE NOT online), 0) AS DOUBLE)
           AS customer_value_total_ever_offline,
         CAST(coalesce(sum(CAST(amount AS DECIMAL(38, 6))) FILTER (WHERE online), 0) AS DOUBLE)
           AS customer_value_total_ever_online
  FROM o{s} GROUP BY master_id
),
cats{s} AS (
  SELECT master_id, '[' || array_to_string(list_sort(list(DISTINCT upper(trim(c)))), ', ') || ']' AS names
  FROM o{s}, unnest(categories) u(c)
  WHERE c IS NOT NULL AND d > (SELECT max(d) FROM o{s}) - INTERVAL 12 MONTH
  GROUP BY master_id
),
snap{s} AS (
  SELECT t.master_id, last_order_channel, first_order_date, last_order_date,
         last_order_date_online, last_order_date_offline,
         order_num_total_ever_online, order_num_total_ever_offline,
         customer_value_total_ever_offline, customer_value_total_ever_online,
         coalesce(names, '[]') AS interested_in_categories_12
  FROM totals{s} t LEFT JOIN cats{s} USING (master_id)
)"""


_QS = "[0.0, 0.2, 0.4, 0.6, 0.8, 1.0]"

RFM_SEGMENT_TREND_MONTHLY = f"""WITH {CURRENT_ORDERS_CTE},
o AS (
  SELECT master_id, CAST(order_ts AS DATE) AS d, channel <> 'store' AS online, amount FROM cur
  WHERE master_id IS NOT NULL AND order_ts IS NOT NULL
),
ends AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(d)), date_trunc('month', max(d)),
                                      INTERVAL 1 MONTH)) AS m FROM o)
),
metrics AS (
  SELECT e.month_end, o.master_id,
         CAST(max(max(o.d)) OVER (PARTITION BY e.month_end) + 2 - max(o.d) AS INTEGER) AS recency,
         CAST(count(*) FILTER (WHERE online) AS DOUBLE)
           + CAST(count(*) FILTER (WHERE NOT online) AS DOUBLE) AS frequency,
         CAST(coalesce(sum(CAST(amount AS DECIMAL(38, 6))) FILTER (WHERE NOT online), 0) AS DOUBLE)
           + CAST(coalesce(sum(CAST(amount AS DECIMAL(38, 6))) FILTER (WHERE online), 0) AS DOUBLE)
           AS monetary
  FROM ends e JOIN o ON o.d <= e.month_end
  GROUP BY e.month_end, o.master_id
),
edges AS (
  SELECT month_end, re6, me6,
         len(list_distinct(re6)) = 6 AS re_ok, len(list_distinct(me6)) = 6 AS me_ok,
         list_slice(re6, 2, 5) AS re, list_slice(me6, 2, 5) AS me
  FROM (SELECT month_end, quantile_cont(CAST(recency AS DOUBLE), {_QS}) AS re6,
               quantile_cont(monetary, {_QS}) AS me6
        FROM metrics GROUP BY month_end)
),
scores AS (
  SELECT m.month_end, m.master_id,
         CASE WHEN e.re_ok THEN 6 - ({_edge_bin("m.recency", "e.re")}) END AS recency_score,
         {_rank_bin("row_number() OVER (PARTITION BY m.month_end ORDER BY m.frequency, m.master_id)",
                    "count(*) OVER (PARTITION BY m.month_end)", 5)} AS frequency_score
  FROM metrics m JOIN edges e USING (month_end)
),
coded AS (
  SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS RF_SCORE
  FROM scores
),
segmented AS (SELECT *, {_GRID_CASE} AS segment FROM coded)
SELECT month_end, segment, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end) AS segment_share
FROM segmented GROUP BY month_end, segment ORDER BY month_end, segment"""


COHORT_RETENTION_MONTHLY = f"""WITH {CURRENT_ORDERS_CTE},
active AS (
  SELECT DISTINCT master_id, date_trunc('month', CAST(order_ts AS DATE)) AS month FROM cur
  WHERE master_id IS NOT NULL AND order_ts IS NOT NULL
),
since AS (
  SELECT min(month) OVER (PARTITION BY master_id) AS cohort_month, month FROM active
),
counts AS (
  SELECT CAST(cohort_month AS DATE) AS cohort_month,
         CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
         count(*) AS n_active
  FROM since GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since, s.n_active AS cohort_size, c.n_active,
       c.n_active / s.n_active AS retention
FROM counts c JOIN counts s ON s.cohort_month = c.cohort_month AND s.months_since = 0
ORDER BY 1, 2"""


SNAPSHOT_FROM_PURCHASES = f"WITH {CURRENT_ORDERS_CTE}{_order_snapshot_ctes()} SELECT * FROM snap"


def _rfm_chain(snap: str, s: str) -> str:
    """CTEs scoring and segmenting snapshot table ``snap`` into segmented{s}."""
    return f""",
metrics{s} AS (
  SELECT master_id,
         CAST((SELECT max(last_order_date) FROM {snap}) + 2 - last_order_date AS INTEGER) AS recency,
         order_num_total_ever_online + order_num_total_ever_offline AS frequency,
         customer_value_total_ever_offline + customer_value_total_ever_online AS monetary
  FROM {snap}
),
edges{s} AS (
  SELECT quantile_cont(CAST(recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS me
  FROM metrics{s}
),
franked{s} AS (
  SELECT master_id, row_number() OVER (ORDER BY frequency, master_id) AS i, count(*) OVER () AS n
  FROM metrics{s} WHERE frequency IS NOT NULL
),
scores{s} AS (
  SELECT m.*,
         6 - ({_edge_bin("m.recency", "e.re")}) AS recency_score,
         {_rank_bin("f.i", "f.n", 5)} AS frequency_score,
         {_edge_bin("m.monetary", "e.me")} AS monetary_score
  FROM metrics{s} m CROSS JOIN edges{s} e LEFT JOIN franked{s} f USING (master_id)
),
coded{s} AS (
  SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS RF_SCORE
  FROM scores{s}
),
segmented{s} AS (SELECT *, {_GRID_CASE} AS segment FROM coded{s})"""


RFM_FROM_PURCHASES = (
    f"WITH {CURRENT_ORDERS_CTE}{_order_snapshot_ctes()}{_rfm_chain('snap', '')}"
    """
SELECT master_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score,
       segment FROM segmented"""
)

STORE_CUSTOMER_VALUE = (
    f"WITH {CURRENT_ORDERS_CTE}{_order_snapshot_ctes()}{_rfm_chain('snap', '')}"
    """,
per_customer AS (
  SELECT store_code, master_id, count(*) AS n_orders, sum(CAST(amount AS DECIMAL(38, 6))) AS spend
  FROM cur WHERE channel = 'store' AND store_code IS NOT NULL AND master_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.store_code, s.segment, count(*) AS n_customers, sum(n_orders) AS n_orders,
       CAST(coalesce(sum(spend), 0) AS DOUBLE) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY p.store_code) AS segment_share
FROM per_customer p LEFT JOIN segmented s USING (master_id)
GROUP BY 1, 2 ORDER BY 1, 2"""
)

SEGMENT_MIGRATION = (
    f"WITH {CURRENT_ORDERS_CTE}{_order_snapshot_ctes('_1', '2023-12-31')}{_rfm_chain('snap_1', '_1')}"
    f"{_order_snapshot_ctes('_2')}{_rfm_chain('snap_2', '_2')}"
    """
SELECT coalesce(b.segment, 'absent') AS segment_before, a.segment AS segment_after,
       count(*) AS n_customers
FROM segmented_2 a LEFT JOIN segmented_1 b USING (master_id)
GROUP BY 1, 2 ORDER BY 1, 2"""
)

REFRESH_SNAPSHOT_UPSERT = (
    f"WITH {VALID_SHOPPERS_CTE}, {CURRENT_ORDERS_CTE},"
    """
fresh AS (
  SELECT *, CAST(order_ts AS DATE) AS d, channel <> 'store' AS online FROM cur
  WHERE master_id IS NOT NULL AND CAST(order_ts AS DATE) > (SELECT max(last_order_date) FROM valid)
),
new AS (
  SELECT master_id,
         first(channel ORDER BY order_ts DESC, order_id DESC) AS n_channel,
         min(d) AS n_first, max(d) AS n_last,
         max(d) FILTER (WHERE online) AS n_last_on, max(d) FILTER (WHERE NOT online) AS n_last_off,
         CAST(count(*) FILTER (WHERE online) AS DOUBLE) AS n_on,
         CAST(count(*) FILTER (WHERE NOT online) AS DOUBLE) AS n_off,
         CAST(coalesce(sum(CAST(amount AS DECIMAL(38, 6))) FILTER (WHERE NOT online), 0) AS DOUBLE) AS v_off,
         CAST(coalesce(sum(CAST(amount AS DECIMAL(38, 6))) FILTER (WHERE online), 0) AS DOUBLE) AS v_on
  FROM fresh GROUP BY master_id
)
SELECT coalesce(v.master_id, n.master_id) AS master_id,
       v.order_channel,
       CASE WHEN n.master_id IS NULL THEN v.last_order_channel ELSE n.n_channel END AS last_order_channel,
       CASE WHEN v.master_id IS NOT NULL THEN v.first_order_date ELSE n.n_first END AS first_order_date,
       CASE WHEN n.master_id IS NULL THEN v.last_order_date
            ELSE coalesce(greatest(v.last_order_date, n.n_last), n.n_last, v.last_order_date) END
         AS last_order_date,
       CASE WHEN n.master_id IS NULL THEN v.last_order_date_online
            ELSE coalesce(greatest(v.last_order_date_online, n.n_last_on), n.n_last_on,
                          v.last_order_date_online) END AS last_order_date_online,
       CASE WHEN n.master_id IS NULL THEN v.last_order_date_offline
            ELSE coalesce(greatest(v.last_order_date_offline, n.n_last_off), n.n_last_off,
                          v.last_order_date_offline) END AS last_order_date_offline,
       CASE WHEN n.master_id IS NULL THEN v.order_num_total_ever_online
            ELSE coalesce(v.order_num_total_ever_online, 0) + n.n_on END AS order_num_total_ever_online,
       CASE WHEN n.master_id IS NULL THEN v.order_num_total_ever_offline
            ELSE coalesce(v.order_num_total_ever_offline, 0) + n.n_off END AS order_num_total_ever_offline,
       CASE WHEN n.master_id IS NULL THEN v.customer_value_total_ever_offline
            ELSE coalesce(v.customer_value_total_ever_offline, 0) + n.v_off END
         AS customer_value_total_ever_offline,
       CASE WHEN n.master_id IS NULL THEN v.customer_value_total_ever_online
            ELSE coalesce(v.customer_value_total_ever_online, 0) + n.v_on END
         AS customer_value_total_ever_online,
       CASE WHEN v.master_id IS NOT NULL THEN v.interested_in_categories_12 ELSE '[]' END
         AS interested_in_categories_12
FROM valid v FULL OUTER JOIN new n ON v.master_id = n.master_id"""
)

PURCHASE_STREAM_TOTALS = f"""WITH {CURRENT_ORDERS_CTE}
SELECT master_id, count(*) AS n_orders, count(*) FILTER (WHERE channel <> 'store') AS online_orders,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38, 6))), 0) AS DOUBLE) AS total_amount,
       min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM cur WHERE master_id IS NOT NULL GROUP BY master_id"""

STREAM_DAILY_CHANNEL_REVENUE = f"""WITH {CURRENT_ORDERS_CTE}
SELECT CAST(order_ts AS DATE) AS order_day, channel, count(*) AS n_orders,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38, 6))), 0) AS DOUBLE) AS revenue
FROM cur GROUP BY 1, 2"""

STREAM_NEW_CUSTOMERS = f"""WITH {CURRENT_ORDERS_CTE},
firsts AS (SELECT master_id, min(CAST(order_ts AS DATE)) AS order_day FROM cur
           WHERE master_id IS NOT NULL GROUP BY master_id)
SELECT order_day, count(*) AS new_customers FROM firsts GROUP BY order_day"""

_RAW_COLUMNS = [(c, "double" if t == "double" else "string") for c, t in _SHOPPER_COLUMNS]

PROFILE_REPORT = " UNION ALL ".join(
    (
        f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, count(*) AS n_rows, "
        f"count(*) - count({c}) AS n_null, "
        + (
            f"avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min, "
            f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
            f"quantile_cont({c}, 0.75) AS p75, max({c}) AS max"
            if t == "double"
            else "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, "
            "CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, "
            "CAST(NULL AS DOUBLE) AS max"
        )
        + " FROM shoppers"
    )
    for i, (c, t) in enumerate(_RAW_COLUMNS)
)

PROFILE_SNAPSHOT_JOB = PROFILE_REPORT

PROJECT_RENAME = f"""WITH {PREPARED_CTE}
SELECT master_id AS customer_id, first_order_date, last_order_date, total_order, total_value FROM prepared"""

CHANNEL_TOTALS = f"WITH {PREPARED_CTE} SELECT master_id, total_order, total_value FROM prepared"

PARSE_DATE_COLUMNS = f"""
SELECT master_id, order_channel, last_order_channel,
       {_strict_date("first_order_date")} AS first_order_date,
       {_strict_date("last_order_date")} AS last_order_date,
       {_strict_date("last_order_date_online")} AS last_order_date_online,
       {_strict_date("last_order_date_offline")} AS last_order_date_offline,
       order_num_total_ever_online, order_num_total_ever_offline,
       customer_value_total_ever_offline, customer_value_total_ever_online,
       interested_in_categories_12
FROM shoppers"""

ELAPSED_DAYS_WEEKS = f"""WITH {VALID_SHOPPERS_CTE}
SELECT master_id, CAST(last_order_date - first_order_date AS INTEGER) AS active_days,
       CAST(last_order_date - first_order_date AS DOUBLE) / 7 AS active_weeks,
       CAST((SELECT max(last_order_date) FROM valid) + 2 - last_order_date AS INTEGER)
         AS days_since_last_order
FROM valid"""

AVERAGE_ORDER_VALUE = f"""WITH {PREPARED_CTE}
SELECT master_id, CASE WHEN total_order = 0 THEN NULL ELSE total_value / total_order END
       AS average_order_value FROM prepared"""

RF_CODE = f"WITH {SEGMENTED_CTE} SELECT master_id, RF_SCORE FROM segmented"

FILTER_RF_CODE = f"""WITH {SEGMENTED_CTE}
SELECT master_id, RF_SCORE, segment, recency, frequency, monetary FROM segmented WHERE RF_SCORE = '55'"""

FILTER_REPEAT_BUYERS = f"""WITH {PREPARED_CTE}
SELECT master_id, total_order, total_value FROM prepared WHERE total_order > 1"""

FILTER_CATEGORY = f"""WITH {VALID_SHOPPERS_CTE}
SELECT master_id, interested_in_categories_12 FROM valid
WHERE contains(interested_in_categories_12, 'COCUK') OR contains(interested_in_categories_12, 'ERKEK')"""

FILTER_SEGMENTS = f"""WITH {SEGMENTED_CTE}
SELECT master_id, segment FROM segmented
WHERE segment IN ('hibernating', 'cant_loose', 'new_customers')"""

JOIN_CUSTOMER_ATTRIBUTES = f"""WITH {SEGMENTED_CTE}
SELECT s.master_id, s.segment, v.interested_in_categories_12
FROM segmented s JOIN valid v ON s.master_id IS NOT DISTINCT FROM v.master_id"""

JOIN_CLV = f"""WITH {CLV_CTE}
SELECT feats.customer_id, recency_cltv_weekly, T_weekly, frequency, monetary_cltv_avg, clv.clv
FROM feats LEFT JOIN clv USING (customer_id)"""

VALUE_COUNTS = f"""WITH {SEGMENTED_CTE}
SELECT segment, count(*) AS n FROM segmented WHERE segment IS NOT NULL
GROUP BY segment ORDER BY n DESC, segment"""

EXACT_QUANTILES = f"WITH {PREPARED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {p} AS percentile, quantile_cont({c}, {p}) AS value FROM prepared"
    for c in _NUMERIC
    for p in (0.01, 0.5, 0.99)
)

SORT_CUSTOMERS = f"""WITH {FEATURES_CTE}{_expected_cte([(2, 24.0)])}
SELECT customer_id, e AS exp_sales_6_month FROM expected"""

HEAD_ROWS = "SELECT * FROM shoppers ORDER BY master_id LIMIT 10"

TAIL_ROWS = "SELECT * FROM (SELECT * FROM shoppers ORDER BY master_id DESC LIMIT 10) ORDER BY master_id"

RECONCILE_SNAPSHOT_JOB = """
WITH typed AS (
  SELECT * REPLACE (TRY_CAST(first_order_date AS DATE) AS first_order_date,
                    TRY_CAST(last_order_date AS DATE) AS last_order_date)
  FROM shoppers
), known AS (
  SELECT *, coalesce(first_order_date <= last_order_date, false) AS valid FROM typed
), log AS (
  SELECT master_id, min(order_ts::DATE) AS first_day, max(order_ts::DATE) AS last_day,
    count(*) FILTER (channel <> 'store') AS n_on, count(*) FILTER (channel = 'store') AS n_off,
    coalesce(sum(amount::DECIMAL(38, 6)) FILTER (channel <> 'store'), 0)::DOUBLE AS v_on,
    coalesce(sum(amount::DECIMAL(38, 6)) FILTER (channel = 'store'), 0)::DOUBLE AS v_off
  FROM (SELECT DISTINCT ON (order_id) * FROM purchases ORDER BY order_id, ingested_at DESC)
  WHERE master_id IS NOT NULL
    AND order_ts::DATE <= (SELECT max(last_order_date) FROM known WHERE valid)
  GROUP BY master_id
), compared AS (
  SELECT log.*, known.* EXCLUDE (master_id) FROM log LEFT JOIN known USING (master_id)
  WHERE valid IS NOT FALSE
), problems AS (
  SELECT master_id, 'missing_customer' AS problem, (n_on + n_off)::DOUBLE AS excess FROM compared WHERE valid IS NULL
  UNION ALL SELECT master_id, 'early_order', first_order_date - first_day FROM compared
  UNION ALL SELECT master_id, 'late_order', last_day - last_order_date FROM compared
  UNION ALL SELECT master_id, 'online_orders', n_on - order_num_total_ever_online FROM compared
  UNION ALL SELECT master_id, 'offline_orders', n_off - order_num_total_ever_offline FROM compared
  UNION ALL SELECT master_id, 'online_value',
    round(round(v_on, 2) - round(customer_value_total_ever_online, 2), 2) FROM compared
  UNION ALL SELECT master_id, 'offline_value',
    round(round(v_off, 2) - round(customer_value_total_ever_offline, 2), 2) FROM compared
)
SELECT master_id, problem, excess FROM problems WHERE excess > 0
"""

# Current versions of the orders of known customers.
KNOWN_ORDERS_CTE = """o AS (
  SELECT order_id, master_id, order_ts, channel, amount, categories, order_ts::DATE AS day
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS version FROM purchases)
  WHERE version = 1 AND master_id IS NOT NULL
)"""

SECOND_ORDER_TIMING = f"""
WITH {VALID_SHOPPERS_CTE}, {KNOWN_ORDERS_CTE},
span AS (SELECT min(day) AS lo, max(day) AS hi FROM o),
placed AS (
  SELECT channel, day, row_number() OVER w AS k, lead(day) OVER w AS next_day FROM o
  WHERE master_id NOT IN (SELECT master_id FROM valid, span WHERE first_order_date < lo)
  WINDOW w AS (PARTITION BY master_id ORDER BY order_ts, order_id)
),
waited AS (
  SELECT channel, date_diff('day', day, coalesce(next_day, hi)) AS days, count(*) AS n, count(next_day) AS returned
  FROM placed, span WHERE k = 1 GROUP BY ALL
),
risk AS (SELECT *, sum(n) OVER (PARTITION BY channel ORDER BY days DESC) AS at_risk FROM waited)
SELECT channel AS first_channel, days::INTEGER AS days, at_risk::BIGINT AS n_at_risk, returned AS n_returned,
  1 - product(1 - returned / at_risk) OVER (PARTITION BY channel ORDER BY days) AS share_returned
FROM risk WHERE returned > 0
"""

CATEGORY_CROSS_SALES = f"""
WITH {KNOWN_ORDERS_CTE},
b AS (
  SELECT DISTINCT master_id, upper(trim(c)) AS category
  FROM (SELECT master_id, unnest(categories) AS c FROM o) WHERE trim(c) <> ''
),
n AS (SELECT category, count(*) AS buyers FROM b GROUP BY category),
both_ AS (
  SELECT x.category, y.category AS other_category, count(*) AS n_both FROM b x JOIN b y USING (master_id) GROUP BY ALL
)
SELECT x.category, y.category AS other_category, x.buyers AS n_customers, coalesce(n_both, 0) AS n_both,
  coalesce(n_both, 0) / x.buyers AS share,
  coalesce(n_both, 0) / x.buyers / (y.buyers / (SELECT count(DISTINCT master_id) FROM b)) AS lift
FROM n x JOIN n y ON x.category <> y.category
LEFT JOIN both_ ON both_.category = x.category AND both_.other_category = y.category
"""

SPEND_INDEPENDENCE_CHECK = f"""
WITH f AS (SELECT frequency AS x, monetary_cltv_avg AS m FROM ({LIFETIME_FEATURES}) WHERE monetary_cltv_avg IS NOT NULL),
r AS (
  SELECT x, m, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS rx,
    rank() OVER (ORDER BY m) + (count(*) OVER (PARTITION BY m) - 1) / 2 AS rm FROM f
)
SELECT count(*) AS n_customers, corr(x, m) AS pearson, corr(rx, rm) AS spearman FROM r
"""
