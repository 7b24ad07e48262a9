"""Customer analytics: RFM scores and segments, spend deciles, cohorts,
repeat purchases and a per-person profile.

A person is a ``customer_unique_id``; ``customer_id`` is issued per order.
Scores and deciles are exact global tiles (see ``operators.ordering``): the
per-person table is range-partitioned on the sort key and a tie-breaker, so
no task ever holds all people, even when one value is shared by nearly all
of them (almost everyone has exactly one order).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import dates, exact
from marketlens.functions.exact import DAY_MICROS
from marketlens.functions.labels import SEGMENT_RULES, SegmentRule, rfm_segment
from marketlens.operators.ordering import continuous_percentiles, global_ntile, global_ntiles, stable
from marketlens.operators.profiling import count_where, one_row
from marketlens.plans import sqltext as q
from marketlens.plans.revenue import items_per_order, delivered_orders
from marketlens.sources.tables import Marketplace, query_job

PERSON = "customer_unique_id"
STATE = "customer_state"


def reporting_date(t: Marketplace) -> DataFrame:
    """One row, ``_as_of``: the day after the latest purchase on record.

    Used as the recency reference when no date is given, so repeated runs
    over the same tables give the same scores.
    """
    return t.orders.agg(
        F.date_add(F.to_date(F.max("order_purchase_timestamp")), 1).alias("_as_of")
    )


def _with_as_of(df: DataFrame, t: Marketplace, as_of: dt.date | str | None) -> DataFrame:
    if as_of is None:
        return one_row(df, reporting_date(t))
    return df.withColumn("_as_of", F.lit(str(as_of)).cast("date"))


# SQL for the default reporting date, matching ``reporting_date``.
AS_OF_SQL = "(SELECT CAST(max(order_purchase_timestamp) AS DATE) + 1 FROM market_orders)"


def delivered_people(t: Marketplace, *columns: str) -> DataFrame:
    """Distinct delivered orders with the person (and ``columns``) of their
    customer id; orders whose customer is unknown drop out."""
    people = t.distinct("customers", PERSON, *columns)
    return delivered_orders(t, "customer_id", "order_purchase_timestamp").join(people, "customer_id")


def spending(t: Marketplace, keys: list[str]) -> DataFrame:
    """Per ``keys`` over delivered items: frequency, monetary value and the
    date of the last purchase."""
    extra = [k for k in keys if k != PERSON]
    rows = items_per_order(t).join(delivered_people(t, *extra), "order_id")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").cast("decimal(38,2)").alias("monetary_value"),
        F.max(F.to_date("order_purchase_timestamp")).alias("_last"),
    )


def rfm_metrics(t: Marketplace, keys: list[str], as_of=None) -> DataFrame:
    """Per ``keys`` over delivered items: frequency (distinct orders),
    monetary value (sum of price) and recency in days from the last
    purchase date to ``as_of``."""
    m = _with_as_of(spending(t, keys), t, as_of)
    return m.withColumn("recency_days", F.datediff("_as_of", "_last")).drop("_as_of", "_last")


def _tie(keys: list[str]) -> list[Column]:
    return [F.col(k).asc() for k in keys]


def score_rfm(
    m: DataFrame,
    keys: list[str],
    tiles: int = 5,
    materialise: bool = True,
    extra: Sequence[tuple[str, str, bool, int]] = (),
) -> DataFrame:
    """Add quintile scores: recency descending, frequency and monetary
    ascending, ties by ``keys``; 5 is best.

    ``m`` is read twice (to stack the orderings and to join the tiles
    back), so it is first materialised in the checkpoint folder unless it is
    already cheap to read again.  ``extra`` adds more tiles to the same pass
    (``global_ntiles`` specs).
    """
    if materialise:
        m = stable(m)
    specs = [
        ("r_score", "recency_days", True, tiles),
        ("f_score", "frequency", False, tiles),
        ("m_score", "monetary_value", False, tiles),
        *extra,
    ]
    return global_ntiles(m, keys, specs)


def _labelled(
    m: DataFrame, keys: list[str], rules: Sequence[SegmentRule] = SEGMENT_RULES, extra: Sequence[str] = ()
) -> DataFrame:
    return m.select(
        *keys,
        *extra,
        "frequency",
        "monetary_value",
        "recency_days",
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).alias("rfm_total"),
        rfm_segment("r_score", "f_score", "m_score", rules).alias("customer_segment"),
    )


@query_job
def rfm_scores(
    t: Marketplace, as_of=None, tiles: int = 5, rules: Sequence[SegmentRule] = SEGMENT_RULES
) -> DataFrame:
    """RFM per person and state over delivered items, scored in quintiles
    and labelled with the first matching segment rule, highest total first."""
    keys = [PERSON, STATE]
    return _labelled(score_rfm(rfm_metrics(t, keys, as_of), keys, tiles), keys, rules).orderBy(
        F.col("rfm_total").desc(), PERSON, STATE
    )


@query_job
def customer_segments(t: Marketplace, as_of=None, rules: Sequence[SegmentRule] = SEGMENT_RULES) -> DataFrame:
    """The customer segment mart: ``rfm_scores`` without the total, one row
    per person and state."""
    keys = [PERSON, STATE]
    return _labelled(score_rfm(rfm_metrics(t, keys, as_of), keys), keys, rules).drop("rfm_total")


def _rfm_sql(keys: str, tie: str, f_score: str | None = None, m_value: str = "monetary_value") -> str:
    f_expr = f_score or f"ntile(5) OVER (ORDER BY frequency ASC, {tie})"
    return f"""
WITH m AS (
  SELECT {keys}, count(DISTINCT o.order_id) AS frequency, CAST(sum(i.price) AS DECIMAL(38,2)) AS monetary_value,
         CAST({AS_OF_SQL} - max(CAST(o.order_purchase_timestamp AS DATE)) AS INTEGER) AS recency_days
  FROM {q.DISTINCT_CUSTOMERS} c JOIN {q.DISTINCT_ORDERS} o ON c.customer_id = o.customer_id
  JOIN {q.DISTINCT_ITEMS} i ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered' GROUP BY {keys}
), cap AS ({{cap}}),
s AS (
  SELECT m.*, CAST(ntile(5) OVER (ORDER BY recency_days DESC, {tie}) AS INTEGER) AS r_score,
         CAST({f_expr} AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY {m_value} ASC, {tie}) AS INTEGER) AS m_score
  FROM m, cap
)
SELECT {keys.replace("c.", "")}, frequency, monetary_value, recency_days, r_score, f_score, m_score,
       r_score + f_score + m_score AS rfm_total,
       CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions'
            WHEN r_score + f_score + m_score >= 10 THEN 'Loyal Customers'
            WHEN r_score + f_score + m_score >= 7 THEN 'Potential Loyalists'
            WHEN r_score >= 4 AND f_score + m_score <= 4 THEN 'New Customers'
            WHEN r_score <= 2 AND f_score + m_score >= 8 THEN 'At Risk'
            WHEN r_score <= 2 AND f_score + m_score >= 5 THEN 'Cant Lose Them'
            ELSE 'Lost' END AS customer_segment
FROM s"""


_RFM_PERSON_STATE_SQL = _rfm_sql("c.customer_unique_id, c.customer_state", "customer_unique_id, customer_state").replace(
    "{cap}", "SELECT 1 AS one"
)
RFM_SCORES_SQL = _RFM_PERSON_STATE_SQL + " ORDER BY rfm_total DESC"
CUSTOMER_SEGMENTS_SQL = (
    "SELECT customer_unique_id, customer_state, frequency, monetary_value, recency_days, r_score, f_score, "
    f"m_score, customer_segment FROM ({_RFM_PERSON_STATE_SQL})"
)


def person_segments(t: Marketplace, as_of=None) -> DataFrame:
    """RFM scored per person alone (ties by person), with segment."""
    keys = [PERSON]
    return _labelled(score_rfm(rfm_metrics(t, keys, as_of), keys), keys)


@query_job
def rfm_segment_summary(t: Marketplace, as_of=None) -> DataFrame:
    """Segments of people scored without state: count, mean lifetime value,
    revenue, mean recency and mean orders, by revenue descending."""
    s = person_segments(t, as_of)
    grouped = s.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        exact.mean("monetary_value").cast("decimal(38,2)").alias("avg_ltv"),
        F.sum("monetary_value").cast("decimal(38,2)").alias("total_segment_revenue"),
        exact.round_div(F.sum("recency_days"), F.count("recency_days"), 0).cast("decimal(20,0)").alias("avg_recency_days"),
        exact.round_div(F.sum("frequency"), F.count("frequency"), 2).cast("decimal(20,2)").alias("avg_orders_per_customer"),
    )
    return grouped.orderBy(F.col("total_segment_revenue").desc(), "customer_segment")


_RFM_PERSON_SQL = _rfm_sql("c.customer_unique_id", "customer_unique_id").replace("{cap}", "SELECT 1 AS one")
RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT customer_segment, count(*) AS customer_count, CAST({q.mean('monetary_value')} AS DECIMAL(38,2)) AS avg_ltv,
       CAST(sum(monetary_value) AS DECIMAL(38,2)) AS total_segment_revenue,
       CAST({q.rdiv('sum(recency_days)', 'count(recency_days)', 0)} AS DECIMAL(20,0)) AS avg_recency_days,
       CAST({q.rdiv('sum(frequency)', 'count(frequency)', 2)} AS DECIMAL(20,2)) AS avg_orders_per_customer
FROM ({_RFM_PERSON_SQL}) GROUP BY customer_segment ORDER BY total_segment_revenue DESC
"""


def _fixed_frequency_score(f: Column) -> Column:
    """Frequency 1, 2, 3 score themselves; 4 to 6 score 4; 7 or more 5."""
    return F.when(f <= 3, f).when(f <= 6, F.lit(4)).otherwise(F.lit(5)).cast("int")


@query_job
def rfm_skew_corrected(t: Marketplace, as_of=None, cap: str = "0.99", tiles: int = 5) -> DataFrame:
    """RFM per person and state with fixed frequency scores and spend capped
    at its ``cap`` continuous percentile before the monetary quintiles."""
    keys = [PERSON, STATE]
    m = stable(rfm_metrics(t, keys, as_of))
    cut = continuous_percentiles(m, "monetary_value", [cap]).select(F.col("p0").alias("_cap"))
    m = one_row(m, cut).withColumn("_capped", F.least(F.col("monetary_value"), F.col("_cap")))
    m = global_ntiles(m, keys, [("r_score", "recency_days", True, tiles), ("m_score", "_capped", False, tiles)])
    m = m.withColumn("f_score", _fixed_frequency_score(F.col("frequency")))
    return _labelled(m, keys).orderBy(F.col("rfm_total").desc(), PERSON, STATE)


RFM_SKEW_CORRECTED_SQL = (
    _rfm_sql(
        "c.customer_unique_id, c.customer_state",
        "customer_unique_id, customer_state",
        f_score="CASE WHEN frequency <= 3 THEN frequency WHEN frequency <= 6 THEN 4 ELSE 5 END",
        m_value="least(monetary_value, cap)",
    ).replace(
        "{cap}",
        """SELECT (SELECT lo + (pos - floor(pos)) * (hi - lo) FROM (
             SELECT min(v) FILTER (WHERE rn = floor(pos)) AS lo, min(v) FILTER (WHERE rn = ceil(pos)) AS hi, min(pos) AS pos
             FROM (SELECT monetary_value AS v, row_number() OVER (ORDER BY monetary_value) AS rn,
                          1 + 0.99 * (count(*) OVER () - 1) AS pos FROM m))) AS cap""",
    )
    + " ORDER BY rfm_total DESC"
)


def person_deciles(t: Marketplace, tiles: int = 10) -> DataFrame:
    """Per person with delivered items: spend and its decile (10 highest)."""
    rows = items_per_order(t).join(delivered_people(t), "order_id")
    spend = rows.groupBy(PERSON).agg(F.sum("revenue").cast("decimal(38,2)").alias("spend"))
    return global_ntile(spend, [F.col("spend").asc(), F.col(PERSON).asc()], tiles, "decile")


@query_job
def ltv_deciles(t: Marketplace, tiles: int = 10) -> DataFrame:
    """People in ten equal-count tiles of delivered spend, highest first,
    with each tile's revenue and share."""
    grouped = person_deciles(t, tiles).groupBy("decile").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("spend").cast("decimal(38,2)").alias("decile_revenue"),
    )
    total = F.sum("decile_revenue").over(Window.partitionBy())
    return grouped.select(
        "decile",
        "customer_count",
        "decile_revenue",
        exact.round_div(exact.scaled("decile_revenue", 2) * F.lit(100), exact.scaled(total, 2), 2)
        .cast("decimal(38,2)").alias("pct_of_total_revenue"),
    ).orderBy(F.col("decile").desc())


LTV_DECILES_SQL = f"""
WITH s AS (
  SELECT c.customer_unique_id, CAST(sum(i.price) AS DECIMAL(38,2)) AS spend
  FROM {q.DISTINCT_CUSTOMERS} c JOIN {q.DISTINCT_ORDERS} o ON c.customer_id = o.customer_id
  JOIN {q.DISTINCT_ITEMS} i ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered' GROUP BY c.customer_unique_id
), d AS (SELECT *, CAST(ntile(10) OVER (ORDER BY spend, customer_unique_id) AS INTEGER) AS decile FROM s)
SELECT decile, count(*) AS customer_count, CAST(sum(spend) AS DECIMAL(38,2)) AS decile_revenue,
       CAST({q.rdiv('sum(spend) * 10000', 'sum(sum(spend)) OVER () * 100', 2)} AS DECIMAL(38,2)) AS pct_of_total_revenue
FROM d GROUP BY decile ORDER BY decile DESC
"""


def _cohort_counts(t: Marketplace, max_period: int) -> DataFrame:
    """(cohort month, period, active people) for periods 0..max_period.

    Distinct (person, month) pairs are aggregated with map-side combining,
    so a person with very many orders reaches the reducers as a handful of
    rows; the cohort month is their per-person minimum.
    """
    pairs = (
        delivered_people(t)
        .select(PERSON, dates.month_start("order_purchase_timestamp").alias("month"))
        .distinct()
    )
    cohorts = pairs.groupBy(PERSON).agg(F.min("month").alias("cohort_month"))
    period = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    active = (
        pairs.join(cohorts, PERSON)
        .withColumn("period", period)
        .where(F.col("period").between(0, max_period))
        .groupBy("cohort_month", "period")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # One row per (cohort, period): a window per cohort over this small table.
    size = F.max(F.when(F.col("period") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.withColumn("cohort_size", size)


@query_job
def cohort_retention(t: Marketplace, max_period: int = 11) -> DataFrame:
    """Monthly acquisition cohorts of people and the share buying again 0
    to ``max_period`` months after their first delivered purchase."""
    c = _cohort_counts(t, max_period)
    return c.select(
        dates.month_label("cohort_month").alias("cohort"),
        "cohort_size",
        "period",
        "active_customers",
        exact.pct("active_customers", "cohort_size", 2).cast("decimal(10,2)").alias("retention_rate_pct"),
    ).orderBy("cohort", "period")


_COHORT_SQL = f"""
WITH p AS (
  SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS month
  FROM {q.DISTINCT_ORDERS} o JOIN {q.DISTINCT_CUSTOMERS} c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered'
), f AS (SELECT person, min(month) AS cohort FROM p GROUP BY person),
a AS (
  SELECT f.cohort, CAST((year(p.month) - year(f.cohort)) * 12 + month(p.month) - month(f.cohort) AS INTEGER) AS period,
         count(*) AS active_customers
  FROM p JOIN f USING (person) GROUP BY 1, 2
)
SELECT strftime(cohort, '%Y-%m') AS cohort,
       max(active_customers) FILTER (WHERE period = 0) OVER (PARTITION BY cohort) AS cohort_size,
       period, active_customers,
       CAST({q.pct('active_customers', 'max(active_customers) FILTER (WHERE period = 0) OVER (PARTITION BY cohort)')} AS DECIMAL(10,2)) AS retention_rate_pct
FROM a WHERE period BETWEEN 0 AND 11
"""
COHORT_RETENTION_SQL = _COHORT_SQL + " ORDER BY cohort, period"


@query_job
def cohort_retention_mart(t: Marketplace) -> DataFrame:
    """The cohort retention mart for the dashboard matrix."""
    return cohort_retention(t, 11).withColumnsRenamed(
        {"period": "period_number", "retention_rate_pct": "retention_pct"}
    )


COHORT_RETENTION_MART_SQL = (
    "SELECT cohort, cohort_size, period AS period_number, active_customers, retention_rate_pct AS retention_pct "
    f"FROM ({_COHORT_SQL})"
)


def first_two_purchases(t: Marketplace) -> DataFrame:
    """Per person with a delivered order: first and last purchase, distinct
    delivered orders, and the second purchase time (equal to the first when
    two orders share the earliest time; NULL with one order).

    The (order, person, time) rows are materialised once; the earliest time
    per person is joined back to them and one aggregation derives the rest.
    No per-person sorted window is used, so a person with a very large number
    of orders never lands whole in one task.  Grouping by a struct of the
    person keeps Spark from reusing the join's partitioning: the aggregation
    then combines rows before its own shuffle, and adaptive execution is free
    to split a hot person in the join.
    """
    rows = stable(delivered_people(t).select("order_id", PERSON, "order_purchase_timestamp"))
    ts = F.col("order_purchase_timestamp")
    firsts = rows.groupBy(PERSON).agg(F.min(ts).alias("_first"))
    first = F.col("_first")
    p = rows.join(firsts, PERSON).groupBy(F.struct(PERSON).alias("_who")).agg(
        F.min(first).alias("first_purchase"),
        F.max(ts).alias("last_purchase"),
        F.count(F.lit(1)).alias("delivered_orders"),
        count_where(ts == first).alias("_at_first"),
        F.min(F.when(ts > first, ts)).alias("_next"),
    )
    second = F.when(F.col("_at_first") >= 2, F.col("first_purchase")).otherwise(F.col("_next"))
    return p.select(
        f"_who.{PERSON}", "first_purchase", "last_purchase", "delivered_orders", second.alias("second_purchase")
    )


@query_job
def repeat_purchase_windows(t: Marketplace, windows: tuple[int, int, int] = (30, 60, 90)) -> DataFrame:
    """Share of people who buy again, and how many repeat within 30, 60 and
    90 days (inclusive) of their first delivered purchase."""
    p = first_two_purchases(t)
    gap = dates.elapsed_micros("first_purchase", "second_purchase")
    counts = p.agg(
        F.count(F.lit(1)).alias("total_customers"),
        count_where(F.col("delivered_orders") >= 2).alias("repeat_customers"),
        *[count_where(gap <= F.lit(d * DAY_MICROS)).alias(f"repeat_within_{d}d") for d in windows],
    )
    first = windows[0]
    return counts.select(
        "total_customers",
        "repeat_customers",
        exact.pct("repeat_customers", "total_customers", 2).cast("decimal(10,2)").alias("overall_repeat_rate_pct"),
        *[f"repeat_within_{d}d" for d in windows],
        exact.pct(f"repeat_within_{first}d", "repeat_customers", 2).cast("decimal(10,2)").alias(f"pct_repeat_within_{first}d"),
    )


_GAPS_SQL = f"""
WITH r AS (
  SELECT c.customer_unique_id AS person, o.order_purchase_timestamp AS ts,
         row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS rn
  FROM {q.DISTINCT_ORDERS} o JOIN {q.DISTINCT_CUSTOMERS} c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered'
), g AS (
  SELECT person, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
         {q.micros('min(ts) FILTER (WHERE rn = 1)', 'min(ts) FILTER (WHERE rn = 2)')} AS gap
  FROM r GROUP BY person
)"""
REPEAT_PURCHASE_WINDOWS_SQL = _GAPS_SQL + f"""
SELECT count(*) AS total_customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST({q.pct('count(*) FILTER (WHERE n >= 2)', 'count(*)')} AS DECIMAL(10,2)) AS overall_repeat_rate_pct,
       count(*) FILTER (WHERE gap <= 30 * {q.DAY_MICROS}) AS repeat_within_30d,
       count(*) FILTER (WHERE gap <= 60 * {q.DAY_MICROS}) AS repeat_within_60d,
       count(*) FILTER (WHERE gap <= 90 * {q.DAY_MICROS}) AS repeat_within_90d,
       CAST({q.pct(f'count(*) FILTER (WHERE gap <= 30 * {q.DAY_MICROS})', 'count(*) FILTER (WHERE n >= 2)')} AS DECIMAL(10,2)) AS pct_repeat_within_30d
FROM g
"""


@query_job
def order_frequency_distribution(t: Marketplace, cap: int = 10) -> DataFrame:
    """People by number of delivered orders, 1 to ``cap``, with shares of
    the people kept."""
    per_person = delivered_people(t).groupBy(PERSON).agg(
        F.countDistinct("order_id").alias("orders_per_customer")
    )
    grouped = (
        per_person.where(F.col("orders_per_customer") <= cap)
        .groupBy("orders_per_customer")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    total = F.sum("customer_count").over(Window.partitionBy())
    return grouped.withColumn(
        "pct_of_customers", exact.pct("customer_count", total, 2).cast("decimal(10,2)")
    ).orderBy("orders_per_customer")


ORDER_FREQUENCY_DISTRIBUTION_SQL = f"""
SELECT orders_per_customer, count(*) AS customer_count,
       CAST({q.pct('count(*)', 'sum(count(*)) OVER ()')} AS DECIMAL(10,2)) AS pct_of_customers
FROM (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders_per_customer
      FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
      WHERE o.order_status = 'delivered' GROUP BY 1)
WHERE orders_per_customer <= 10 GROUP BY 1 ORDER BY 1
"""


@query_job
def customer_360(t: Marketplace, as_of=None) -> DataFrame:
    """One row per person with a delivered order: cohort, first and last
    purchase, orders, spend, days to the second purchase, spend decile and
    RFM segment (scored per person), for customer-level targeting.

    Spend deciles and RFM scores are cut from one materialised per-person
    table (spend is the RFM monetary value) in one stacked range pass.
    """
    p = first_two_purchases(t)
    keys = [PERSON]
    deciles = [("decile", "monetary_value", False, 10)]
    scored = _labelled(score_rfm(rfm_metrics(t, keys, as_of), keys, extra=deciles), keys, extra=["decile"])
    return (
        p.join(scored, PERSON, "left")
        .select(
            PERSON,
            dates.month_start("first_purchase").alias("cohort"),
            "first_purchase",
            "last_purchase",
            "delivered_orders",
            F.coalesce(F.col("monetary_value"), F.lit(0)).cast("decimal(38,2)").alias("spend"),
            dates.days_between("first_purchase", "second_purchase", 1).cast("decimal(20,1)").alias("days_to_repeat"),
            "decile",
            "customer_segment",
        )
    )


CUSTOMER_360_SQL = _GAPS_SQL + f""",
d AS (
  SELECT customer_unique_id, spend, CAST(ntile(10) OVER (ORDER BY spend, customer_unique_id) AS INTEGER) AS decile
  FROM (SELECT c.customer_unique_id, CAST(sum(i.price) AS DECIMAL(38,2)) AS spend
        FROM {q.DISTINCT_CUSTOMERS} c JOIN {q.DISTINCT_ORDERS} o ON c.customer_id = o.customer_id
        JOIN {q.DISTINCT_ITEMS} i ON i.order_id = o.order_id
        WHERE o.order_status = 'delivered' GROUP BY c.customer_unique_id)
), s AS ({_RFM_PERSON_SQL})
SELECT g.person AS customer_unique_id, CAST(date_trunc('month', g.first_ts) AS DATE) AS cohort,
       g.first_ts AS first_purchase, g.last_ts AS last_purchase, g.n AS delivered_orders,
       CAST(coalesce(d.spend, 0) AS DECIMAL(38,2)) AS spend,
       CAST({q.rdiv('g.gap', str(q.DAY_MICROS), 1)} AS DECIMAL(20,1)) AS days_to_repeat,
       d.decile, s.customer_segment
FROM g LEFT JOIN d ON d.customer_unique_id = g.person LEFT JOIN s ON s.customer_unique_id = g.person
"""
