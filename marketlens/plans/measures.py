"""Dashboard measures as aggregations over the marts.

Each measure has two forms: a function of a mart DataFrame (``*_of``),
for a mart that is already built or read back from a published snapshot,
and a query over the raw tables that builds the mart first.  Ratios are
unrounded fractions (doubles), NULL when the divisor is 0.

Any measure of a mart can be sliced by year, status, state or category:
``revenue_by_state_of(slice_mart(mart, years=[2017]))``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import dates
from marketlens.functions.exact import DAY_MICROS, fraction
from marketlens.functions.labels import MART_LATE, MART_ON_TIME
from marketlens.operators.profiling import count_where
from marketlens.plans import sqltext as q
from marketlens.plans.customers import (
    COHORT_RETENTION_MART_SQL,
    CUSTOMER_SEGMENTS_SQL,
    PERSON,
    STATE,
    cohort_retention_mart,
    customer_segments,
    spending,
)
from marketlens.plans.marts import order_master
from marketlens.sources.tables import Marketplace, query_job

# Reference SQL runs over the order master mart as a table.
_MART = "WITH m AS (SELECT * FROM order_master)\n"
_US = q.micros("order_purchase_timestamp", "order_delivered_customer_date")
_MEAN_DAYS = f"CAST(sum({_US}) AS DOUBLE) / nullif(count({_US}) * {q.DAY_MICROS}.0, 0)"
_SEG = f"WITH s AS ({CUSTOMER_SEGMENTS_SQL})\n"


def _mean_double(c: str):
    return fraction(F.sum(c), F.count(c))


def _mean_delivery_days():
    """Mean delivery days of mart rows with a delivery date, from the exact
    sum of elapsed microseconds divided once, so the result does not depend
    on the order rows are added in."""
    us = dates.elapsed_micros("order_purchase_timestamp", "order_delivered_customer_date")
    return fraction(F.sum(us.cast("decimal(38,0)")), F.count(us) * F.lit(DAY_MICROS))


def revenue_kpis_of(m: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Gross, freight and net revenue, orders, people, average order value
    and freight share over mart rows, optionally per ``by`` columns."""
    # An order belongs to exactly one person, so summing per (order, person)
    # first leaves one row per order: orders are then a plain count and only
    # people need a distinct count, instead of expanding every mart row once
    # per distinct count.
    per_order = m.groupBy(*by, "order_id", "customer_unique_id").agg(
        F.sum("price").alias("_gross"), F.sum("freight_value").alias("_freight")
    )
    agg = per_order.groupBy(*by).agg(
        F.sum("_gross").alias("gross_revenue"),
        F.sum("_freight").alias("freight_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("customer_unique_id").alias("unique_customers"),
    )
    return agg.select(
        *by,
        F.col("gross_revenue").cast("decimal(38,2)"),
        F.col("freight_revenue").cast("decimal(38,2)"),
        (F.col("gross_revenue") - F.col("freight_revenue")).cast("decimal(38,2)").alias("net_revenue"),
        "total_orders",
        "unique_customers",
        fraction("gross_revenue", "total_orders").alias("avg_order_value"),
        fraction("freight_revenue", "gross_revenue").alias("freight_pct"),
    )


@query_job
def revenue_kpis(t: Marketplace) -> DataFrame:
    """Dashboard revenue cards over the order master mart."""
    return revenue_kpis_of(order_master(t))


_REVENUE_KPIS_BODY = """
SELECT CAST(sum(price) AS DECIMAL(38,2)) AS gross_revenue, CAST(sum(freight_value) AS DECIMAL(38,2)) AS freight_revenue,
       CAST(sum(price) - sum(freight_value) AS DECIMAL(38,2)) AS net_revenue,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_unique_id) AS unique_customers,
       CAST(sum(price) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       CAST(sum(freight_value) AS DOUBLE) / nullif(CAST(sum(price) AS DOUBLE), 0) AS freight_pct
FROM m"""
REVENUE_KPIS_SQL = _MART + _REVENUE_KPIS_BODY

# Mart columns the dashboard slicers filter on.
SLICERS = {
    "years": "order_year",
    "statuses": "order_status",
    "states": "customer_state",
    "categories": "product_category",
}


def slice_mart(m: DataFrame, **lists: Sequence | None) -> DataFrame:
    """Keep mart rows whose slicer columns are in the given lists.

    Keyword names are ``years``, ``statuses``, ``states`` and
    ``categories``; an absent or None list does not filter.  A slicer whose
    column the mart lacks is an error.
    """
    for name, values in lists.items():
        if values is None:
            continue
        if name not in SLICERS:
            raise ValueError(f"unknown slicer {name!r}; expected one of {sorted(SLICERS)}")
        column = SLICERS[name]
        if column not in m.columns:
            raise ValueError(f"the mart has no column {column!r} for slicer {name!r}")
        m = m.where(F.col(column).isin(list(values)))
    return m


@query_job
def sliced_revenue_kpis(t: Marketplace, years=None, statuses=None, states=None, categories=None) -> DataFrame:
    """The revenue cards after the year, status, state and category slicers."""
    m = slice_mart(order_master(t), years=years, statuses=statuses, states=states, categories=categories)
    return revenue_kpis_of(m)


SLICED_REVENUE_KPIS_SQL = REVENUE_KPIS_SQL


def revenue_trend_calendar_of(m: DataFrame) -> DataFrame:
    """Monthly revenue over mart rows with growth against the previous
    calendar month (NULL when that month has no rows)."""
    monthly = m.groupBy(F.to_date("order_month").alias("order_month")).agg(
        F.sum("price").cast("decimal(38,2)").alias("gross_revenue")
    )
    before = Window.orderBy("order_month")  # one row per month
    adjacent = F.lag("order_month").over(before) == F.add_months("order_month", -1)
    out = monthly.withColumn("prev_month_revenue", F.when(adjacent, F.lag("gross_revenue").over(before)))
    return out.select(
        "order_month",
        "gross_revenue",
        "prev_month_revenue",
        fraction(F.col("gross_revenue") - F.col("prev_month_revenue"), "prev_month_revenue").alias("mom_growth"),
    ).orderBy("order_month")


@query_job
def revenue_trend_calendar(t: Marketplace) -> DataFrame:
    """Monthly revenue and its growth over the order master mart."""
    return revenue_trend_calendar_of(order_master(t))


REVENUE_TREND_CALENDAR_SQL = _MART + """, g AS (
  SELECT CAST(order_month AS DATE) AS order_month, CAST(sum(price) AS DECIMAL(38,2)) AS gross_revenue FROM m GROUP BY 1)
SELECT g.order_month, g.gross_revenue, p.gross_revenue AS prev_month_revenue,
       CAST(g.gross_revenue - p.gross_revenue AS DOUBLE) / nullif(CAST(p.gross_revenue AS DOUBLE), 0) AS mom_growth
FROM g LEFT JOIN g p ON p.order_month = g.order_month - INTERVAL 1 MONTH
ORDER BY g.order_month
"""


def top_categories_of(m: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` categories with the highest mart revenue."""
    return (
        m
        .groupBy("product_category")
        .agg(F.sum("price").cast("decimal(38,2)").alias("gross_revenue"))
        .orderBy(F.col("gross_revenue").desc(), F.col("product_category").asc())
        .limit(n)
    )


@query_job
def top_categories(t: Marketplace, n: int = 15) -> DataFrame:
    """The ``n`` best-selling categories of the order master mart."""
    return top_categories_of(order_master(t), n)


TOP_CATEGORIES_SQL = _MART + """
SELECT product_category, CAST(sum(price) AS DECIMAL(38,2)) AS gross_revenue FROM m
GROUP BY 1 ORDER BY gross_revenue DESC, product_category LIMIT 15
"""


def revenue_by_state_of(m: DataFrame) -> DataFrame:
    """Mart revenue per customer state, for the dashboard map."""
    return m.groupBy("customer_state").agg(
        F.sum("price").cast("decimal(38,2)").alias("gross_revenue")
    )


@query_job
def revenue_by_state(t: Marketplace) -> DataFrame:
    """Revenue per customer state over the order master mart."""
    return revenue_by_state_of(order_master(t))


REVENUE_BY_STATE_SQL = _MART + "SELECT customer_state, CAST(sum(price) AS DECIMAL(38,2)) AS gross_revenue FROM m GROUP BY 1"


def delivery_status_split_of(m: DataFrame) -> DataFrame:
    """Mart rows per delivery status."""
    return m.groupBy("delivery_status").agg(F.count(F.lit(1)).alias("row_count"))


@query_job
def delivery_status_split(t: Marketplace) -> DataFrame:
    """Rows per delivery status of the order master mart."""
    return delivery_status_split_of(order_master(t))


DELIVERY_STATUS_SPLIT_SQL = _MART + "SELECT delivery_status, count(*) AS row_count FROM m GROUP BY 1"


def operations_kpis_of(m: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Late and on-time rates over all rows (pending included), active
    sellers, mean delivery days and review score, and late rows."""
    status = F.col("delivery_status")
    agg = m.groupBy(*by).agg(
        count_where(status == F.lit(MART_LATE)).alias("late_rows"),
        count_where(status == F.lit(MART_ON_TIME)).alias("_on_time"),
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("seller_id").alias("active_sellers"),
        _mean_delivery_days().alias("avg_delivery_days"),
        _mean_double("review_score").alias("avg_review_score"),
    )
    return agg.select(
        *by,
        fraction("late_rows", "_rows").alias("late_delivery_rate"),
        "active_sellers",
        "avg_delivery_days",
        fraction("_on_time", "_rows").alias("on_time_rate"),
        "avg_review_score",
        "late_rows",
    )


@query_job
def operations_kpis(t: Marketplace) -> DataFrame:
    """Dashboard operations cards over the order master mart."""
    return operations_kpis_of(order_master(t))


OPERATIONS_KPIS_SQL = _MART + f"""
SELECT CAST(count(*) FILTER (WHERE delivery_status = 'Late') AS DOUBLE) / nullif(count(*), 0) AS late_delivery_rate,
       count(DISTINCT seller_id) AS active_sellers, {_MEAN_DAYS} AS avg_delivery_days,
       CAST(count(*) FILTER (WHERE delivery_status = 'On Time') AS DOUBLE) / nullif(count(*), 0) AS on_time_rate,
       avg(review_score) AS avg_review_score, count(*) FILTER (WHERE delivery_status = 'Late') AS late_rows
FROM m
"""


#: Orders of the slicers whose beginnings are, between them, all 16 choices of slicers, each once.
#: A choice is counted in the order that names its length.
_CUBE_ORDERS = (
    ((0, 1, 2, 3), (0, 1, 2, 3, 4)),
    ((1, 2, 3, 0), (1, 2, 3)),
    ((2, 3, 0, 1), (1, 2, 3)),
    ((3, 0, 1, 2), (1, 2, 3)),
    ((0, 2, 1, 3), (2,)),
    ((1, 3, 0, 2), (2,)),
)


def dashboard_cube_of(m: DataFrame) -> DataFrame:
    """The revenue and operations cards for every choice of the four slicers.

    A slicer is one value or, as NULL, all of them.  Mart rows are first summed
    per slice and id of an order, person or seller.  An id counts once in each
    group of a choice, so its first row there is marked, for all choices at once.
    The marks add up per slice, and only these few sums are repeated for the choices.
    """
    slicers = list(SLICERS.values())
    took = dates.elapsed_micros("order_purchase_timestamp", "order_delivered_customer_date").cast("decimal(38,0)")
    sums = {
        "_gross": F.col("price"),
        "_freight": F.col("freight_value"),
        "_rows": F.lit(1),
        "_late": (F.col("delivery_status") == MART_LATE).cast("int"),
        "_on_time": (F.col("delivery_status") == MART_ON_TIME).cast("int"),
        "_took": took,
        "_delivered": took.isNotNull().cast("int"),
        "_score": F.col("review_score"),
        "_scored": F.col("review_score").isNotNull().cast("int"),
    }
    kinds = {"total_orders": "order_id", "unique_customers": "customer_unique_id", "active_sellers": "seller_id"}
    ids = F.explode(F.array(*[F.struct(F.lit(k).alias("_kind"), F.col(c).alias("_id")) for k, c in enumerate(kinds.values())]))
    rows = m.select(*slicers, *[c.alias(name) for name, c in sums.items()], ids.alias("_of")).select("*", "_of.*")
    # The other sums are taken once, with the orders.
    once = [F.sum(F.when(F.col("_kind") == 0, F.col(c))).alias(c) for c in sums]
    rows = rows.groupBy("_kind", "_id", *slicers).agg(*once)
    choices = []
    for order, lengths in _CUBE_ORDERS:
        columns = [slicers[i] for i in order]
        within = Window.partitionBy("_kind", "_id").orderBy(*columns)
        for n in lengths:
            group = F.struct(F.lit(0), *columns[:n])
            first = F.col("_id").isNotNull() & ~group.eqNullSafe(F.lag(group).over(within))
            rows = rows.withColumn(f"_first{len(choices)}", first.cast("int"))
            choices.append(columns[:n])
    firsts = [f"_first{i}" for i in range(len(choices))]
    cells = rows.groupBy("_kind", *slicers).agg(*[F.sum(c).alias(c) for c in [*sums, *firsts]])
    settings = F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("_choice"),
            *[(F.col(c) if c in chosen else F.lit(None).cast(m.schema[c].dataType)).alias(c) for c in slicers],
            F.col(f"_first{i}").alias("_ids"),
        )
        for i, chosen in enumerate(choices)
    ]))
    cube = cells.select("_kind", *sums, settings.alias("_s")).select("_kind", *sums, "_s.*").groupBy("_choice", *slicers).agg(
        *[F.sum(c).alias(c) for c in sums],
        *[F.sum(F.when(F.col("_kind") == k, F.col("_ids"))).alias(name) for k, name in enumerate(kinds)],
    )
    return cube.where("_rows > 0").select(
        *slicers,
        F.col("_gross").cast("decimal(38,2)").alias("gross_revenue"),
        F.col("_freight").cast("decimal(38,2)").alias("freight_revenue"),
        (F.col("_gross") - F.col("_freight")).cast("decimal(38,2)").alias("net_revenue"),
        "total_orders",
        "unique_customers",
        fraction("_gross", "total_orders").alias("avg_order_value"),
        fraction("_freight", "_gross").alias("freight_pct"),
        fraction("_late", "_rows").alias("late_delivery_rate"),
        "active_sellers",
        fraction("_took", F.col("_delivered") * F.lit(DAY_MICROS)).alias("avg_delivery_days"),
        fraction("_on_time", "_rows").alias("on_time_rate"),
        fraction("_score", "_scored").alias("avg_review_score"),
        F.col("_late").alias("late_rows"),
    )


@query_job
def dashboard_cube(t: Marketplace) -> DataFrame:
    """All cards for every choice of the slicers over the order master mart."""
    return dashboard_cube_of(order_master(t))


def seller_revenue_vs_review_of(m: DataFrame) -> DataFrame:
    """Per seller in the mart: revenue, mean review score, distinct orders."""
    return m.groupBy("seller_id").agg(
        F.sum("price").cast("decimal(38,2)").alias("gross_revenue"),
        _mean_double("review_score").alias("avg_review_score"),
        F.countDistinct("order_id").alias("total_orders"),
    )


@query_job
def seller_revenue_vs_review(t: Marketplace) -> DataFrame:
    """Revenue, review score and orders per seller over the order master mart."""
    return seller_revenue_vs_review_of(order_master(t))


SELLER_REVENUE_VS_REVIEW_SQL = _MART + """
SELECT seller_id, CAST(sum(price) AS DECIMAL(38,2)) AS gross_revenue, avg(review_score) AS avg_review_score,
       count(DISTINCT order_id) AS total_orders FROM m GROUP BY seller_id
"""


def state_delivery_kpis_of(m: DataFrame) -> DataFrame:
    """Per customer state: mean delivery days and late rate over mart rows,
    highest late rate first."""
    agg = m.groupBy("customer_state").agg(
        _mean_delivery_days().alias("avg_delivery_days"),
        count_where(F.col("delivery_status") == F.lit(MART_LATE)).alias("_late"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "customer_state", "avg_delivery_days", fraction("_late", "_rows").alias("late_rate")
    ).orderBy(F.col("late_rate").desc(), F.col("customer_state").asc())


@query_job
def state_delivery_kpis(t: Marketplace) -> DataFrame:
    """Delivery days and late rate per customer state over the order master mart."""
    return state_delivery_kpis_of(order_master(t))


STATE_DELIVERY_KPIS_SQL = _MART + f"""
SELECT customer_state, {_MEAN_DAYS} AS avg_delivery_days,
       CAST(count(*) FILTER (WHERE delivery_status = 'Late') AS DOUBLE) / count(*) AS late_rate
FROM m GROUP BY customer_state ORDER BY late_rate DESC, customer_state
"""


def mart_review_distribution_of(m: DataFrame) -> DataFrame:
    """Mart rows per review score (NULL is its own group)."""
    return m.groupBy("review_score").agg(F.count(F.lit(1)).alias("row_count"))


@query_job
def mart_review_distribution(t: Marketplace) -> DataFrame:
    """Rows per review score of the order master mart."""
    return mart_review_distribution_of(order_master(t))


MART_REVIEW_DISTRIBUTION_SQL = _MART + "SELECT review_score, count(*) AS row_count FROM m GROUP BY 1"


def customer_kpis_of(s: DataFrame) -> DataFrame:
    """People, Champions and At Risk rows, mean lifetime value and repeat
    rate over customer segment mart rows."""
    seg = F.col("customer_segment")
    agg = s.agg(
        F.countDistinct("customer_unique_id").alias("unique_customers"),
        count_where(seg == F.lit("Champions")).alias("champions"),
        count_where(seg == F.lit("At Risk")).alias("at_risk"),
        _mean_double("monetary_value").alias("avg_ltv"),
        count_where(F.col("frequency") > 1).alias("_repeat"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "unique_customers", "champions", "at_risk", "avg_ltv", fraction("_repeat", "_rows").alias("repeat_rate")
    )


@query_job
def customer_kpis(t: Marketplace, as_of=None) -> DataFrame:
    """Dashboard customer cards over the customer segment mart."""
    return customer_kpis_of(customer_segments(t, as_of))


CUSTOMER_KPIS_SQL = _SEG + """
SELECT count(DISTINCT customer_unique_id) AS unique_customers,
       count(*) FILTER (WHERE customer_segment = 'Champions') AS champions,
       count(*) FILTER (WHERE customer_segment = 'At Risk') AS at_risk,
       CAST(sum(monetary_value) AS DOUBLE) / nullif(count(monetary_value), 0) AS avg_ltv,
       CAST(count(*) FILTER (WHERE frequency > 1) AS DOUBLE) / nullif(count(*), 0) AS repeat_rate
FROM s
"""


def segment_profile_of(s: DataFrame) -> DataFrame:
    """Rows and mean lifetime value per customer segment."""
    return s.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("row_count"), _mean_double("monetary_value").alias("avg_ltv")
    )


@query_job
def segment_profile(t: Marketplace, as_of=None) -> DataFrame:
    """Rows and mean lifetime value per segment of the customer segment mart."""
    return segment_profile_of(customer_segments(t, as_of))


SEGMENT_PROFILE_SQL = _SEG + """
SELECT customer_segment, count(*) AS row_count, CAST(sum(monetary_value) AS DOUBLE) / count(monetary_value) AS avg_ltv
FROM s GROUP BY 1
"""


def customers_by_state_of(s: DataFrame) -> DataFrame:
    """Customer segment mart rows per customer state."""
    return s.groupBy("customer_state").agg(F.count(F.lit(1)).alias("row_count"))


@query_job
def customers_by_state(t: Marketplace) -> DataFrame:
    """People with delivered items per customer state.  The mart has a row
    for each, so nobody needs to be scored."""
    return customers_by_state_of(spending(t, [PERSON, STATE]))


CUSTOMERS_BY_STATE_SQL = _SEG + "SELECT customer_state, count(*) AS row_count FROM s GROUP BY 1"


def new_vs_returning_of(s: DataFrame) -> DataFrame:
    """Segment mart rows with one delivered order (New) against more
    (Returning)."""
    kind = F.when(F.col("frequency") == 1, F.lit("New")).when(F.col("frequency") > 1, F.lit("Returning"))
    return s.groupBy(kind.alias("customer_type")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


@query_job
def new_vs_returning(t: Marketplace) -> DataFrame:
    """People with one delivered order against those with more, without scoring anybody."""
    return new_vs_returning_of(spending(t, [PERSON, STATE]))


NEW_VS_RETURNING_SQL = _SEG + """
SELECT CASE WHEN frequency = 1 THEN 'New' WHEN frequency > 1 THEN 'Returning' END AS customer_type, count(*) AS row_count
FROM s GROUP BY 1
"""

MATRIX_PERIODS = 12


def cohort_matrix_of(c: DataFrame, periods: int = MATRIX_PERIODS) -> DataFrame:
    """Pivot the cohort retention mart: one row per cohort, columns p0 to
    p(periods - 1); a period without a mart row stays NULL."""
    wide = c.groupBy("cohort").pivot("period_number", list(range(periods))).agg(F.first("retention_pct"))
    return wide.select(
        "cohort", *[F.col(str(p)).cast("decimal(10,2)").alias(f"p{p}") for p in range(periods)]
    ).orderBy("cohort")


@query_job
def cohort_matrix(t: Marketplace) -> DataFrame:
    """Cohort retention as a matrix of cohorts by periods 0 to 11."""
    return cohort_matrix_of(cohort_retention_mart(t))


COHORT_MATRIX_SQL = (
    f"WITH c AS ({COHORT_RETENTION_MART_SQL})\nSELECT cohort, "
    + ", ".join(
        f"CAST(max(retention_pct) FILTER (WHERE period_number = {p}) AS DECIMAL(10,2)) AS p{p}" for p in range(12)
    )
    + " FROM c GROUP BY cohort ORDER BY cohort"
)
