"""Revenue trends: monthly revenue, weekday pattern, category revenue.

Revenue is the sum of item prices (freight excluded) over items of orders
whose status is exactly ``delivered``.  Items are first summed per order
(with map-side partial sums) and then joined to the orders on ``order_id``,
the key the deduplicated orders are already partitioned by, so the join
moves one row per order rather than one per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import dates, exact
from marketlens.functions.labels import is_delivered
from marketlens.operators.ordering import stable
from marketlens.operators.profiling import one_row
from marketlens.plans import sqltext as q
from marketlens.sources.tables import Marketplace, query_job



def delivered_orders(t: Marketplace, *columns: str) -> DataFrame:
    """Distinct orders with status exactly ``delivered``."""
    return t.distinct("market_orders", *columns, where=is_delivered())


@query_job
def monthly_revenue(t: Marketplace, window: int = 3) -> DataFrame:
    """Delivered revenue per purchase month (``YYYY-MM``), ascending.

    ``prev_month_revenue`` is the previous row's revenue - the previous
    month that has data - and ``mom_growth_pct`` the growth over it (NULL
    first and after a zero).  ``rolling_3m_avg_revenue`` is the mean of up to
    ``window`` trailing rows including this one.
    """
    per_order = (
        t.distinct("order_items", "price")
        .groupBy("order_id")
        .agg(F.sum("price").alias("revenue"))
    )
    orders = delivered_orders(t, "customer_id", "order_purchase_timestamp").select(
        "order_id", "customer_id", dates.month_label("order_purchase_timestamp").alias("month")
    )
    monthly = (
        per_order.join(orders, "order_id")
        .groupBy("month")
        .agg(
            F.sum("revenue").alias("gross_revenue"),
            F.count(F.lit(1)).alias("total_orders"),
            F.countDistinct("customer_id").alias("unique_customers"),
        )
    )
    # One row per month: a global window over this small result is cheap.
    by_month = Window.orderBy("month")
    trailing = by_month.rowsBetween(-(window - 1), 0)
    prev = F.lag("gross_revenue").over(by_month)
    return (
        monthly.withColumn("prev_month_revenue", prev)
        .withColumn(
            "mom_growth_pct",
            exact.round_div(
                exact.scaled(F.col("gross_revenue") - F.col("prev_month_revenue"), 2) * F.lit(100),
                exact.scaled("prev_month_revenue", 2),
                2,
            ),
        )
        .withColumn(
            "rolling_3m_avg_revenue",
            exact.round_div(
                exact.scaled(F.sum("gross_revenue").over(trailing), 2),
                exact.whole(F.count("gross_revenue").over(trailing)) * F.lit(100),
                2,
            ),
        )
        .select(
            "month",
            F.col("gross_revenue").cast("decimal(38,2)"),
            "total_orders",
            "unique_customers",
            F.col("prev_month_revenue").cast("decimal(38,2)"),
            "mom_growth_pct",
            "rolling_3m_avg_revenue",
        )
        .orderBy("month")
    )


MONTHLY_REVENUE_SQL = f"""
WITH m AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
         sum(i.price) AS gross_revenue,
         count(DISTINCT o.order_id) AS total_orders,
         count(DISTINCT o.customer_id) AS unique_customers
  FROM {q.DISTINCT_ITEMS} i JOIN {q.DISTINCT_ORDERS} o ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered'
  GROUP BY 1
), w AS (
  SELECT *, lag(gross_revenue) OVER (ORDER BY month) AS prev_month_revenue,
         sum(gross_revenue) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
         count(*) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3
  FROM m
)
SELECT month, CAST(gross_revenue AS DECIMAL(38,2)) AS gross_revenue, total_orders, unique_customers,
       CAST(prev_month_revenue AS DECIMAL(38,2)) AS prev_month_revenue,
       {q.rdiv("(gross_revenue - prev_month_revenue) * 10000", "prev_month_revenue * 100", 2)} AS mom_growth_pct,
       {q.rdiv("s3 * 100", "c3 * 100", 2)} AS rolling_3m_avg_revenue
FROM w ORDER BY month
"""


def items_per_order(t: Marketplace) -> DataFrame:
    """Distinct items summed per order: item rows, price and freight."""
    return t.distinct("order_items", "price", "freight_value").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )


@query_job
def weekday_pattern(t: Marketplace) -> DataFrame:
    """Delivered item rows and mean item price by purchase weekday,
    Sunday (0) first."""
    orders = delivered_orders(t, "order_purchase_timestamp").select(
        "order_id",
        dates.weekday_number("order_purchase_timestamp").alias("dow_num"),
        dates.weekday_name("order_purchase_timestamp").alias("day_of_week"),
    )
    grouped = items_per_order(t).join(orders, "order_id").groupBy("dow_num", "day_of_week").agg(
        F.sum("items").alias("total_orders"),
        exact.round_div(
            exact.scaled(F.sum("revenue"), 2), exact.whole(F.sum("items")) * F.lit(100), 2
        ).cast("decimal(38,2)").alias("avg_order_value"),
    )
    return grouped.select(
        "day_of_week", F.col("dow_num").cast("int"), "total_orders", "avg_order_value"
    ).orderBy("dow_num")


WEEKDAY_PATTERN_SQL = f"""
SELECT rpad(dayname(o.order_purchase_timestamp), 9, ' ') AS day_of_week,
       CAST(dayofweek(o.order_purchase_timestamp) AS INTEGER) AS dow_num,
       count(*) AS total_orders, CAST({q.mean('i.price')} AS DECIMAL(38,2)) AS avg_order_value
FROM {q.DISTINCT_ITEMS} i JOIN {q.DISTINCT_ORDERS} o ON i.order_id = o.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1, 2 ORDER BY dow_num
"""


def english_category(t: Marketplace) -> DataFrame:
    """Products with their English category, ``Unknown`` when the raw name,
    its translation or the English name is missing (exact raw names)."""
    names = t.translation.select("product_category_name", "product_category_name_english")
    return t.products.select("product_id", "product_category_name").join(
        names, "product_category_name", "left"
    ).select(
        "product_id",
        F.coalesce(F.col("product_category_name_english"), F.lit("Unknown")).alias("category"),
    )


def _reviews_per_order(t: Marketplace) -> DataFrame:
    """Distinct reviews per order: how many, and the sum and count of scores."""
    s = F.col("review_score")
    return t.distinct("order_reviews", "review_score").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(s).alias("score_sum"),
        F.count(s).alias("score_n"),
    )


@query_job
def category_pareto(t: Marketplace, one_review_per_order: bool = False) -> DataFrame:
    """Delivered revenue per English category, largest first, with share
    and running share.

    Each item is joined to its order's reviews, so an item of an order with
    two reviews counts twice.  The reviews are summed per order first and the
    item is weighted by their number, which gives the same sums without
    multiplying rows.  With ``one_review_per_order`` every item counts once
    and the score is its order's mean review score.
    """
    items = t.distinct("order_items", "product_id", "price")
    orders = delivered_orders(t).select("order_id")
    reviews = _reviews_per_order(t)
    rows = (
        items.join(orders, "order_id")
        .join(reviews, "order_id", "left")
        .join(english_category(t), "product_id")
    )
    weight = F.lit(1) if one_review_per_order else F.greatest(F.coalesce(F.col("n_reviews"), F.lit(0)), F.lit(1))
    grouped = rows.groupBy("category").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum(F.col("price") * weight).alias("gross_revenue"),
        exact.round_div(F.sum("score_sum"), F.sum("score_n"), 2).cast("decimal(10,2)").alias("avg_review_score"),
    )
    # One row per category: windows over this small result are cheap.
    total = F.sum("gross_revenue").over(Window.partitionBy())
    running = F.sum("gross_revenue").over(
        Window.orderBy(F.col("gross_revenue").desc(), F.col("category").asc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def share(x):
        return exact.round_div(exact.scaled(x, 2) * F.lit(100), exact.scaled(total, 2), 2).cast("decimal(10,2)")

    return grouped.select(
        "category",
        "total_orders",
        F.col("gross_revenue").cast("decimal(38,2)"),
        "avg_review_score",
        share(F.col("gross_revenue")).alias("revenue_share_pct"),
        share(running).alias("cumulative_revenue_pct"),
    ).orderBy(F.col("gross_revenue").desc(), "category")


CATEGORY_PARETO_SQL = f"""
WITH r AS (
  SELECT coalesce(c.product_category_name_english, 'Unknown') AS category, i.order_id, i.price, rv.review_score
  FROM {q.DISTINCT_ITEMS} i JOIN {q.DISTINCT_ORDERS} o ON i.order_id = o.order_id
  JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_translation c ON c.product_category_name = p.product_category_name
  LEFT JOIN {q.DISTINCT_REVIEWS} rv ON rv.order_id = i.order_id
  WHERE o.order_status = 'delivered'
), g AS (
  SELECT category, count(DISTINCT order_id) AS total_orders, sum(price) AS gross_revenue,
         CAST({q.rdiv('sum(review_score)', 'count(review_score)', 2)} AS DECIMAL(10,2)) AS avg_review_score
  FROM r GROUP BY category
)
SELECT category, total_orders, CAST(gross_revenue AS DECIMAL(38,2)) AS gross_revenue, avg_review_score,
       CAST({q.rdiv('gross_revenue * 10000', 'sum(gross_revenue) OVER () * 100', 2)} AS DECIMAL(10,2)) AS revenue_share_pct,
       CAST({q.rdiv('sum(gross_revenue) OVER (ORDER BY gross_revenue DESC, category ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 10000', 'sum(gross_revenue) OVER () * 100', 2)} AS DECIMAL(10,2)) AS cumulative_revenue_pct
FROM g ORDER BY gross_revenue DESC, category
"""


@query_job
def review_score_value(t: Marketplace) -> DataFrame:
    """Per review score (NULL its own group): reviewed orders that have
    items and their mean item price over review-item pairs."""
    per_order = items_per_order(t)
    pairs = t.distinct("order_reviews", "review_score").join(per_order, "order_id")
    grouped = pairs.groupBy("review_score").agg(
        F.countDistinct("order_id").alias("order_count"),
        exact.round_div(
            exact.scaled(F.sum("revenue"), 2), exact.whole(F.sum("items")) * F.lit(100), 2
        ).cast("decimal(38,2)").alias("avg_order_value"),
    )
    total = F.sum("order_count").over(Window.partitionBy())
    return grouped.select(
        "review_score",
        "order_count",
        "avg_order_value",
        exact.pct("order_count", total, 2).cast("decimal(10,2)").alias("pct_of_reviews"),
    ).orderBy(F.col("review_score").desc_nulls_first())


REVIEW_SCORE_VALUE_SQL = f"""
SELECT review_score, count(DISTINCT r.order_id) AS order_count, CAST({q.mean('i.price')} AS DECIMAL(38,2)) AS avg_order_value,
       CAST({q.pct('count(DISTINCT r.order_id)', 'sum(count(DISTINCT r.order_id)) OVER ()')} AS DECIMAL(10,2)) AS pct_of_reviews
FROM {q.DISTINCT_REVIEWS} r JOIN {q.DISTINCT_ITEMS} i ON r.order_id = i.order_id
GROUP BY review_score ORDER BY review_score DESC NULLS FIRST
"""


@query_job
def category_monthly_revenue(t: Marketplace) -> DataFrame:
    """Delivered revenue per English category and purchase month (first
    day); unmapped products count under ``Unknown``."""
    orders = delivered_orders(t, "order_purchase_timestamp").select(
        "order_id", dates.month_start("order_purchase_timestamp").alias("month")
    )
    items = t.distinct("order_items", "product_id", "price").join(orders, "order_id")
    rows = items.join(english_category(t), "product_id", "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit("Unknown"))
    )
    return rows.groupBy("category", "month").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("price").cast("decimal(38,2)").alias("gross_revenue"),
        F.count(F.lit(1)).alias("items"),
    )


CATEGORY_MONTHLY_REVENUE_SQL = f"""
SELECT coalesce(c.product_category_name_english, 'Unknown') AS category,
       CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       count(DISTINCT i.order_id) AS total_orders, CAST(sum(i.price) AS DECIMAL(38,2)) AS gross_revenue, count(*) AS items
FROM {q.DISTINCT_ITEMS} i JOIN {q.DISTINCT_ORDERS} o ON i.order_id = o.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_translation c ON c.product_category_name = p.product_category_name
WHERE o.order_status = 'delivered'
GROUP BY 1, 2
"""


@query_job
def revenue_snapshot(t: Marketplace) -> DataFrame:
    """Headline totals over items of delivered orders that have a matching
    customer: orders, people, sellers, revenue, freight and freight share.

    Items are summed per order first, so the order and people counts need
    one distinct count each and the seller count its own distinct pass,
    rather than one aggregate expanding every row three times.
    """
    people = t.distinct("customers", "customer_unique_id")
    orders = delivered_orders(t, "customer_id").join(people, "customer_id")
    per_order = items_per_order(t).join(orders.select("order_id", "customer_unique_id"), "order_id")
    totals = per_order.agg(
        F.count(F.lit(1)).alias("total_delivered_orders"),
        F.countDistinct("customer_unique_id").alias("unique_customers"),
        F.sum("revenue").alias("_gross"),
        F.sum("freight").alias("_freight"),
        F.sum("items").alias("_items"),
    )
    sellers = (
        t.distinct("order_items", "seller_id")
        .join(orders.select("order_id"), "order_id")
        .select("seller_id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("active_sellers"))
    )

    both = one_row(totals, sellers)
    incl = F.col("_gross") + F.col("_freight")
    return both.select(
        "total_delivered_orders",
        "unique_customers",
        "active_sellers",
        F.col("_gross").cast("decimal(38,2)").alias("gross_revenue"),
        F.col("_freight").cast("decimal(38,2)").alias("total_freight"),
        incl.cast("decimal(38,2)").alias("total_revenue_incl_freight"),
        exact.round_div(exact.scaled(incl, 2), exact.whole("_items") * F.lit(100), 2)
        .cast("decimal(38,2)").alias("avg_item_value"),
        exact.round_div(exact.scaled("_freight", 2) * F.lit(100), exact.scaled("_gross", 2), 2)
        .cast("decimal(38,2)").alias("freight_as_pct_of_revenue"),
    )


REVENUE_SNAPSHOT_SQL = f"""
SELECT count(DISTINCT o.order_id) AS total_delivered_orders, count(DISTINCT c.customer_unique_id) AS unique_customers,
       count(DISTINCT i.seller_id) AS active_sellers, CAST(sum(i.price) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(sum(i.freight_value) AS DECIMAL(38,2)) AS total_freight,
       CAST(sum(i.price + i.freight_value) AS DECIMAL(38,2)) AS total_revenue_incl_freight,
       CAST({q.mean('i.price + i.freight_value')} AS DECIMAL(38,2)) AS avg_item_value,
       CAST({q.rdiv('sum(i.freight_value) * 10000', 'sum(i.price) * 100', 2)} AS DECIMAL(38,2)) AS freight_as_pct_of_revenue
FROM {q.DISTINCT_ORDERS} o JOIN {q.DISTINCT_ITEMS} i ON i.order_id = o.order_id
JOIN {q.DISTINCT_CUSTOMERS} c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered'
"""


@query_job
def revenue_leakage(t: Marketplace) -> DataFrame:
    """Margin left after freight per category, customer state and seller,
    and its gap to the margin of the whole marketplace.

    Delivered items are summed once per combination of the three, which is
    stored, as each dimension and the total are sums of it.
    """
    orders = delivered_orders(t, "customer_id").join(t.distinct("customers", "customer_state"), "customer_id")
    items = t.distinct("order_items", "product_id", "seller_id", "price", "freight_value")
    cells = stable(
        items.join(english_category(t), "product_id")
        .join(orders, "order_id")
        .groupBy("category", "customer_state", "seller_id")
        .agg(F.sum("price").alias("gross"), F.sum("freight_value").alias("freight"))
    )
    dimensions = {"category": "category", "customer_state": "customer_state", "seller": "seller_id"}
    values = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value")) for d, c in dimensions.items())))
    sums = cells.select(values.alias("of"), "gross", "freight").groupBy("of.dimension", "of.value").agg(
        F.sum("gross").cast("decimal(38,2)").alias("gross_revenue"),
        F.sum("freight").cast("decimal(38,2)").alias("freight_revenue"),
    )
    total = cells.agg(
        exact.scaled(F.sum("gross"), 2).alias("_gross"), exact.scaled(F.sum("gross") - F.sum("freight"), 2).alias("_net")
    )
    net = F.col("gross_revenue") - F.col("freight_revenue")
    own_gross, own_net = exact.scaled("gross_revenue", 2), exact.scaled(net, 2)
    gap = exact.whole(own_net * F.col("_gross")) - exact.whole(F.col("_net") * own_gross)
    return sums.join(F.broadcast(total)).select(
        "dimension",
        "value",
        "gross_revenue",
        "freight_revenue",
        net.cast("decimal(38,2)").alias("net_revenue"),
        exact.pct(own_net, own_gross).cast("decimal(20,2)").alias("margin_pct"),
        exact.pct(gap, own_gross * F.col("_gross")).cast("decimal(20,2)").alias("margin_gap"),
    )


REVENUE_LEAKAGE_SQL = f"""
WITH r AS (
  SELECT coalesce(n.product_category_name_english, 'Unknown') AS category, c.customer_state, i.seller_id, i.price, i.freight_value
  FROM {q.DISTINCT_ITEMS} i JOIN {q.DISTINCT_ORDERS} o ON i.order_id = o.order_id
  JOIN {q.DISTINCT_CUSTOMERS} c ON o.customer_id = c.customer_id JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_translation n ON p.product_category_name = n.product_category_name
  WHERE o.order_status = 'delivered'
), s AS (
  SELECT dimension, value, sum(price) AS g, sum(freight_value) AS f FROM (
    SELECT 'category' AS dimension, category AS value, price, freight_value FROM r
    UNION ALL SELECT 'customer_state', customer_state, price, freight_value FROM r
    UNION ALL SELECT 'seller', seller_id, price, freight_value FROM r) GROUP BY ALL
), a AS (SELECT sum(price) AS tg, sum(price) - sum(freight_value) AS tn FROM r)
SELECT dimension, value, CAST(g AS DECIMAL(38,2)) AS gross_revenue, CAST(f AS DECIMAL(38,2)) AS freight_revenue,
       CAST(g - f AS DECIMAL(38,2)) AS net_revenue,
       CAST({q.pct('(g - f) * 100', 'g * 100')} AS DECIMAL(20,2)) AS margin_pct,
       CAST({q.pct('CAST((g - f) * 100 AS HUGEINT) * CAST(tg * 100 AS HUGEINT) - CAST(tn * 100 AS HUGEINT) * CAST(g * 100 AS HUGEINT)',
                   'CAST(g * 100 AS HUGEINT) * CAST(tg * 100 AS HUGEINT)')} AS DECIMAL(20,2)) AS margin_gap
FROM s, a
"""
