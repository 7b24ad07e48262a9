"""The nearest sellers of each customer zip code.

Places are looked up through a grid.  A zip code first meets the sellers in its own
and the eight cells around it.  If the last of the nearest found is no farther away than
the edge of these cells, no other seller can be nearer.  The other zip codes go on
with cells four times as wide, until one cell covers the country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ordering import stable
from marketlens.plans.shipping import EARTH_KM, great_circle_km, zip_places
from marketlens.sources.tables import Marketplace, query_job

#: Width of a grid cell in degrees, from the first search to the last, which looks everywhere.
WIDTHS = (0.125, 0.5, 2.0, 8.0, 360.0)


def _cell(radians: Column, width: float) -> Column:
    return F.floor(F.degrees(radians) / width)


def _free_km(width: float) -> Column:
    """Distance from a place within which all places lie in its own or a neighbouring cell."""
    # The nearest point a cell's width to the east or west is nearer towards the poles.
    return F.asin(F.sin(F.radians(F.lit(width))) * F.cos("lat")) * EARTH_KM


@query_job
def nearest_sellers(t: Marketplace, k: int = 5) -> DataFrame:
    """The ``k`` sellers nearest to each customer zip code, by distance and then id."""
    places = stable(zip_places(t))
    people = t.customers.select(F.col("customer_zip_code").alias("zip")).distinct().join(places, "zip")
    # Sellers of one zip code are equally far from anywhere, so its first k are enough.
    here = Window.partitionBy("zip").orderBy("seller_id")
    sellers = t.sellers.select("seller_id", F.col("seller_zip_code").alias("zip")).distinct()
    sellers = sellers.withColumn("n", F.row_number().over(here)).where(F.col("n") <= k).join(places, "zip")
    sellers = stable(sellers.select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")))

    found = []
    order = Window.partitionBy("zip").orderBy("distance_km", "seller_id")
    for width in WIDTHS:
        last = width == WIDTHS[-1]
        around = F.array(*(F.lit(i) for i in (-1, 0, 1)))
        x, y = _cell(F.col("lng"), width), _cell(F.col("lat"), width)
        asked = people.withColumn("x", F.explode(F.transform(around, lambda i: x + i)))
        asked = asked.withColumn("y", F.explode(F.transform(around, lambda i: y + i)))
        cells = sellers.withColumns({"x": _cell(F.col("s_lng"), width), "y": _cell(F.col("s_lat"), width)})
        near = asked.join(cells, ["x", "y"]).withColumn(
            "distance_km", great_circle_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng"))
        )
        ranked = near.withColumn("seller_rank", F.row_number().over(order)).where(F.col("seller_rank") <= k)
        if not last:
            # A little less than the free distance, for rounding.
            sure = F.max(F.when((F.col("seller_rank") == k) & (F.col("distance_km") < _free_km(width) * 0.999), True))
            ranked = ranked.withColumn("sure", sure.over(Window.partitionBy("zip"))).where("sure")
        done = stable(ranked.select("zip", "seller_rank", "seller_id", "distance_km"))
        found.append(done)
        people = people.join(done.where("seller_rank = 1").select("zip"), "zip", "left_anti")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select(F.col("zip").alias("customer_zip_code"), "seller_rank", "seller_id", "distance_km")
