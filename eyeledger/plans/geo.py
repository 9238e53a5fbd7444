"""Geographic analyses over postal prefixes, home cities and store locations.

Postal groups are aggregated first (prefix x city), so distance joins run
between two dimension-sized tables: postal centroids and stores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyeledger.functions import div_half_up
from eyeledger.operators.clean import domestic_stores, known_client, visits
from eyeledger.operators.measures import rank_top
from eyeledger.plans.marts import geo_coverage
from eyeledger.params import DEFAULTS

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def zip_points(customers: DataFrame, centroids: DataFrame, min_customers: int = 10) -> DataFrame:
    """Postal prefix and city groups with more than ``min_customers`` customers, at the prefix centroid."""
    g = geo_coverage(customers).filter(F.col("customers") > min_customers)
    return g.join(centroids.select("zip_prefix", "lat", "lng"), "zip_prefix", "inner")


def top_zips(customers: DataFrame, centroids: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest postal groups with the share of new customers."""
    pts = zip_points(customers, centroids)
    top = rank_top(pts, [F.col("customers").desc(), F.col("zip_prefix").asc(), F.col("city").asc()], k)
    return top.select(
        "rank",
        "zip_prefix",
        "city",
        "customers",
        "returning_customers",
        div_half_up((F.col("customers") - F.col("returning_customers")) * 100, "customers", 0)
        .cast("int")
        .alias("new_pct"),
    )


def new_zip_areas(
    bookings: DataFrame, customers: DataFrame, exclude: Sequence[str] = DEFAULTS.excluded_stores
) -> DataFrame:
    """Clients per store and postal prefix, and the month each prefix first appears at the store."""
    v = visits(bookings, exclude=exclude, keep_null_pos=False).filter(known_client("client_id"))
    homes = customers.filter(F.length("zip") >= 2).select(
        F.col("unique_id").alias("client_id"), F.substring("zip", 1, 2).alias("zip_prefix")
    ).distinct()
    return (
        v.join(homes, "client_id", "inner")
        .groupBy("pos", "zip_prefix")
        .agg(F.count_distinct("client_id").alias("clients"), F.min("month").alias("first_month"))
    )


def cross_city_flow(
    bookings: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Clients from home cities without a store, by the store city where they have exams."""
    dim = domestic_stores(stores, exclude).select(F.col("pos_code").alias("pos"), F.col("city").alias("store_city"))
    v = visits(bookings).join(dim, "pos", "inner")
    store_cities = stores.select(F.lower(F.trim("city")).alias("home_city")).distinct()
    homes = (
        customers.filter(F.trim("city") != "")
        .select(F.col("unique_id").alias("client_id"), F.lower(F.trim("city")).alias("home_city"))
        .join(store_cities, "home_city", "left_anti")
    )
    return (
        v.join(homes, "client_id", "inner")
        .groupBy("home_city", "store_city")
        .agg(F.count_distinct("client_id").alias("clients"), F.count_distinct("event_id").alias("visits"))
    )


def targeted_cities(ad_regions: DataFrame, region_cities: DataFrame) -> DataFrame:
    """Cities reached by an ad region that has spend."""
    spent = ad_regions.filter(F.col("spend") > 0).select("platform", "region").distinct()
    return (
        region_cities.filter(F.col("city").isNotNull())
        .join(spent, ["platform", "region"], "left_semi")
        .select("city")
        .distinct()
    )


def whitespace_zips(customers: DataFrame, ad_regions: DataFrame, region_cities: DataFrame, k: int = 20) -> DataFrame:
    """Large postal groups in cities that no ad region with spend reaches: expansion candidates."""
    candidates = geo_coverage(customers).join(targeted_cities(ad_regions, region_cities), "city", "left_anti")
    top = rank_top(candidates, [F.col("customers").desc(), F.col("zip_prefix").asc(), F.col("city").asc()], k)
    return top.select("rank", "zip_prefix", "city", "customers", "returning_customers")


RADII_KM = (5, 10, 20)


def store_catchment(
    customers: DataFrame, centroids: DataFrame, stores: DataFrame, radii_km: Sequence[int] = RADII_KM
) -> DataFrame:
    """Customers, new and returning, living within each radius of each store."""
    points = geo_coverage(customers).join(centroids.select("zip_prefix", "lat", "lng"), "zip_prefix", "inner")
    s = stores.select(F.col("pos_code").alias("pos"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    dist = haversine_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng"))
    # Stores are a small dimension: broadcast them and test every postal group against each.
    near = points.join(F.broadcast(s), dist <= F.lit(float(max(radii_km))), "inner").withColumn("_km", dist)
    per_radius = near.select(
        "pos",
        F.explode(F.array(*[F.lit(r) for r in radii_km])).alias("radius_km"),
        "_km",
        "customers",
        "returning_customers",
    ).filter(F.col("_km") <= F.col("radius_km"))
    sums = per_radius.groupBy("pos", "radius_km").agg(
        F.sum("customers").alias("customers"), F.sum("returning_customers").alias("returning")
    )
    spine = s.select("pos", F.explode(F.array(*[F.lit(r) for r in radii_km])).alias("radius_km"))
    return spine.join(sums, ["pos", "radius_km"], "left").select(
        "pos",
        F.col("radius_km").cast("int"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("returning", F.lit(0)).cast("long").alias("returning"),
        (F.coalesce("customers", F.lit(0)) - F.coalesce("returning", F.lit(0))).cast("long").alias("new"),
    )

