"""Businesses of a kind that lie close to each other.

The globe is cut into bands of latitude, and each band into cells at least as
wide as the distance asked for, so that a business needs comparing with few
cells around its own.  Towards the poles a band has fewer cells; the band
at a pole has some ten.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revel.functions.text import split_list
from revel.plans.common import first_businesses

EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Length of the shortest way along the surface of the earth."""
    part = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
            + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _cells_in(band: Column, height: float) -> Column:
    """How many cells a band has; each is at least ``height`` degrees of a great circle wide."""
    edge = F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90))
    return F.greatest(F.floor(360 * F.cos(F.radians(F.least(edge, F.lit(90.0)))) / height), F.lit(1))


def _cell_of(longitude: Column, cells: Column) -> Column:
    return F.floor((longitude + 180) / 360 * cells)


def near_pairs(places: DataFrame, km: float, keep: list[str], places_together: int = 5000) -> DataFrame:
    """Pairs of different places at most ``km`` apart, each pair both ways round.

    ``places`` has ``id``, ``latitude``, ``longitude`` and the columns ``keep``,
    which come back for both places, those of the second with ``near_`` before
    their names, along with ``km``.  Cells with more than ``places_together``
    places are split over several tasks.
    """
    height = math.degrees(km / EARTH_RADIUS_KM) * 1.001
    band = F.floor((F.col("latitude") + 90) / height)
    cells = _cells_in(F.col("band"), height)
    placed = places.withColumn("band", band)

    home = placed.withColumn("cell", F.pmod(_cell_of(F.col("longitude"), cells), cells))
    crowded = (home.groupBy("band", "cell").agg(F.count("*").alias("n")).filter(F.col("n") > places_together)
               .select("band", "cell", F.ceil(F.col("n") / places_together).alias("parts")))
    # At most one row for every places_together places.
    crowded = F.broadcast(crowded)
    parts = F.coalesce("parts", F.lit(1))
    home = home.join(crowded, ["band", "cell"], "left").select(
        "band", "cell", F.pmod(F.xxhash64("id"), parts).alias("part"),
        *[F.col(c).alias(f"near_{c}") for c in ("id", "latitude", "longitude", *keep)])

    # How far east or west a place within reach can be: anywhere, if that takes in a pole.
    reach = F.when(F.abs("latitude") + height >= 90, 180.0).otherwise(
        F.degrees(F.asin(F.least(math.sin(math.radians(height)) / F.cos(F.radians("latitude")), F.lit(1.0)))))
    first, last = _cell_of(F.col("longitude") - F.col("reach"), cells), _cell_of(F.col("longitude") + F.col("reach"), cells)
    around = F.when(last - first + 1 >= cells, F.sequence(F.lit(0), cells - 1)).otherwise(F.sequence(first, last))
    seeks = (placed.withColumn("reach", reach).withColumn("band", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)))
             .withColumn("cell", F.explode(around)).withColumn("cell", F.pmod("cell", cells))
             .join(crowded, ["band", "cell"], "left")
             .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))))
    apart = distance_km(F.col("latitude"), F.col("longitude"), F.col("near_latitude"), F.col("near_longitude"))
    return (seeks.join(home, ["band", "cell", "part"]).filter("id != near_id").withColumn("km", apart).filter(F.col("km") <= km)
            .select("id", *keep, "near_id", *[f"near_{c}" for c in keep], "km"))


def local_competition(businesses: DataFrame, km: float = 2.0) -> DataFrame:
    """Per open business with a known location, its open rivals within ``km``.

    Rivals share a category.  Returns ``business_id``, ``n_rivals``,
    ``mean_rival_stars`` (of those with stars) and ``nearest_rival_km``, the last
    two null without rivals.  Each business counts once, by its first record.
    """
    unknown = F.col("latitude").isNull() | F.col("longitude").isNull() | ((F.col("latitude") == 0) & (F.col("longitude") == 0))
    counted = first_businesses(businesses).filter((F.col("is_open") == 1) & ~unknown).select(
        F.col("business_id").alias("id"), "latitude", "longitude", "stars",
        F.coalesce(split_list("categories"), F.array().cast("array<string>")).alias("categories"))
    rivals = (near_pairs(counted, km, ["stars", "categories"]).filter(F.arrays_overlap("categories", "near_categories"))
              .groupBy("id").agg(F.count("*").alias("n_rivals"), F.avg("near_stars").alias("mean_rival_stars"),
                                 F.min("km").alias("nearest_rival_km")))
    return counted.select("id").join(rivals, "id", "left").select(
        F.col("id").alias("business_id"), F.coalesce("n_rivals", F.lit(0)).alias("n_rivals"), "mean_rival_stars", "nearest_rival_km")
