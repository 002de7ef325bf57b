"""Cleaning the business table, and comparing businesses with those nearby."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import strip_whitespace
from revlens.operators.aggregates import DAYS

EARTH_RADIUS_KM = 6371.0


def bare_value(value: Column) -> Column:
    """An attribute without white space and one pair of quotes around it, in lower case; null if empty or ``none``."""
    text = F.lower(F.regexp_replace(strip_whitespace(value), r"(?s)^[uU]?(['\"])(.*)\1$", "$2"))
    return F.when(~text.isin("", "none"), text)


def _list(categories: Column) -> Column:
    return F.filter(F.transform(F.split(categories, ","), strip_whitespace), lambda c: c != "")


def clean_businesses(raw: DataFrame) -> DataFrame:
    """One typed row per raw business.

    Attributes lose their quotes: ``price_range`` becomes 1 to 4, ``outdoor_seating`` and
    ``takes_reservations`` true or false, and anything else null. Cities lose case and outer white space.
    ``categories`` becomes a list without repeats, and ``open_days`` counts the days with hours.
    """
    def flag(name: str) -> Column:
        value = bare_value(F.col("attributes")[name])
        return F.when(value.isin("true", "false"), value == "true").alias(name)

    price = bare_value(F.col("attributes.price_range"))
    days = sum((F.coalesce((strip_whitespace(F.col("hours")[d]) != "").cast("int"), F.lit(0)) for d in DAYS), F.lit(0))
    return raw.select(
        "business_id", "name", "address", F.lower(strip_whitespace("city")).alias("city"), "state",
        F.when(strip_whitespace("postal_code") != "", F.col("postal_code")).alias("postal_code"), "latitude", "longitude",
        F.when(F.col("is_open").isin(0, 1), F.col("is_open") == 1).alias("is_open"),
        F.array_distinct(_list(F.col("categories"))).alias("categories"),
        F.when(price.isin("1", "2", "3", "4"), price.cast("int")).alias("price_range"),
        bare_value(F.col("attributes.wifi")).alias("wifi"), flag("outdoor_seating"), flag("takes_reservations"),
        F.when(F.col("hours").isNotNull(), days).cast("int").alias("open_days"),
    )


def outdoor_seating_ratings(clean: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses, reviews and mean stars by outdoor seating and reservations, each true, false or unknown.

    Reviews are reduced to one row per business before the join.
    """
    stars = clean.groupBy("business_id").agg(
        F.count("*").alias("reviews"), F.sum("stars").alias("star_sum"), F.count("stars").alias("starred")
    )
    names = ("outdoor_seating", "takes_reservations")
    known = clean_businesses(businesses).select(
        "business_id", *[F.coalesce(F.col(n).cast("string"), F.lit("unknown")).alias(n) for n in names]
    )
    return stars.join(known, "business_id").groupBy(*names).agg(
        F.count("*").alias("businesses"), F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("star_sum"), F.sum("starred")).alias("avg_stars"),
    )


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places, given in degrees, along the surface of a sphere."""
    half_lat, half_lon = F.sin(F.radians(lat1 - lat2) / 2), F.sin(F.radians(lon1 - lon2) / 2)
    share = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * (half_lon * half_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def _cells_around(band: Column, height: float) -> Column:
    """Cells in a band of latitude, all at least ``height`` wide at their narrower edge where the band has more than one."""
    edge = F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90))
    width = height / F.cos(F.radians(F.least(edge, F.lit(90.0))))
    return F.greatest(F.lit(1), F.floor(360 / width)).cast("long")


def nearby_pairs(places: DataFrame, km: float) -> DataFrame:
    """Pairs of places (``id``, ``latitude``, ``longitude``, ``kinds``) that share a kind and are at most ``km`` apart.

    Each pair comes twice, as (``id``, ``other``) both ways round. The
    sphere is cut into bands of latitude, and these into cells of about ``km``.
    A place lies in one cell and looks into all that its circle touches, over the poles
    and the 180th meridian too; places meet by cell and kind, and their exact distance is then checked.
    """
    angle = math.degrees(km / EARTH_RADIUS_KM) * (1 + 1e-9)  # a little wider, so that no rounding loses a place
    height = angle
    valid = places.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    lat, lon = F.col("latitude"), F.col("longitude")
    band = F.floor((lat + 90) / height)

    def cell(longitude: Column, cells: Column) -> Column:
        return F.floor((longitude + 180) / 360 * cells)

    own = _cells_around(band, height)
    here = valid.select(
        F.col("id").alias("other"), lat.alias("other_latitude"), lon.alias("other_longitude"), F.col("kinds").alias("other_kinds"),
        band.alias("band"), F.pmod(cell(lon, own), own).alias("cell"), F.explode("kinds").alias("kind"),
    )
    # How far the circle around a place reaches east and west; all around if it holds a pole.
    across = math.sin(math.radians(angle)) / F.cos(F.radians(lat))
    reach = F.when((F.abs(lat) + angle < 90) & (across < 1), F.degrees(F.asin(across)) * (1 + 1e-9)).otherwise(180.0)
    looking = valid.select("*", reach.alias("reach"), F.explode(F.sequence(band - 1, band + 1)).alias("band"))
    looking = looking.withColumn("cells", _cells_around(F.col("band"), height))
    first, last = cell(lon - F.col("reach"), F.col("cells")), cell(lon + F.col("reach"), F.col("cells"))
    touched = F.transform(
        F.sequence(first, F.least(last, first + F.col("cells") - 1)), lambda c: F.pmod(c, F.col("cells"))
    )
    looking = looking.withColumn("cell", F.explode(touched)).withColumn("kind", F.explode("kinds"))
    near = distance_km(lat, lon, F.col("other_latitude"), F.col("other_longitude")) <= km
    # Places that share several kinds meet under each and count under the first.
    once = F.array_min(F.array_intersect("kinds", "other_kinds")) == F.col("kind")
    met = looking.join(here, ["band", "cell", "kind"])
    return met.where((F.col("id") != F.col("other")) & near & once).select("id", "other")


def nearby_competitors(clean: DataFrame, businesses: DataFrame, km: float = 2.0) -> DataFrame:
    """Mean stars of each open business beside those of open businesses nearby that share a category.

    Returns ``avg_stars``, ``competitors`` (how many) and ``competitor_stars``, the mean of their
    means. A business without a valid place has no competitors.
    """
    stars = clean.groupBy("business_id").agg(F.avg("stars").alias("avg_stars"))
    kinds = F.array_distinct(F.transform(_list(F.col("categories")), F.lower))
    opened = businesses.where("is_open = 1").select("business_id", "latitude", "longitude", kinds.alias("kinds"))
    rated = opened.join(stars, "business_id", "left")
    pairs = nearby_pairs(opened.withColumnRenamed("business_id", "id"), km)
    others = rated.select(F.col("business_id").alias("other"), F.col("avg_stars").alias("other_stars"))
    around = pairs.join(others, "other").groupBy(F.col("id").alias("business_id")).agg(
        F.count("*").alias("competitors"), F.avg("other_stars").alias("competitor_stars")
    )
    return rated.join(around, "business_id", "left").select(
        "business_id", "avg_stars", F.coalesce("competitors", F.lit(0)).alias("competitors"), "competitor_stars"
    )
