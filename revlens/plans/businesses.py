"""Queries over the business table, its reviews and people's verdicts on web addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import businesses as business
from revlens.operators import url_labels as labels
from revlens.operators.aggregates import DAYS
from revlens.plans import inputs
from revlens.plans.cleaned import CLEAN
from revlens.plans.sql_fragments import WS
from revlens.sources.tables import read_table


def _stripped(value: str) -> str:
    return f"regexp_replace({value}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def _bare(name: str) -> str:
    text = f"lower(regexp_replace(regexp_replace({_stripped(f'attributes.{name}')}, '^[uU]?''((?s:.*))''$', '\\1'), '^[uU]?\"((?s:.*))\"$', '\\1'))"
    return f"(CASE WHEN {text} NOT IN ('', 'none') THEN {text} END)"


def clean_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business table with typed attributes, a category list and days with hours."""
    return business.clean_businesses(inputs.businesses(spark, data_dir))


CLEAN_BUSINESSES_SQL = f"""
SELECT business_id, name, address, lower({_stripped('city')}) AS city, state,
       CASE WHEN {_stripped('postal_code')} <> '' THEN postal_code END AS postal_code, latitude, longitude,
       CASE is_open WHEN 1 THEN true WHEN 0 THEN false END AS is_open,
       list_filter(parts, lambda c, i: list_position(parts, c) = i) AS categories,
       CASE WHEN {_bare('price_range')} IN ('1', '2', '3', '4') THEN CAST({_bare('price_range')} AS INTEGER) END AS price_range,
       {_bare('wifi')} AS wifi,
       CASE {_bare('outdoor_seating')} WHEN 'true' THEN true WHEN 'false' THEN false END AS outdoor_seating,
       CASE {_bare('takes_reservations')} WHEN 'true' THEN true WHEN 'false' THEN false END AS takes_reservations,
       CASE WHEN hours IS NOT NULL THEN CAST({' + '.join(f"CASE WHEN {_stripped(f'hours.{d}')} <> '' THEN 1 ELSE 0 END" for d in DAYS)}
         AS INTEGER) END AS open_days
FROM (SELECT *, list_filter(list_transform(string_split(categories, ','), lambda c: {_stripped('c')}), lambda c: c <> '') AS parts
      FROM businesses)"""


def outdoor_seating_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars of businesses with and without outdoor seating and reservations."""
    return business.outdoor_seating_ratings(inputs.cleaned_reviews(spark, data_dir), inputs.businesses(spark, data_dir))


OUTDOOR_SEATING_RATINGS_SQL = CLEAN + f"""
SELECT outdoor_seating, takes_reservations, count(DISTINCT c.business_id) AS businesses, count(*) AS reviews, avg(stars) AS avg_stars
FROM clean c JOIN (
  SELECT business_id, CASE WHEN {_bare('outdoor_seating')} IN ('true', 'false') THEN {_bare('outdoor_seating')} ELSE 'unknown' END AS outdoor_seating,
         CASE WHEN {_bare('takes_reservations')} IN ('true', 'false') THEN {_bare('takes_reservations')} ELSE 'unknown' END AS takes_reservations
  FROM businesses) b ON b.business_id = c.business_id
GROUP BY ALL"""


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each open business's mean stars beside those of its competitors within 2 km."""
    return business.nearby_competitors(inputs.cleaned_reviews(spark, data_dir), inputs.businesses(spark, data_dir))


NEARBY_COMPETITORS_SQL = CLEAN + f""",
opened AS (
  SELECT b.business_id, radians(latitude) AS lat, radians(longitude) AS lon, s.avg_stars,
         abs(latitude) <= 90 AND abs(longitude) <= 180 AS placed,
         list_filter(list_transform(string_split(lower(categories), ','), lambda c: {_stripped('c')}), lambda c: c <> '') AS kinds
  FROM businesses b LEFT JOIN (SELECT business_id, avg(stars) AS avg_stars FROM clean GROUP BY business_id) s
    ON s.business_id = b.business_id
  WHERE is_open = 1)
SELECT a.business_id, any_value(a.avg_stars) AS avg_stars, count(b.business_id) AS competitors, avg(b.avg_stars) AS competitor_stars
FROM opened a LEFT JOIN opened b
  ON a.business_id <> b.business_id AND a.placed AND b.placed AND list_has_any(a.kinds, b.kinds)
  AND 2 * 6371.0 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 2
GROUP BY a.business_id"""


def url_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per page address from people's verdicts."""
    return labels.url_labels(read_table(spark, data_dir, "url_verdicts"))


URL_LABELS_SQL = f"""
SELECT page_url, first(verdict ORDER BY judged_at DESC NULLS LAST, verdict DESC) AS label, count(*) AS verdicts,
       count(DISTINCT verdict) > 1 AS disputed
FROM (SELECT lower(regexp_extract(page, '^((?s:.*?)://[^/?]*)', 1)) || substr(page, length(regexp_extract(page, '^((?s:.*?)://[^/?]*)', 1)) + 1) AS page_url,
             verdict, judged_at
      FROM (SELECT {_stripped("regexp_replace(url, '#(?s:.*)$', '')")} AS page, lower({_stripped('verdict')}) AS verdict, judged_at FROM url_verdicts))
WHERE verdict IN ('allow', 'block') AND page_url <> ''
GROUP BY page_url"""
