"""Queries over delivered newline-delimited JSON review files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.dates import review_time
from revlens.operators.cleaning import clean_reviews
from revlens.operators.dedup import upsert
from revlens.plans import inputs
from revlens.plans.cleaned import CLEAN
from revlens.plans.sql_fragments import clean_reviews_cte
from revlens.plans.sql_fragments import review_time as review_time_sql
from revlens.schema import CLEAN_COLUMNS, REVIEW_COLUMNS
from revlens.sources.json_lines import parse_review_lines as parse_lines
from revlens.sources.landing import file_manifest
from revlens.sources.monthly_versions import merge_monthly_deliveries
from revlens.sources.tables import new_path

LATE_DELAY_DAYS = 30


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: arrival time, lines and characters (the landing manifest)."""
    return file_manifest(inputs.review_lines(spark, data_dir)).select("file_name", "received_at", "lines", "chars")


INGEST_REVIEW_FILES_SQL = """
SELECT file_name, max(received_at) AS received_at, count(*) AS lines, CAST(sum(length(line)) AS BIGINT) AS chars
FROM review_lines GROUP BY file_name"""


def parsed_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed records and rejected lines of the delivered files."""
    return parse_lines(inputs.review_lines(spark, data_dir))


def parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each JSON-object line as a typed review record keyed by file and line."""
    records, _ = parsed_lines(spark, data_dir)
    return records.select("file_name", "line_no", *REVIEW_COLUMNS)


def _json_field(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "string":
        return f"CASE WHEN json_type(line, {path}) = 'VARCHAR' THEN json_extract_string(line, {path}) END"
    if kind == "double":
        return (
            f"CASE WHEN json_type(line, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(line, {path}) AS DOUBLE) END"
        )
    return f"CASE WHEN json_type(line, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(line, {path}) AS BIGINT) END"


_KINDS = {"stars": "double", "useful": "bigint", "funny": "bigint", "cool": "bigint"}

PARSED_CTE = f"""
parsed AS (
  SELECT file_name, line_no, received_at,
         {', '.join(f"{_json_field(c, _KINDS.get(c, 'string'))} AS {c}" for c in REVIEW_COLUMNS)}
  FROM review_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)"""

PARSE_REVIEW_LINES_SQL = (
    f"WITH {PARSED_CTE}\nSELECT file_name, line_no, {', '.join(REVIEW_COLUMNS)} FROM parsed"
)


def cleaned_delivery(spark: SparkSession, data_dir: str, keep_received: bool = False) -> DataFrame:
    """Clean the parsed delivery by the review rules; the cap comes from this delivery."""
    records, _ = parsed_lines(spark, data_dir)
    extra = ["received_at"] if keep_received else []
    cleaned = clean_reviews(records.select("file_name", "line_no", *extra, *REVIEW_COLUMNS))
    return cleaned.select("file_name", "line_no", *extra, *CLEAN_COLUMNS)


def clean_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery parsed and cleaned end to end, one row per kept object line."""
    return cleaned_delivery(spark, data_dir)


_DELIVERY_CLEAN = clean_reviews_cte(
    "exact", "parsed", ("file_name", "line_no", "received_at"), "dkept", "dclean"
)

CLEAN_REVIEW_LINES_SQL = (
    f"WITH {PARSED_CTE},{_DELIVERY_CLEAN}\nSELECT file_name, line_no, {', '.join(CLEAN_COLUMNS)} FROM dclean"
)


def upsert_review_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table with the cleaned delivery merged in, delivery winning per review id."""
    target = inputs.cleaned_reviews(spark, data_dir)
    delivery = cleaned_delivery(spark, data_dir, keep_received=True)
    return upsert(target, delivery, "review_id", ("received_at", "file_name", "line_no"))


UPSERT_REVIEW_DELIVERY_SQL = (
    CLEAN.rstrip() + ",\n" + PARSED_CTE + "," + _DELIVERY_CLEAN + f""",
winners AS (
  SELECT {', '.join(CLEAN_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS r
    FROM dclean WHERE review_id IS NOT NULL)
  WHERE r = 1)
SELECT {', '.join(CLEAN_COLUMNS)} FROM clean
WHERE review_id IS NULL OR review_id NOT IN (SELECT review_id FROM winners)
UNION ALL
SELECT {', '.join(CLEAN_COLUMNS)} FROM winners"""
)


def publish_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month of deliveries changes in a new versioned table of the cleaned reviews."""
    delivered = cleaned_delivery(spark, data_dir, keep_received=True)
    return merge_monthly_deliveries(spark, new_path(spark, "reviews"), inputs.cleaned_reviews(spark, data_dir), delivered)


def late_lines(events: DataFrame, delay_days: int = LATE_DELAY_DAYS) -> DataFrame:
    """Lines whose event time is older than the watermark of their file's arrival.

    The watermark of an arrival is the greatest event time among lines of
    strictly earlier arrivals, minus ``delay_days``. It is a running maximum
    over arrival times, computed in two levels so no single task sees every
    arrival: per-day maxima carried forward across days (one row per calendar
    day), plus a running maximum within each day (partitioned by day).
    """
    per_arrival = events.groupBy("received_at").agg(F.max("event_time").alias("arrival_max"))
    per_arrival = per_arrival.withColumn("day", F.to_date("received_at"))
    earlier = Window.partitionBy("day").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    within_day = per_arrival.withColumn("day_before", F.max("arrival_max").over(earlier))
    per_day = per_arrival.groupBy("day").agg(F.max("arrival_max").alias("day_max"))
    days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.withColumn("days_before", F.max("day_max").over(days)).select("day", "days_before")
    marks = within_day.join(carried, "day").select(
        "received_at",
        (F.greatest("day_before", "days_before") - F.make_interval(days=F.lit(delay_days))).alias("watermark"),
    )
    flagged = events.join(marks, "received_at", "inner")
    return flagged.where(
        F.col("event_time").isNotNull() & F.col("watermark").isNotNull() & (F.col("event_time") < F.col("watermark"))
    ).select("file_name", "line_no", "event_time", "watermark")


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines that arrive too late for a 30-day event-time watermark."""
    records, _ = parsed_lines(spark, data_dir)
    events = records.select("file_name", "line_no", "received_at", review_time("date").alias("event_time"))
    return late_lines(events, LATE_DELAY_DAYS)


STREAM_LATE_LINES_SQL = f"WITH {PARSED_CTE}," + f"""
events AS (SELECT file_name, line_no, received_at, {review_time_sql('date')} AS event_time FROM parsed),
arrivals AS (SELECT received_at, max(event_time) AS m FROM events GROUP BY received_at),
marks AS (SELECT a.received_at,
                 (SELECT max(b.m) FROM arrivals b WHERE b.received_at < a.received_at) - INTERVAL 30 DAY AS watermark
          FROM arrivals a)
SELECT e.file_name, e.line_no, e.event_time, k.watermark
FROM events e JOIN marks k ON k.received_at = e.received_at
WHERE e.event_time IS NOT NULL AND k.watermark IS NOT NULL AND e.event_time < k.watermark"""
