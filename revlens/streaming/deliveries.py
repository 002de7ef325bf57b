"""Continuous parsing, cleaning and monthly statistics of delivered review lines.

Deliveries land as Parquet files of raw lines (``file_name``, ``line_no``,
``received_at``, ``line``) in a landing folder. The streams read that folder,
so each arriving file is picked up once; progress lives in checkpoint
folders, so a restarted query neither loses nor repeats lines.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.operators.aggregates import with_calendar
from revlens.operators.cleaning import cast_columns, drop_missing, fill_missing, with_char_length
from revlens.schema import CLEAN_COLUMNS, REVIEW_COLUMNS, REVIEW_LINE_SCHEMA, VOTE_COLUMNS
from revlens.sources.json_lines import parse_review_lines

MONTH_KEY = ("business_id", "year", "month")


def read_line_stream(spark: SparkSession, landing: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Stream of raw delivered lines; each trigger takes about ``bytes_per_trigger`` of arrived files."""
    return (
        spark.readStream.schema(REVIEW_LINE_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(landing)
    )


def clean_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse and clean lines by the review rules, without the length cap.

    A stream has no final percentile, so ``review_length`` stays uncapped.
    Returns the cleaned rows and the lines that are not JSON objects.
    """
    records, rejects = parse_review_lines(lines)
    kept = drop_missing(records.select("file_name", "line_no", *REVIEW_COLUMNS), ("text", "stars"))
    filled = fill_missing(kept, {c: 0 for c in VOTE_COLUMNS})
    measured = with_char_length(filled, "text", "review_length").withColumn(
        "review_length", F.col("review_length").cast("double")
    )
    typed = cast_columns(measured, {c: "int" for c in ("stars", *VOTE_COLUMNS)})
    return typed.select("file_name", "line_no", *CLEAN_COLUMNS), rejects


def start_clean_lines(spark: SparkSession, landing: str, target: str, checkpoints: str,
                      available_now: bool = True, bytes_per_trigger: int = 1 << 30) -> list[StreamingQuery]:
    """Append cleaned rows to ``target/clean`` and rejects to ``target/quarantine``.

    Both sinks are Parquet file sinks, which commit each batch through their
    own metadata log, so output is exactly once across restarts.
    """
    clean, rejects = clean_lines(read_line_stream(spark, landing, bytes_per_trigger))
    queries = []
    for name, df in (("clean", clean), ("quarantine", rejects)):
        writer = (
            df.writeStream.format("parquet")
            .option("path", posixpath.join(target, name))
            .option("checkpointLocation", posixpath.join(checkpoints, name))
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def _write_updates(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        out.write.mode("overwrite").parquet(posixpath.join(target, "updates", f"batch_id={batch_id}"))

    return write


def start_monthly_stats(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        available_now: bool = True, bytes_per_trigger: int = 1 << 30) -> StreamingQuery:
    """Keep per-business monthly mean stars and counts current as files arrive.

    A stateful aggregation in update mode: each batch emits the groups it
    changed with their running totals. Every batch is written to its own
    folder named by batch id, replaced whole if the batch is retried, so a
    restart never double counts. Old-dated lines count in their own month;
    nothing is dropped for lateness, so the state holds one row per
    business-month (use the RocksDB state store provider for large state).
    """
    clean, _ = clean_lines(read_line_stream(spark, landing, bytes_per_trigger))
    monthly = (
        with_calendar(clean.select("business_id", "stars", "date"))
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("stars").alias("star_sum"), F.count("stars").alias("starred"), F.count(F.lit(1)).alias("review_count")
        )
    )
    writer = (
        monthly.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_updates(target))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_stats(spark: SparkSession, target: str) -> DataFrame:
    """Current monthly statistics: for each key, the update of the latest batch."""
    updates = spark.read.parquet(posixpath.join(target, "updates"))
    latest = updates.groupBy(*MONTH_KEY).agg(
        F.max_by(F.struct("star_sum", "starred", "review_count"), "batch_id").alias("s")
    )
    return latest.select(
        *MONTH_KEY,
        F.try_divide("s.star_sum", "s.starred").alias("avg_rating"),
        F.col("s.review_count").alias("review_count"),
    )
