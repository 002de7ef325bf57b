"""Keeping the cleaned review table current: one published version per month of deliveries."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.sources import versioned
from revlens.sources.tables import new_path, reusable

CHANGES = "version int, delivered_month date, delivered_ids long, replaced_ids long, removed_rows long, rows long"


def row_lifetimes(table: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every row that ``table`` holds before or after any month of ``delivered``, as ``row``.

    A month brings one row per delivered id, which replaces all earlier ones (see ``upsert``).
    ``since`` is the month that brought the row, null for those of ``table``, and ``until`` the
    month that replaces it, null if none does.
    """
    columns = F.struct(*table.columns)
    latest = F.max_by(columns, F.struct("received_at", "file_name", "line_no")).alias("row")
    winners = delivered.groupBy("review_id", F.col("month").alias("since")).agg(latest)
    following = F.lead("since").over(Window.partitionBy("review_id").orderBy("since"))
    first = delivered.groupBy("review_id").agg(F.min("month").alias("until"))
    old = table.join(first, "review_id", "left").select(columns.alias("row"), F.lit(None).cast("date").alias("since"), "until")
    return old.unionByName(winners.select("row", "since", following.alias("until")))


def merge_monthly_deliveries(spark: SparkSession, root: str, clean: DataFrame, delivered: DataFrame, keep: int = 3) -> DataFrame:
    """Merge cleaned deliveries into the versioned table at ``root``, month by month, and list all versions.

    An empty ``root`` starts with ``clean``. Each calendar month of ``received_at`` with
    deliveries then makes a version, in time order, in which one row per delivered id replaces all
    earlier ones. A version's note lists the changes up to it and is published with it, so a run that
    was stopped goes on with the first month that is missing; late files of a merged month
    are left out. Of the versions that this run makes, the last ``keep`` stay; older runs' stay too.
    """
    if versioned.current_version(root) is None:
        versioned.publish(clean, root, note=lambda table: [[0, None, 0, 0, 0, table.count()]])
    changes = versioned.current_note(root) or [[0, None, 0, 0, 0, versioned.read_current(spark, root).count()]]
    delivered = reusable(delivered.where("review_id is not null").withColumn("month", F.trunc("received_at", "month")))
    months = sorted(r.month for r in delivered.select("month").distinct().collect())  # one row per calendar month
    if changes[-1][1] is not None:
        months = [m for m in months if m > datetime.date.fromisoformat(changes[-1][1])]
    if months:
        # Stored once, so that each version is a filter of these rows and no month joins the whole table anew.
        path = new_path(spark, "lifetimes")
        pending = delivered.where(F.col("month") >= F.lit(months[0]))
        row_lifetimes(versioned.read_current(spark, root), pending).write.option("compression", "zstd").parquet(path)
        lifetimes = spark.read.parquet(path)
        brought = dict(lifetimes.where("since is not null").groupBy("since").count().collect())
        ended = lifetimes.where("until is not null").groupBy("until", "row.review_id").agg(F.count("*").alias("n"))
        replaced = {r[0]: r[1:] for r in ended.groupBy("until").agg(F.count("*"), F.sum("n")).collect()}
    made = []
    for month in months:
        change = [len(changes), month.isoformat(), brought[month], *replaced.get(month, (0, 0))]

        def note(merged: DataFrame) -> list:
            return [*changes, [*change, merged.count()]]

        is_held = (F.col("since").isNull() | (F.col("since") <= F.lit(month))) & (F.col("until").isNull() | (F.col("until") > F.lit(month)))
        made.append(versioned.publish(lifetimes.where(is_held).select("row.*"), root, note=note))
        changes = versioned.current_note(root)
        if len(made) > keep:
            versioned.withdraw(made.pop(0))
    rows = [(v, month and datetime.date.fromisoformat(month), *counts) for v, month, *counts in changes]
    return spark.createDataFrame(rows, CHANGES)
