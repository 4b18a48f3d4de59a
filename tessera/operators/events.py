"""Match events of a user in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_view_before_purchase(events: DataFrame, block_days: int = 30) -> DataFrame:
    """``event_id, user_id, value, view_id, seconds_since_view`` of every purchase.

    ``view_id`` is the user's latest view strictly before the purchase (the
    highest event_id of several at one time).  Both last columns are null where
    there is none, or where the purchase lacks a user or a time.

    A user's events are read in blocks of ``block_days`` days, so a busy user is
    spread over many tasks.  What a block lacks comes from the last view of the
    blocks before it, one row per user and block."""
    columns = ["event_id", "user_id", "ts", "value"]
    purchases = events.where(F.col("event_type") == "purchase").select(*columns)
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    views = events.where((F.col("event_type") == "view") & known).select(*columns)
    view = F.struct("ts", F.col("event_id").alias("id"))
    block = F.expr(f"unix_date(CAST(ts AS DATE)) div {int(block_days)}")
    rows = (
        views.withColumn("view", view)
        .unionByName(purchases.where(known), allowMissingColumns=True)
        .withColumn("block", block)
    )
    # at one time, purchases come first: they don't see the views of that time
    within = Window.partitionBy("user_id", "block").orderBy("ts", F.col("view").isNotNull(), "event_id")
    seen = rows.withColumn("seen", F.last("view", ignorenulls=True).over(within)).where(F.col("view").isNull())
    earlier = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("user_id", "block").agg(F.max("view").alias("latest")).withColumn("before", F.max("latest").over(earlier))
    credited = seen.join(before.select("user_id", "block", "before"), ["user_id", "block"]).withColumn("found", F.coalesce("seen", "before"))
    rest = purchases.where(~known).withColumn("found", F.lit(None).cast(credited.schema["found"].dataType))
    return credited.select(*columns, "found").unionByName(rest).select(
        "event_id", "user_id", "value", F.col("found.id").alias("view_id"),
        F.expr("timestampdiff(SECOND, found.ts, ts)").alias("seconds_since_view"),
    )
