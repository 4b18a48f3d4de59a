"""Jobs over the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import events as ops
from tessera.sources.tables import read_table

LAST_VIEW_BEFORE_PURCHASE_SQL = """
WITH views AS (
  SELECT user_id, ts, max(event_id) AS view_id FROM events
  WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, ts
)
SELECT p.event_id, p.user_id, p.value, v.view_id, CAST(floor(epoch(p.ts - v.ts)) AS BIGINT) AS seconds_since_view
FROM (SELECT * FROM events WHERE event_type = 'purchase') p ASOF LEFT JOIN views v ON p.user_id = v.user_id AND p.ts > v.ts
"""


def last_view_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the last thing that its user viewed before it."""
    return ops.last_view_before_purchase(read_table(spark, data_dir, "events"))
