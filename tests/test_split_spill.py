"""Split files stay sorted when their write tasks spill."""

import subprocess
import sys

SCRIPT = """
import sys
from pyspark.sql import functions as F
from tessera.operators.splits import RATING_FIELDS, write_split_files
from tessera.session import build_session

spark = build_session(
    "local[2]", shuffle_partitions=2, extra={"spark.shuffle.spill.numElementsForceSpillThreshold": "1000"}
)
rows = spark.range(20000).select(
    F.col("id").alias("line_no"), (F.hash("id") % 97).cast("long").alias("user_id"),
    (F.hash("id", F.lit(1)) % 1009).cast("long").alias("movie_id"), F.lit(3).alias("rating"), F.col("id").alias("ts"),
    (1 + F.col("id") % 5).cast("int").alias("fold"), (F.col("id") % 3 == 0).alias("ua_test"), (F.col("id") % 4 == 0).alias("ub_test"),
)
write_split_files(rows, sys.argv[1] + "/files")
found = spark.read.text(sys.argv[1] + "/files").select(
    "file", F.col("_metadata.file_path").alias("part"), F.monotonically_increasing_id().alias("at"), F.split("value", "\\t").alias("f")
).select("file", "part", "at", F.col("f")[0].cast("long").alias("user"), F.col("f")[1].cast("long").alias("movie")).toPandas()
assert found.file.nunique() == 14 and len(found) == 7 * 20000
for _, part in found.sort_values("at").groupby("part"):
    keys = list(zip(part.user, part.movie))
    assert keys == sorted(keys)
print("sorted")
"""


def test_split_files_stay_sorted_when_tasks_spill(scratch):
    done = subprocess.run([sys.executable, "-c", SCRIPT, scratch], capture_output=True, text=True, timeout=300)
    assert done.stdout.endswith("sorted\n"), done.stderr[-2000:]
