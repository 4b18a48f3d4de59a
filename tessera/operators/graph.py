"""Co-appearance graph: degrees and the best-connected named nodes.

Degrees are counted per adjacency line by default (a node spread over
several lines is not merged); ``merge_rows=True`` adds a node's lines up.
Both reduce to one row per node before meeting the name table, so a hot
node costs only map-side combined partial rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import rank_top
from tessera.operators.triangles import count_triangles


def node_degree(adjacency: DataFrame, merge_rows: bool = False) -> DataFrame:
    """``id, coAppearances``: connections per line, or per node when merged.
    Repeated neighbours and self links count."""
    per_line = adjacency.select("id", F.size("connections").cast("bigint").alias("coAppearances"))
    if not merge_rows:
        return per_line
    return per_line.groupBy("id").agg(F.sum("coAppearances").alias("coAppearances"))


def name_nodes(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """Inner match of degrees and names on id: unnamed nodes drop out and a
    repeated name line multiplies rows."""
    return degrees.join(names, "id", "inner").select("id", "name", "coAppearances")


def most_connected(adjacency: DataFrame, names: DataFrame, merge_rows: bool = False) -> DataFrame:
    """The named node with the highest degree (per line, or merged), ties by
    id then name.  No candidates give no row."""
    degrees = node_degree(adjacency, merge_rows)
    best_per_node = degrees.groupBy("id").agg(F.max("coAppearances").alias("coAppearances"))
    candidates = name_nodes(best_per_node, names)
    return candidates.orderBy(F.desc("coAppearances"), F.asc("id"), F.asc("name")).limit(1)


def top_connected(adjacency: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """``rank, id, name, coAppearances``: the ``k`` named nodes with the most
    connections over all their lines; ``name`` is the node's smallest name."""
    degrees = node_degree(adjacency, merge_rows=True)
    first_name = names.groupBy("id").agg(F.min("name").alias("name"))
    ranked = rank_top(degrees.join(first_name, "id", "inner"), [F.desc("coAppearances"), F.asc("id")], k)
    return ranked.select("rank", "id", "name", "coAppearances").orderBy("rank")


def node_links(spark: SparkSession, adjacency: DataFrame, folder: str) -> DataFrame:
    """``id, other``: every link between two different nodes once in each direction, written to ``folder``."""
    pairs = adjacency.select("id", F.explode("connections").alias("other")).where("id != other")
    pairs.union(pairs.select("other", "id")).distinct().write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def all_nodes(adjacency: DataFrame) -> DataFrame:
    """``id`` of every node that a line starts with or lists."""
    return adjacency.select(F.explode(F.concat(F.array("id"), "connections")).alias("id")).distinct()


def node_influence(
    spark: SparkSession, adjacency: DataFrame, folder: str, follow: float = 0.85, tolerance: float = 2e-4
) -> DataFrame:
    """``id, influence``: the share of time that a walker spends at each node who
    follows a random link with probability ``follow`` and else jumps to any node.

    Nodes without links send their walker anywhere, so they all have the same
    influence, which is known in advance.  The others are found step by step;
    each step combines the last two, which takes about a third of the steps of
    plain passing, and is written to ``folder``.  Steps end once no node's
    influence changes by more than the share ``tolerance``."""
    links = node_links(spark, adjacency, folder)
    degrees = links.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    all_nodes(adjacency).join(degrees, "id", "left").fillna(0, ["degree"]).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    n, ends, lonely = nodes.agg(F.count(F.lit(1)), F.sum("degree"), F.count_if(F.col("degree") == 0)).first()
    if not n:
        return spark.createDataFrame([], "id bigint, influence double")
    base = (1 - follow) / (n - follow * lonely)
    start = F.when(F.col("degree") == 0, F.lit(base)).otherwise(F.col("degree") * (1 - base * lonely) / max(ends, 1))
    latest, weight, step = nodes.withColumn("influence", start).withColumn("before", F.lit(0.0)), 1.0, 0
    while True:
        given = latest.where("degree > 0").select(F.col("id").alias("other"), (F.col("influence") / F.col("degree")).alias("part"))
        held = links.join(given, "other").groupBy("id").agg(F.sum("part").alias("part"))
        passed = F.lit(base) + follow * F.coalesce("part", F.lit(0.0))
        latest.join(held, "id", "left").select(
            "id", "degree", (F.col("before") + weight * (passed - F.col("before"))).alias("influence"), F.col("influence").alias("before")
        ).write.parquet(f"{folder}/step={step}")
        latest = spark.read.parquet(f"{folder}/step={step}")
        change = latest.agg(F.max(F.abs(F.col("influence") / F.col("before") - 1))).first()[0]
        if change < tolerance:
            return latest.select("id", "influence")
        weight = 1 / (1 - follow**2 * weight / (2 if step == 0 else 4))
        step += 1


def node_clustering(spark: SparkSession, adjacency: DataFrame, folder: str) -> DataFrame:
    """``id, n_neighbours, n_triangles, clustering`` of every node.

    Each link is stored with its end of fewer links, so even a hub keeps a short
    list, at most the root of twice the number of links.  A link's triangles are
    what the lists of its two ends share (``triangles``)."""
    links = node_links(spark, adjacency, folder)
    degrees = links.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    far = degrees.select(F.col("id").alias("other"), F.col("degree").alias("other_degree"))
    upward = links.join(degrees, "id").join(far, "other").where("struct(degree, id) < struct(other_degree, other)").select("id", "other")
    upward.groupBy("id").agg(F.collect_list("other").alias("above")).write.parquet(f"{folder}/above")
    triangles = count_triangles(spark.read.parquet(f"{folder}/above"))
    joined = all_nodes(adjacency).join(degrees, "id", "left").join(triangles, "id", "left").fillna(0, ["degree", "n_triangles"])
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    share = F.when(pairs > 0, F.col("n_triangles") / pairs).otherwise(F.lit(0.0))
    return joined.select("id", F.col("degree").alias("n_neighbours"), "n_triangles", share.alias("clustering"))


def node_distances(spark: SparkSession, adjacency: DataFrame, start: int, folder: str) -> DataFrame:
    """``id, distance`` of every node that links connect to ``start``.

    The search widens by one link per step and writes each step's nodes to
    ``folder``, so that a lost executor repeats one step at most.  Links run
    both ways: the neighbours of a step's nodes lie in the step before, in the
    step itself or in the next one, so only two steps are compared."""
    links = node_links(spark, adjacency, folder)
    listed = adjacency.where((F.col("id") == start) | F.array_contains("connections", F.lit(start).cast("bigint")))
    found, before, step = listed.select(F.lit(start).cast("bigint").alias("id")).limit(1), None, 0
    while True:
        found.write.parquet(f"{folder}/nodes/distance={step}")
        latest = spark.read.parquet(f"{folder}/nodes/distance={step}")
        if not latest.take(1):
            return spark.read.schema("id bigint, distance int").parquet(f"{folder}/nodes")
        known = latest if before is None else latest.union(before)
        found = links.join(latest, "id").select(F.col("other").alias("id")).distinct().join(known, "id", "left_anti")
        before, step = latest, step + 1
