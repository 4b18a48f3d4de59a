"""Co-appearance graph jobs over adjacency lines and node name lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as ops
from tessera.session import workspace
from tessera.sources import Parsed
from tessera.sources.files import quarantine
from tessera.sources.lines import parse_adjacency, parse_node_names
from tessera.sources.tables import read_table

TOP_K = 10

# Parsed inputs in SQL.
GRAPH_CTE = r"""
WITH adj_pieces AS (
  SELECT regexp_split_to_array(regexp_replace(line, '\s+$', ''), '\s+') AS p FROM graph_lines
), adjacency AS (
  SELECT CAST(p[1] AS BIGINT) AS id, list_transform(p[2:], lambda x: CAST(x AS BIGINT)) AS connections
  FROM adj_pieces
  WHERE list_bool_and(list_transform(
    p, lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
), name_parts AS (
  SELECT string_split(line, '"') AS p FROM node_names
), names AS (
  SELECT CAST(trim(p[1]) AS BIGINT) AS id, coalesce(p[2], '') AS name FROM name_parts
  WHERE regexp_full_match(trim(p[1]), '-?[0-9]+') AND TRY_CAST(trim(p[1]) AS BIGINT) IS NOT NULL
), degree AS (
  SELECT id, CAST(len(connections) AS BIGINT) AS coAppearances FROM adjacency
), merged AS (
  SELECT id, CAST(sum(coAppearances) AS BIGINT) AS coAppearances FROM degree GROUP BY id
)
"""


def _adjacency(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_adjacency(read_table(spark, data_dir, "graph_lines"))


def _names(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_node_names(read_table(spark, data_dir, "node_names"))


def _accepted(spark: SparkSession, parsed: Parsed, job: str) -> DataFrame:
    quarantine(parsed.rejected, f"{workspace(spark, job)}/rejected")
    return parsed.accepted


LOAD_NODE_NAMES_SQL = GRAPH_CTE + "SELECT id, name FROM names"


def load_node_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node name lines as ``id, name``; lines with a bad id are quarantined."""
    return _accepted(spark, _names(spark, data_dir), "load_node_names")


LOAD_ADJACENCY_SQL = GRAPH_CTE + "SELECT id, connections FROM adjacency"


def load_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency lines as ``id, connections``; bad lines are quarantined."""
    return _accepted(spark, _adjacency(spark, data_dir), "load_adjacency")


NODE_DEGREE_SQL = GRAPH_CTE + "SELECT id, coAppearances FROM degree"


def node_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections on each adjacency line."""
    return ops.node_degree(_adjacency(spark, data_dir).accepted)


NODE_DEGREE_MERGED_SQL = GRAPH_CTE + "SELECT id, coAppearances FROM merged"


def node_degree_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per node over all of its adjacency lines."""
    return ops.node_degree(_adjacency(spark, data_dir).accepted, merge_rows=True)


NAME_NODES_SQL = GRAPH_CTE + "SELECT id, name, coAppearances FROM degree JOIN names USING (id)"


def name_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line degrees of named nodes, one row per line and name."""
    degrees = ops.node_degree(_adjacency(spark, data_dir).accepted)
    return ops.name_nodes(degrees, _names(spark, data_dir).accepted)


MOST_CONNECTED_SQL = GRAPH_CTE + """
SELECT id, name, coAppearances FROM degree JOIN names USING (id)
ORDER BY coAppearances DESC, id, name LIMIT 1
"""


def most_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best single adjacency line among named nodes; both inputs' rejected
    lines are quarantined."""
    adjacency = _accepted(spark, _adjacency(spark, data_dir), "most_connected/adjacency")
    names = _accepted(spark, _names(spark, data_dir), "most_connected/names")
    return ops.most_connected(adjacency, names)


MOST_CONNECTED_MERGED_SQL = GRAPH_CTE + """
SELECT id, name, coAppearances FROM merged JOIN names USING (id)
ORDER BY coAppearances DESC, id, name LIMIT 1
"""


def most_connected_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named node with the most connections over all its lines."""
    return ops.most_connected(_adjacency(spark, data_dir).accepted, _names(spark, data_dir).accepted, merge_rows=True)


TOP_CONNECTED_NODES_SQL = GRAPH_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY coAppearances DESC, id) AS INTEGER) AS rank, id, name, coAppearances
FROM merged JOIN (SELECT id, min(name) AS name FROM names GROUP BY id) USING (id)
ORDER BY coAppearances DESC, id LIMIT {TOP_K}
"""


def top_connected_nodes(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` best-connected named nodes, ranked."""
    return ops.top_connected(_adjacency(spark, data_dir).accepted, _names(spark, data_dir).accepted, k)


def node_distances(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Links between ``start`` and every node that it reaches, with the node's
    smallest name (null without one)."""
    distances = ops.node_distances(spark, _adjacency(spark, data_dir).accepted, start, workspace(spark, "node_distances"))
    names = _names(spark, data_dir).accepted.groupBy("id").agg(F.min("name").alias("name"))
    return distances.join(names, "id", "left").select("id", "distance", "name")


def node_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every node, with its smallest name (null without one)."""
    influence = ops.node_influence(spark, _adjacency(spark, data_dir).accepted, workspace(spark, "node_influence"))
    names = _names(spark, data_dir).accepted.groupBy("id").agg(F.min("name").alias("name"))
    return influence.join(names, "id", "left").select("id", "name", "influence")


NODE_CLUSTERING_SQL = GRAPH_CTE + """, pairs AS (
  SELECT id, unnest(connections) AS other FROM adjacency
), links AS (
  SELECT id, other FROM pairs WHERE id <> other UNION SELECT other, id FROM pairs WHERE id <> other
), nodes AS (
  SELECT id FROM adjacency UNION SELECT other FROM pairs
), degrees AS (
  SELECT id, count(*) AS d FROM links GROUP BY id
), triangles AS (
  SELECT a.id, count(*) AS t FROM links a JOIN links b ON a.id = b.id AND a.other < b.other
  JOIN links c ON c.id = a.other AND c.other = b.other GROUP BY a.id
)
SELECT id, coalesce(d, 0) AS n_neighbours, coalesce(t, 0) AS n_triangles,
  CASE WHEN d > 1 THEN coalesce(t, 0) / (d * (d - 1) / 2) ELSE 0 END AS clustering
FROM nodes LEFT JOIN degrees USING (id) LEFT JOIN triangles USING (id)
"""


def node_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each node's neighbours are linked to each other."""
    return ops.node_clustering(spark, _adjacency(spark, data_dir).accepted, workspace(spark, "node_clustering"))
