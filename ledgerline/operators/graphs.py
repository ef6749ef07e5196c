"""Connected components of large undirected graphs, as iterated DataFrame joins.

Every vertex points to a parent with a smaller or equal id, itself at first.
In each round a vertex learns the smallest grandparent among its neighbours
and hands it both to itself and to its own parent; then every pointer jumps to
its parent's parent. Handing the label to the parent merges whole trees at
once, so the number of rounds grows with the logarithm of the longest chain
and not with its length. Rounds stop when no grandparent changes; every vertex
then points to the smallest id of its component. Each round is written to the
shared folder, so that lineage stays short and a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.staging import StagedTable


def _adjacency(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(a, b) for both directions of every edge plus a self-loop on every vertex,
    from one pass over the edges and one de-duplicating shuffle."""
    s, d = F.col(src), F.col(dst)
    pairs = F.array(F.struct(s.alias("a"), d.alias("b")), F.struct(d.alias("a"), s.alias("b")),
                    F.struct(s.alias("a"), s.alias("b")), F.struct(d.alias("a"), d.alias("b")))
    return (edges.where(s.isNotNull() & d.isNotNull())
            .select(F.inline(pairs)).distinct())


def _round(adjacency: DataFrame, forest: DataFrame) -> DataFrame:
    """(vertex, parent, grand, before) after one round of hooking and jumping.

    The self-loop of a vertex brings its own parent and grandparent along.
    """
    own = F.col("a") == F.col("b")
    around = (adjacency.join(forest.withColumnRenamed("vertex", "b"), "b")
              .groupBy("a").agg(F.min("grand").alias("smallest"),
                                F.max(F.when(own, F.col("parent"))).alias("parent"),
                                F.max(F.when(own, F.col("grand"))).alias("before")))
    hooks = F.array(
        F.struct(F.col("a").alias("vertex"), F.col("smallest").alias("parent"), F.col("before")),
        F.struct(F.col("parent").alias("vertex"), F.col("smallest").alias("parent"),
                 F.lit(None).alias("before")))
    hooked = (around.select(F.inline(hooks)).groupBy("vertex")
              .agg(F.min("parent").alias("parent"), F.max("before").alias("before")))
    above = hooked.select(F.col("vertex").alias("parent"), F.col("parent").alias("grand"))
    return hooked.join(above, "parent").select("vertex", "parent", "grand", "before")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex on an edge; component = smallest id.

    ``edges`` may hold both directions, repeats and self-loops; edges with a
    NULL end are ignored. No round gathers a whole component or a vertex's
    neighbourhood in one place: all steps are joins and partial aggregations
    keyed by vertex.
    """
    adjacency = StagedTable(_adjacency(edges, src, dst), "adjacency")
    vertices = adjacency.rows.groupBy("a").agg(F.min("b").alias("parent"))
    forest = StagedTable(vertices.select(F.col("a").alias("vertex"), "parent",
                                         F.col("parent").alias("grand")), "components")
    changed = True
    while changed:
        after = StagedTable(_round(adjacency.rows, forest.rows), "components")
        forest.drop()
        forest = after
        changed = not forest.rows.where(F.col("grand") != F.col("before")).isEmpty()
    adjacency.drop()
    return forest.rows.select("vertex", F.col("grand").alias("component"))


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``, the number of vertices in each vertex's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("vertex", "component", "size")
