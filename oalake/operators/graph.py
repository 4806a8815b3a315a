"""Connected components of a graph given as an edge DataFrame.

Labels start as each vertex itself and repeatedly take the least label among a
vertex's neighbours, followed by a pointer jump (a vertex adopts its label's
label), which roughly halves path lengths each round.  Every round is two
joins and an aggregate over distinct edges; lineage is cut with ``checkpoint``
into the cluster's checkpoint folder, so a lost executor recomputes at most one
round.  The loop stops when no label changes (one count per round).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oalake.session import checkpoint_root


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(``vertex``, ``component``): the least vertex of each vertex's component.

    ``vertices`` has one column ``vertex``; ``edges`` has ``src`` and ``dst``
    (direction ignored).  Vertices named only by edges are included.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    verts = vertices.select("vertex").unionByName(und.select(F.col("src").alias("vertex"))).distinct()
    labels = verts.select("vertex", F.col("vertex").alias("label")).checkpoint()
    changed = True
    while changed:
        offers = und.join(labels.withColumnRenamed("vertex", "src"), "src") \
            .select(F.col("dst").alias("vertex"), "label", F.lit(None).cast("string").alias("old"))
        # Each vertex's previous label travels through the same aggregate, so the
        # change check below reads this round's checkpoint without another join.
        spread = labels.select("vertex", "label", F.col("label").alias("old")).unionByName(offers) \
            .groupBy("vertex").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        parents = spread.select(F.col("vertex").alias("label"), F.col("label").alias("parent"))
        jumped = spread.join(parents, "label", "left").select(
            "vertex", F.least("label", F.coalesce("parent", "label")).alias("label"), "old").checkpoint()
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("vertex", "label")
    return labels.select("vertex", F.col("label").alias("component"))


def issn_clusters(works: DataFrame, journals: DataFrame) -> DataFrame:
    """Group ISSNs that denote one journal: (``issn``, ``cluster``, ``size``).

    Vertices are trimmed, upper-cased ISSN texts.  A work links its ISSN-L to
    each comma-separated entry of its ISSN list; a directory row links its print
    and electronic ISSNs.  ``cluster`` is the least ISSN of the component.
    """
    def norm(c):
        v = F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
        return F.when(F.length(v) > 0, v)

    w = works.select(norm(F.col("journal_issn_l")).alias("l"),
                     F.explode_outer(F.split(F.col("journal_issns"), ",")).alias("e"))
    w = w.select("l", norm(F.col("e")).alias("e")).distinct()
    d = journals.select(norm(F.col("issn")).alias("l"), norm(F.col("e_issn")).alias("e")).distinct()
    links = w.unionByName(d)
    vertices = links.select(F.col("l").alias("vertex")).unionByName(links.select(F.col("e").alias("vertex"))) \
        .where(F.col("vertex").isNotNull()).distinct()
    edges = links.where(F.col("l").isNotNull() & F.col("e").isNotNull()).select(
        F.col("l").alias("src"), F.col("e").alias("dst")).distinct()
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("vertex").alias("issn"),
                                                 F.col("component").alias("cluster"), "size")
