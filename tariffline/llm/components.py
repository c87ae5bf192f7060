"""Connected components of a graph given by its links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffline.session import new_run_dir


def _stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round links every node's neighbours to the smallest of them, first for larger and then for
    smaller neighbours, until every node points straight at its component's smallest. The number of
    rounds grows with the logarithm of the longest path. A node's smallest neighbour is found by a
    partial aggregation, so a node with very many links isn't gathered in one place. Links with a
    null end and links from a node to itself are ignored; no links give no rows.
    """
    links = _stored(links.select("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("l"))
            .select("l.a", "l.b").where("a <> b").distinct())
        after = _stored(small, "links")
        settled = after.join(after.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty()
        if settled and after.groupBy("a").count().where("count > 1").isEmpty():
            links = after
            break
        links = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
