"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerscope.session import written_once


def _settled(edges: DataFrame) -> bool:
    """Whether every u has one v, which is no u itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("up")),
                                          F.struct(F.col("v").alias("id"), F.lit(0).alias("up")))).alias("e"))
    per_id = ends.groupBy("e.id").agg(F.sum("e.up").alias("ups"), F.min("e.up").alias("least"))
    return per_id.agg(F.count_if((F.col("ups") > 1) | ((F.col("ups") == 1) & (F.col("least") == 0)))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has columns a and b (never null), in any order and repeated at
    will. Returns id and component for every id that is not its component's
    smallest. Alternates two steps until every id hangs on its component's
    smallest: every id hands its larger neighbours, then its smaller ones, to
    the smallest id it knows. Rows stay linear in the links, and the number of
    steps grows with the logarithm of the longest chain.
    """
    edges = written_once(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .distinct(), "components")
    while not _settled(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy(F.col("u").alias("id")).agg(F.least(F.first("u"), F.min("v")).alias("low"))
        larger = (both.where("v > u").join(least, F.col("u") == F.col("id"))
                  .select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v").distinct())
        least = larger.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("low"))
        edges = written_once(
            larger.join(least, F.col("u") == F.col("id"))
            .select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"),
                                                                                      F.col("low").alias("v"))))
                    .alias("e")).select("e.u", "e.v").where("u <> v").distinct(), "components")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
