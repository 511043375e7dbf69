"""Small steps that the operators of this package share on the Spark side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.sources import tables

BROADCAST_VALUES = 8_000_000


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table below the shared checkpoint folder and read it from there.

    Later steps then neither compute it again nor depend on the executors that made it, and
    Spark reads a table of many small files with few tasks.
    """
    path = tables.new_work_dir(df.sparkSession, "settled")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(df: DataFrame, other: DataFrame, on: str, how: str, values: str | None = None) -> DataFrame:
    """Join a settled ``other``; broadcast it only if it proves small, else let Spark shuffle.

    Its size is its rows plus the entries of the array column ``values``.
    """
    size = F.lit(1) if values is None else 1 + F.size(values)
    small = (other.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_VALUES
    return df.join(F.broadcast(other) if small else other, on, how)


def components(edges: DataFrame) -> DataFrame:
    """The connected components of ``edges`` (a, b), as rows (node, root) with the least node as root.

    Nodes are re-linked to the least neighbour they know, first over larger and then
    over smaller neighbours, until every component is a star; the number of turns
    grows with the logarithm of the longest path.  Nodes without edges have no row.
    """
    stars = settle(_down(edges))
    before = None
    while (now := _mark(stars)) != before:
        before = now
        both = stars.union(stars.select("b", "a")).toDF("a", "b")
        stars = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = _to_least(_down(stars))
        stars = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = settle(_down(stars))
    roots = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    ends = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.distinct()


def _to_least(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def _mark(edges: DataFrame) -> tuple:
    """A count and a checksum that change when the set of edges does."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def bounded_sample(df: DataFrame, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` rows of ``df`` (for each value of ``by``), or all if there are fewer.

    Rows are chosen by a hash of ``doc_id``, so the same rows give the same sample.
    """
    keys = [by] if by else []
    counts = df.groupBy(*keys).agg(F.count("*").alias("__count"))
    joined = df.join(counts, by) if by else df.join(F.broadcast(counts))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return joined.where(chance * F.col("__count") < most).select(*df.columns)
