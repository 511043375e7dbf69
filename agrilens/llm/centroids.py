"""Clusters of embeddings around centroids, in whole numbers, so that every run gives the same clusters.

Vectors are turned into integers once.  Each round is one aggregation: the centroids are
literal arrays, ``zip_with`` and ``aggregate`` give a vector's distance to each of them,
``array_min`` of (distance, number) picks the nearest, and column sums give the next centroids.
Only the centroids, a few short rows, go through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilens.llm.shared import settle

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3


def clustered(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """Per usable vector ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    A vector is usable if it has ``dimensions`` components, all of them finite numbers; others, and
    null ones, have no row.  Ties go to the centroid with the smaller number, and a centroid that no
    vector is nearest to stays where it is.  With fewer vectors than ``clusters`` each starts a
    centroid.  Rows that repeat an id or a vector count one by one.
    """
    points = settle(_whole_numbers(embeddings, dimensions))
    chosen = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256)
    first = points.select(F.coalesce(chosen, F.lit("~")).alias("hash"), "point").orderBy("hash", "point").limit(clusters)
    centroids = [list(r.point) for r in first.collect()]
    if not centroids:
        return _named(points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [], {})
    for _ in range(rounds):
        centroids = _moved(points, centroids)
    placed = settle(points.select("vec_id", _nearest(centroids).alias("near")).select("vec_id", "near.cluster", "near.distance"))
    inertia = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    return _named(placed, centroids, inertia)


def _whole_numbers(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``point``, the components times ``SCALE``, rounded down."""
    vector = F.col("embedding").cast("array<double>")
    usable = (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    point = F.transform(vector, lambda x: F.floor(x * F.lit(float(SCALE))).cast("long"))
    return embeddings.where(usable).select("vec_id", point.alias("point"))


def _nearest(centroids: Sequence[Sequence[int]]) -> Column:
    """The nearest centroid to ``point`` as a struct of ``distance`` and ``cluster``."""

    def distance(centroid: Sequence[int]) -> Column:
        there = F.lit(list(centroid)).cast("array<bigint>")
        squares = F.zip_with("point", there, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(F.array(*[
        F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)
    ]))


def _moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The centroids after one round: the mean of each one's vectors, rounded down."""
    sums = [F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(len(centroids[0]))]
    near = points.select(_nearest(centroids)["cluster"].alias("cluster"), "point")
    moved = list(centroids)
    for cluster, count, *totals in near.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [total // count for total in totals]
    return moved


def _named(placed: DataFrame, centroids: list[list[int]], inertia: dict[int, int]) -> DataFrame:
    """``placed`` with what is the same for all vectors of a cluster."""
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of_cluster = lambda values, kind: F.get(F.lit(values).cast(f"array<{kind}>") if values else F.array().cast(f"array<{kind}>"), F.col("cluster"))
    return placed.select(
        "vec_id", "cluster", "distance",
        of_cluster([inertia.get(i, 0) for i in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )
