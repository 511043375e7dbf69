"""Session settings the jobs are designed for.

``configure(builder)`` applies them to a ``SparkSession.Builder``; every
setting is a plain Spark configuration, so a cluster may override any of
them in its own defaults.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Times without a zone are parsed and printed as written; zoned times are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Bad casts and overflows fail instead of silently becoming NULL.
    "spark.sql.ansi.enabled": "true",
    # Adaptive execution: coalesce small shuffle partitions, split skewed
    # join partitions and rebalanced writes, and turn joins into broadcasts
    # only from measured runtime sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Reruns of partitioned writes replace only the partitions they write.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpointed intermediates (edge tables, price summaries) are removed
    # once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Arrow batches for the few Python steps (fetching, publishing).
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """Apply the recommended settings (and ``overrides``) to ``builder``."""
    for key, value in {**RECOMMENDED, **overrides}.items():
        builder = builder.config(key, value)
    return builder
