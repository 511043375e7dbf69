"""Assign documents to shards by descending a tree of regions, racks and shards.

At each level every child draws a number from the document's id and the child's name,
scaled by its weight, and the lowest draw wins.  A draw depends on nothing but the child's
own weight, so a change of weights moves documents only to or from the children that
changed.  A new shard opens a region of its own: all other weights stay, and it takes
documents only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Region -> rack -> weight of each shard.
Tree = dict[int, dict[int, dict[int, float]]]

BLOCK_ROWS = 1_000_000


def even_tree(regions: int = 4, racks: int = 2, shards: int = 2) -> Tree:
    """A tree of equal shards, numbered from 0."""
    number = iter(range(regions * racks * shards))
    return {r: {k: {next(number): 1.0 for _ in range(shards)} for k in range(racks)} for r in range(regions)}


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {1 + max(tree): {0: {shard: weight}}}


def shard_of(doc_id: Column, tree: Tree) -> Column:
    """The shard of a document, decided by its id and the tree alone. Rows without an id share one shard."""
    below: dict[str, dict[str, float]] = {"": {}}
    for region, racks in tree.items():
        below[""][f"{region}"] = sum(sum(shards.values()) for shards in racks.values())
        below[f"{region}"] = {f"{region}/{rack}": sum(shards.values()) for rack, shards in racks.items()}
        for rack, shards in racks.items():
            below[f"{region}/{rack}"] = {f"{region}/{rack}/{shard}": weight for shard, weight in shards.items()}
    children = F.create_map(*(
        part
        for node, weights in below.items()
        for part in (F.lit(node), F.array(*(F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in weights.items())))
    ))

    def draw(child: Column) -> Column:
        chance = (F.pmod(F.xxhash64(doc_id, child["name"]), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct((-F.log(chance) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(children[node], draw))["name"]
    return F.substring_index(node, "/", -1).cast("int")


def sharded(documents: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Per row ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus one (a null text has no bytes), ``slot`` numbers
    the rows of a shard from 0 without gaps, and ``grown_shard`` is the shard if there were
    one more.  Rows that repeat a ``doc_id`` go to the same shard, each with its own slot.
    """
    tree = tree or even_tree()
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    doc_id = F.col("doc_id")
    placed = sized.withColumns({"shard": shard_of(doc_id, tree), "grown_shard": shard_of(doc_id, with_new_shard(tree))})
    # A shard may hold any number of rows. It is numbered in blocks of bounded size,
    # each starting where the blocks before it end.
    blocks = documents.count() // BLOCK_ROWS + 1
    block = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(blocks))
    placed = placed.withColumn("block", block)
    sizes = placed.groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("within", within).join(starts, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot"), "grown_shard"
    )
