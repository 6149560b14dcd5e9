"""Split a table into shards of near equal bytes by sampled splitters.

Keys are sampled in proportion to their rows' sizes, quantiles of the sample cut
the key space into many ranges, and ranges that turn out overfull are subdivided.
Running sums inside the ranges and the ranges' exact totals then give every row
its place in the whole table, and from that its shard and its slot there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.session import new_path
from relkit.sources.store import write_and_read

SAMPLES_PER_RANGE = 50


def range_of(key: Column, splitters: list[int], width: int = 32) -> Column:
    """How many splitters are at or below ``key``, looked up in two levels."""
    if not splitters:
        return F.lit(0)
    runs = [splitters[i:i + width] for i in range(0, len(splitters), width)]
    below = lambda values: F.size(F.filter(values, lambda s: s <= key))
    longs = lambda values: F.array(*[F.lit(int(v)).cast("long") for v in values])
    run = F.greatest(below(longs([r[0] for r in runs])), F.lit(1))
    return (run - 1) * width + below(F.element_at(F.array(*map(longs, runs)), run))


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int = 8, ranges: int | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of docs (doc_id long, text).

    size is the text's UTF-8 bytes plus 1 (null text: 1); the shards' sizes differ by
    no more than the largest row.  Slots count from 0 in each shard without gaps.
    Further columns are ignored.  Rows that repeat a doc_id, even very many, are
    spread over several parts of their range.  Null doc_ids come first."""
    ranges = ranges or max(64, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    text = F.coalesce("text", F.lit(""))
    rows = write_and_read(spark, docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.coalesce(F.col("doc_id"), F.lit(-2**63)).alias("key"), F.monotonically_increasing_id().alias("row")), "row-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 1

    chance = F.col("size") * (SAMPLES_PER_RANGE * ranges / total)
    drawn = F.pmod(F.xxhash64("key", "row"), F.lit(2**40)) / 2**40
    cuts = [i / ranges for i in range(1, ranges)]
    quantiles = rows.where(drawn < chance).agg(F.percentile_approx("key", cuts, 20 * ranges)).first()[0]
    splitters = sorted(set(quantiles or []))

    ranged = rows.withColumn("range", range_of(F.col("key"), splitters))
    parts = ranged.groupBy("range").agg(F.ceil(F.sum("size") * ranges / total / 2).alias("parts"))
    placed = (ranged.join(F.broadcast(parts), "range")  # one row per range
              .withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts"))))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("range", "part").agg(F.sum("size").alias("s"), F.count("*").alias("n"))
               .select("range", "part", F.coalesce(F.sum("s").over(before), F.lit(0)).alias("size_before"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("range", "part").orderBy("key", "row")
    middle = F.col("size_before") + F.sum("size").over(inside) - F.col("size") / 2
    numbered = write_and_read(spark, placed.join(F.broadcast(offsets), ["range", "part"]).select(
        "doc_id", "size", "text_crc32", (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
        F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard")), "shard-places")
    firsts = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return (numbered.join(F.broadcast(firsts), "shard")  # one row per shard
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")))


def write_shards(spark: SparkSession, docs: DataFrame, shards: int = 8) -> str:
    """Write docs (unique doc_id) to a fresh folder with one subfolder per shard; returns its path."""
    path = new_path(spark, "shards")
    places = assign_shards(spark, docs, shards).select("doc_id", "shard")
    docs.drop("shard").join(places, "doc_id").write.partitionBy("shard").parquet(path)
    return path
