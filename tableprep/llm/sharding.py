"""Sharding by fixed virtual slots.

Records are hashed into a fixed number of slots.  A slot map, stored in
versions, says which shard holds each slot.  Only the map changes when shards
are added or sizes drift: slots move, records are never hashed anew.

Records with equal content share a slot, so copies stay in one shard.  Content
that makes up more than ``HOT_SHARE`` of a shard's fair size is spread over
all slots by record key; at most ``shards / HOT_SHARE`` contents can be so
large, so their list is small whatever the input.

Null keys and contents hash like any other value; equal rows are placed alike
and each gets its own position.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import window as W

from tableprep.llm.expressions import let
from tableprep.llm.storage import stored, table, work_folder

SLOTS = 4096
HOT_SHARE = 0.5
#: Parts in which the rows of a slot are numbered.
PARTS = 16

MAP_SCHEMA = T.StructType([T.StructField("slot", T.IntegerType()), T.StructField("shard", T.IntegerType())])


def slotted(records: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot`` to records with the columns ``key``, ``size`` and ``content`` (a hash)."""
    contents = records.groupBy("content").agg(F.sum("size").alias("content_size"), F.count("*").alias("copies"))
    total = records.agg(F.sum("size").alias("total"))
    hot = (
        contents.filter("copies > 1")
        .crossJoin(F.broadcast(total))  # one row
        .filter(F.col("content_size") * shards > F.col("total") * HOT_SHARE)
        .select("content", F.lit(True).alias("hot"))
    )
    rows = records.drop("virtual_slot").select(F.struct("*").alias("record"), "key", "content")
    rows = rows.join(F.broadcast(hot), "content", "left")
    by = F.when(F.col("hot"), F.xxhash64("content", "key")).otherwise(F.xxhash64("content"))
    return rows.select("record.*", F.pmod(by, F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_sizes(placed: DataFrame) -> DataFrame:
    """Bytes of each slot in use."""
    return placed.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("size"))


def _deal(slots: Column, loads: Column) -> Column:
    """Give each slot, in the order listed, to the shard with the least so far; loads: what the shards hold."""
    start = F.struct(loads.alias("loads"), F.array().cast("array<struct<slot:int,shard:int>>").alias("placed"))

    def place(done: Column, slot: Column) -> Column:
        least = F.array_position(done["loads"], F.array_min(done["loads"])).cast("int") - 1
        return let(
            least,
            lambda shard: F.struct(
                F.transform(done["loads"], lambda load, i: F.when(i == shard, load + slot["size"]).otherwise(load)).alias("loads"),
                F.concat(done["placed"], F.array(F.struct(slot["slot"].alias("slot"), shard.alias("shard")))).alias("placed"),
            ),
        )

    return F.aggregate(slots, start, place, lambda done: done["placed"])


def assign_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None, slack: float = 0.02) -> DataFrame:
    """Map each slot to a shard so that shard sizes come out nearly equal.

    With a ``current`` map, a slot stays on its shard as long as that shard
    holds no more than the fair size plus ``slack``; only the others move.
    All tables here have one row for each slot.
    """
    if current is None:
        known = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        known = sizes.join(current.filter(F.col("shard") < shards), "slot", "left")
    fair = F.sum("size").over(W.Window.partitionBy()) / shards
    within = W.Window.partitionBy("shard").orderBy(F.desc("size"), "slot")
    known = known.withColumn("fair", fair).withColumn("filled", F.sum("size").over(within))
    stays = F.col("shard").isNotNull() & (F.col("filled") <= F.col("fair") * (1 + slack))
    known = known.withColumn("stays", F.coalesce(stays, F.lit(False)))
    moving = F.filter(F.collect_list(F.when(~F.col("stays"), F.struct(-F.col("size"), "slot", "size"))), lambda s: s.isNotNull())
    loads = [F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == i), F.col("size"))), F.lit(0)) for i in range(shards)]
    dealt = known.agg(F.sort_array(moving).alias("moving"), F.array(*loads).alias("loads"))
    dealt = dealt.select(F.inline(_deal(F.col("moving"), F.col("loads"))))
    return known.filter("stays").select("slot", "shard").unionByName(dealt)


def save_slot_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Store a version of the map; earlier versions stay readable."""
    slot_map.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={version}")


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The stored map: the given version, or the latest."""
    maps = spark.read.schema(T.StructType([*MAP_SCHEMA, T.StructField("version", T.IntegerType())])).parquet(path)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.filter(F.col("version") == version).select("slot", "shard")


def positions(placed: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``position``, gapless from 0 in each shard.

    Rows are numbered in ``PARTS`` parts of their virtual slot, by key, and the
    parts of a shard follow each other.  So no task sorts a whole shard, nor a
    slot that holds a large share of all rows, such as that of the empty texts.
    """
    part = F.pmod(F.xxhash64("key"), F.lit(PARTS)).alias("part")
    counts = placed.groupBy("virtual_slot", part).agg(F.count("*").alias("rows"))
    earlier = W.Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(W.Window.unboundedPreceding, -1)
    starts = counts.join(slot_map.withColumnRenamed("slot", "virtual_slot"), "virtual_slot").select(
        "virtual_slot", "part", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")
    )
    within = W.Window.partitionBy("virtual_slot", "part").orderBy("key", "content")
    rows = placed.drop("shard", "position").select(F.struct("*").alias("record"), "virtual_slot", part, "key", "content")
    numbered = rows.withColumn("number", F.row_number().over(within))
    numbered = numbered.join(F.broadcast(starts), ["virtual_slot", "part"])  # PARTS rows for each slot at most
    return numbered.select("record.*", "shard", (F.col("start") + F.col("number") - 1).alias("position"))


def document_shards(spark: SparkSession, tables: str, shards: int = 8) -> DataFrame:
    """Shard, and position in it, of each document; shards hold nearly equal bytes.

    A document counts the UTF-8 bytes of its text (none for null) plus one.
    """
    text = F.col("text")
    records = stored(
        table(spark, tables, "documents").select(
            F.col("doc_id").alias("key"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
            F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
            F.xxhash64(text).alias("content"),
        ),
        "shard-records",
    )
    placed = slotted(records, shards)
    maps = work_folder(spark, "slot-maps")
    save_slot_map(assign_slots(slot_sizes(placed), shards), maps, 1)
    return positions(placed, read_slot_map(spark, maps)).select(
        F.col("key").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
