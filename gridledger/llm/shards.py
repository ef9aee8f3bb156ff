"""Shards of bounded size by extendible hashing, with DataFrame functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPARE_BITS = 4  # directory bits beyond what evenly spread rows would need
BITS = 64


def _prefix(hash_: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits of a 64-bit hash, as text of 0 and 1."""
    bits = F.lpad(F.conv(F.hex(hash_), 16, 2), BITS, "0")
    return F.substring(bits, 1, depth) if isinstance(depth, int) else bits.substr(F.lit(1), depth)


def assign_shards(docs: DataFrame, keys: list[str], max_bytes: int, text: str = "text") -> DataFrame:
    """Add shard (hash-prefix bits), shard_bytes and row_bytes to every row.

    All rows start in one bucket. A bucket of more than ``max_bytes`` of text is split on the next bit of the
    hash of ``keys``, and only such buckets are, so that shards have prefixes of different lengths. The
    directory maps every prefix of its own depth to the shard that covers it. Where rows crowd under one prefix
    beyond that depth, a further directory is built for those rows alone.

    Rows whose keys are all equal share a hash and stay together, so a shard exceeds the limit only if such rows
    alone do. Null keys hash like a value of their own; null texts count as no bytes. An empty table gives an
    empty result. The added columns replace columns of the same names.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    kept = [c for c in docs.columns if c not in ("shard", "shard_bytes", "row_bytes")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.xxhash64(*[F.col(f"`{k}`") for k in keys]).alias("__hash"), F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).cast("long").alias("row_bytes"))
    sizes = rows.select("__hash", "row_bytes")
    total = sizes.agg(F.sum("row_bytes").alias("n")).first()["n"] or 0
    depth = min(BITS, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + SPARE_BITS)
    out, start, tables = rows, 0, []
    while True:
        table = _directory(sizes, start, depth, max_bytes)
        crowded = table.where("crowded").select("cell")
        more = depth < BITS and not crowded.isEmpty()
        tables.append((depth, table.where("not crowded") if more else table))
        if not more:
            break
        sizes = sizes.withColumn("cell", _prefix(F.col("__hash"), depth)).join(crowded, "cell", "left_semi").drop("cell")
        start, depth = depth, min(BITS, depth + 8)
    for i, (depth, table) in enumerate(tables):
        found = table.select(F.col("cell").alias(f"__cell{i}"), F.struct("shard", "shard_bytes").alias(f"__shard{i}"))
        out = out.withColumn(f"__cell{i}", _prefix(F.col("__hash"), depth)).join(found, f"__cell{i}", "left")
    shard = F.coalesce(*[F.col(f"__shard{i}") for i in range(len(tables))])
    return out.select(*[F.col(f"`{c}`") for c in kept], "row_bytes", shard["shard"].alias("shard"), shard["shard_bytes"].alias("shard_bytes"))


def _directory(sizes: DataFrame, start: int, depth: int, max_bytes: int) -> DataFrame:
    """For each hash prefix of ``depth`` bits, the shortest prefix of ``start`` bits or more whose bucket fits."""
    cells = sizes.groupBy(_prefix(F.col("__hash"), depth).alias("cell")).agg(
        F.sum("row_bytes").alias("bytes"), F.min("__hash").alias("low"), F.max("__hash").alias("high")
    )
    levels = cells.select("cell", "bytes", "low", "high", F.explode(F.sequence(F.lit(start), F.lit(depth))).alias("bits"))
    buckets = (
        levels.groupBy("bits", F.col("cell").substr(F.lit(1), F.col("bits")).alias("shard"))
        .agg(F.sum("bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
        .withColumn("fits", (F.col("shard_bytes") <= max_bytes) | (F.col("low") == F.col("high")))
        .where(F.col("fits") | (F.col("bits") == depth))
    )
    found = levels.select("cell", "bits", F.col("cell").substr(F.lit(1), F.col("bits")).alias("shard")).join(buckets, ["bits", "shard"])
    best = found.groupBy("cell").agg(F.min_by(F.struct("shard", "shard_bytes", "fits"), "bits").alias("best"))
    return best.select("cell", "best.shard", "best.shard_bytes", (~F.col("best.fits")).alias("crowded"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard; every shard is written by one task and so is one file."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, for shards of at most 64 MB of text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, ["doc_id", "text"], 64 << 20).select("doc_id", "row_bytes", "shard", "shard_bytes")
