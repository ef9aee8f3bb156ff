"""From raw documents to training shards: quality, near duplicates, benchmark leaks, source mix, shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.latent_leaks import find_leaks
from gridledger.llm.mixing import mix_sources, mixed_texts, repeating_weights
from gridledger.llm.rules import score_quality
from gridledger.llm.shards import assign_shards
from gridledger.llm.shingle_join import near_duplicates
from gridledger.session import work_dir

SHARD_BYTES = 64 << 20


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the rules learned from ``labels`` score as poor."""
    poor = score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")).where("predicted = 0")
    return docs.join(poor, "doc_id", "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one of the smallest id, of each group with 80% of its five-word shingles in common."""
    copies = near_duplicates(docs, length=5, percent=80).where("doc_id <> component_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``; another text under the same id, or without one, stays."""
    rows = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    leaks = find_leaks(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), doc_id="_row_key")
    return rows.join(leaks.select(F.col("doc_id").alias("_row_key")).distinct(), "_row_key", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take 150% of all words, sources weighing 5, 2 and 1 in turn; n_chars is that of the text taken."""
    out = mixed_texts(docs, mix_sources(docs, repeating_weights(docs, [5, 2, 1])))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document; no shard holds more than 64 MB of text."""
    return assign_shards(docs, ["doc_id", "text"], SHARD_BYTES)


STAGES = [("quality", keep_quality), ("near duplicates", keep_one_of_each), ("benchmark leaks", drop_leaks), ("source mix", mix), ("shards", shard)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``; each stage's result is written to the shared folder."""
    docs, place = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{i}")
        docs = spark.read.parquet(f"{place}/{i}")
    return docs
