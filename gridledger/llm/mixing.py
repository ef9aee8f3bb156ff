"""Mix sources to target weights by drawing blocks of words, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
DOCS_PER_PART = 50_000


def repeating_weights(docs: DataFrame, weights: list[float], source: str = "source") -> DataFrame:
    """Give the sources of ``docs``, by code point with null last, the given weights in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return docs.select(F.col(source).alias("source")).distinct().select("source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")).alias("weight"))


def source_targets(sized: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """Words to take from each source: ``share`` of all words by weight, at most ``most`` times the source's own.

    What sources at their limit leave over goes to the others by weight. Sorted by the level at which they reach
    their limit, the limited sources come first, so one running sum finds the common level of the rest.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    table = totals.join(weights, totals["source"].eqNullSafe(weights["source"]), "left").select(totals["source"], "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    limit = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("reach").asc_nulls_last(), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    table = table.withColumn("reach", F.when(F.col("weight") > 0, limit / F.col("weight")))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(F.when(F.col("weight") > 0, limit)).over(by_level), F.lit(0.0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_level), F.lit(0.0))
    table = table.withColumn("level", F.when(F.col("weight") > 0, left / heavy))
    level = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level"))).over(everything)["level"]
    target = F.when(F.col("weight") > 0, F.least(limit, F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))).otherwise(0.0)
    return table.select("source", "source_size", target.alias("target"))


def _laid_out(sized: DataFrame) -> DataFrame:
    """Add each document's first word on the line of all words of its source, without one task for a source."""
    n = sized.count()
    parts = max(1, -(-n // DOCS_PER_PART))
    rows = sized.withColumn("part", F.pmod(F.xxhash64("doc_id", "tie"), F.lit(parts)))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "part").agg(F.sum("size").alias("n")).select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "part").orderBy("doc_id", "tie", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = rows.join(starts, rows["source"].eqNullSafe(starts["s"]) & (rows["part"] == starts["p"]))
    return joined.select("doc_id", "tie", "source", "size", (F.col("start") + F.col("inside")).alias("first"))


def _drawn(targets: DataFrame, block: int, slots_per_shard: int, seed: int) -> DataFrame:
    """Blocks that the mix takes: shard, source, block, pass and how many of the block's first words."""
    spark = targets.sparkSession
    whole, size = F.floor(F.col("source_size") / block), F.col("source_size")
    words = F.round("target").cast("long")
    rest = words - F.floor(words / size) * size
    blocks = F.ceil(size / block)
    plan = targets.where("source_size > 0 and round(target) > 0").select(
        "source", whole.alias("whole"), blocks.alias("blocks"), F.floor(words / size).alias("passes"), rest.alias("rest"),
        (F.floor(words / size) * blocks + F.ceil(rest / block)).alias("slots"),
    )
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    plan = plan.withColumn("upto", F.sum("slots").over(by_source)).withColumn("wholes", F.sum("whole").over(by_source))
    plan = plan.withColumn("number", F.row_number().over(by_source))
    total = int(plan.agg(F.max("upto").alias("n")).first()["n"] or 0)
    bounds = [row["upto"] for row in plan.select("upto").orderBy("upto").collect()]  # one for each source
    # every slot of an output shard draws a source by its share of all slots: the counts of a shard are multinomial
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(max(1, total)))
    draws = spark.range(total).select(F.floor(F.col("id") / slots_per_shard).alias("shard"), pick.alias("pick"))
    number = F.size(F.filter(F.lit(bounds or [0]), lambda b: b <= F.col("pick"))) + 1
    counts = draws.select("shard", number.alias("number")).groupBy("shard", "number").count()
    counts = plan.join(counts, "number", "left").withColumn("shard", F.coalesce("shard", F.lit(0))).withColumn("count", F.coalesce("count", F.lit(1)))
    # chance leaves each source a little off its slots; its running count is scaled so that it ends on them
    of_source = Window.partitionBy("number")
    running = F.sum("count").over(of_source.orderBy("shard"))
    scaled = lambda n: F.round(n * F.col("slots") / F.sum("count").over(of_source)).cast("long")
    counts = counts.withColumn("from", scaled(running - F.col("count"))).withColumn("to", scaled(running))
    slots = counts.where(F.col("to") > F.col("from")).withColumn("slot", F.explode(F.sequence("from", F.col("to") - 1)))
    slots = slots.withColumn("pass", F.floor(F.col("slot") / F.col("blocks"))).withColumn("index", F.pmod("slot", "blocks"))
    taken = F.when(F.col("pass") < F.col("passes"), F.lit(block)).otherwise(F.least(F.lit(block), F.col("rest") - F.col("index") * block))
    slots = slots.withColumn("taken", taken.cast("long")).join(_shuffled(plan, seed), ["number", "index"], "left")
    # the short last block of a source has no place in the order: it comes last
    return slots.select("shard", "source", "pass", F.coalesce("block", "index").alias("block"), "taken")


def _shuffled(plan: DataFrame, seed: int) -> DataFrame:
    """A pseudorandom order of each source's whole blocks: number, index, block.

    Blocks are ranked by a hash, in parts of the hash's range, so that a large source is not ranked by one task.
    """
    ends = [row["wholes"] for row in plan.select("wholes").orderBy("number").collect()] or [0]
    parts = F.lit(max(1, -(-ends[-1] // DOCS_PER_PART)))
    number = F.size(F.filter(F.lit(ends), lambda end: end <= F.col("id"))) + 1
    rows = plan.sparkSession.range(ends[-1]).withColumn("number", number)
    rows = rows.select("number", (F.col("id") - F.element_at(F.lit([0, *ends]), F.col("number"))).alias("block"))
    rows = rows.withColumn("key", F.xxhash64(F.lit(seed), "number", "block")).withColumn("part", F.pmod("key", parts))
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("number", "part").count().select("number", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("number", "part").orderBy("key", "block"))
    return rows.withColumn("inside", inside - 1).join(starts, ["number", "part"]).select("number", (F.col("start") + F.col("inside")).alias("index"), "block")


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, block: int = 512, slots_per_shard: int = 4096, seed: int = 17,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """The word ranges that a mix of ``share`` times all words takes from each document.

    The words of each source are laid on a line and cut into blocks of ``block`` words. Every output shard draws
    a multinomial count of blocks for each source; the blocks themselves follow from a pseudorandom order of the
    source's blocks, so a source's blocks are all used once before any is used again. ``weights`` has the columns
    source and weight.

    Returns a row for each document: doc_id, tie (hash of the text), source, size, source_size, target and pieces,
    an array of shard, pass, first word (from 0) and words. Null and empty texts have size 0 and no pieces. Null
    is a source of its own; a source without a weight gets none. Equal rows are each a document of their own.
    Other columns are not read. The same input gives the same mix.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("tie"), F.col(source).alias("source"), words.alias("size"))
    sized = sized.transform(written)
    targets = source_targets(sized, weights, share, most).transform(written)
    drawn = _drawn(targets, block, slots_per_shard, seed)
    rows = _laid_out(sized).withColumn("row", F.struct("doc_id", "tie", "size", "first"))
    end = F.col("first") + F.col("size") - 1
    touched = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("first") / block), F.floor(end / block)))
    parts = rows.select("row", F.col("source").alias("s"), F.explode_outer(touched).alias("b"))
    joined = parts.join(drawn, parts["s"].eqNullSafe(drawn["source"]) & (parts["b"] == drawn["block"]), "left")
    start = F.greatest(F.col("row.first"), F.col("b") * block)
    stop = F.least(F.col("row.first") + F.col("row.size"), F.col("b") * block + F.col("taken"))
    piece = F.when(F.col("taken").isNotNull() & (stop > start), F.struct("shard", "pass", (start - F.col("row.first")).alias("first"), (stop - start).alias("words")))
    out = joined.groupBy("row", "s").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    out = out.join(targets, out["s"].eqNullSafe(targets["source"]))
    return out.select("row.doc_id", "row.tie", "source", "row.size", "source_size", "target", "pieces")


def mixed_texts(docs: DataFrame, mix: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` as the mix takes them, once for each pass over their source.

    A document taken whole keeps its text as it is; else its text is the taken words, joined by single spaces.
    ``mix`` is the result of ``mix_sources`` for the same rows. Equal rows are matched one to one.
    """
    copy = lambda *order: F.row_number().over(Window.partitionBy("__id", "__tie").orderBy(*order))
    rows = docs.withColumns({"__id": F.col(doc_id), "__tie": F.xxhash64(text)}).withColumn("__copy", copy("__tie"))
    passes = F.array_distinct(F.transform("__pieces", lambda p: p["pass"]))
    own = mix.select(F.col("doc_id").alias("__id"), F.col("tie").alias("__tie"), F.col("size").alias("__size"), F.col("pieces").alias("__pieces"))
    own = own.withColumn("__own_copy", copy("__pieces")).withColumnsRenamed({"__id": "__own_id", "__tie": "__own_tie"})
    joined = rows.join(own, F.col("__id").eqNullSafe(F.col("__own_id")) & F.expr("__tie = __own_tie and __copy = __own_copy")).withColumn("__pass", F.explode(passes))
    mine = F.filter("__pieces", lambda p: p["pass"] == F.col("__pass"))
    count = F.aggregate(mine, F.lit(0).cast("long"), lambda n, p: n + p["words"])
    words = F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))
    order = F.array_sort(F.transform(mine, lambda p: F.struct(p["first"].alias("first"), p["words"].alias("words"))))
    taken = F.transform(order, lambda p: F.array_join(F.slice(words, (p["first"] + 1).cast("int"), p["words"].cast("int")), " "))
    whole = F.when(count == F.col("__size"), F.col(text)).otherwise(F.array_join(taken, " "))
    return joined.select(*[whole.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def written(table: DataFrame) -> DataFrame:
    """The table read back from the shared checkpoint folder, so that later steps don't read the texts again."""
    checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150% of all words takes from each document, with weights 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = mix_sources(docs, repeating_weights(docs, [5, 2, 1]))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"])
    return out.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
