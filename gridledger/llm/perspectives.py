"""Training text from dialogues of several speakers: one rendering for each speaker's point of view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def rotate_perspectives(turns: DataFrame, rows_per_part: int | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Render each dialogue once for every participant, with that speaker as the assistant.

    Other speakers become named users, and system turns stay system turns: they belong to no participant. A turn
    is written as ``<|assistant|>text<|end|>``, ``<|user:NAME|>text<|end|>`` or ``<|system|>text<|end|>``; marks
    inside a text are broken up by a space after ``<``. The mask lists the parts to learn from: the texts of the
    chosen speaker and their end marks, as offsets (in characters, end excluded) into the rendering.

    Returns conv_id, speaker, part, first_turn, rendered and mask. A dialogue is rendered whole, as part 0. With
    ``rows_per_part`` a rendering covers turn numbers part * rows_per_part and on (part -1: turns without a number),
    for dialogues that outgrow a row; later parts then lack the system turn. Turns go by their number, null first,
    then by speaker and text. A null role speaks as
    ``unknown``, null texts are empty, exact repeats of a row are rendered each time. Dialogues with system turns only give no
    rows. Null conversation ids are a conversation of their own. Other columns are not read.
    """
    name = F.coalesce(F.col(role), F.lit("unknown"))
    clean = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    rows = turns.select(
        F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"), clean(name).alias("name"), clean(F.col(text)).alias("body"),
        (F.coalesce(F.floor(F.col(turn) / rows_per_part), F.lit(-1)) if rows_per_part else F.lit(0)).cast("long").alias("part"),
    )
    speakers = rows.where("name <> 'system'").select(F.col("conv").alias("c"), F.col("name").alias("speaker")).distinct()
    seen = rows.join(speakers, rows["conv"].eqNullSafe(speakers["c"])).drop("c")
    own = F.col("name") == F.col("speaker")
    head = F.when(own, "<|assistant|>").when(F.col("name") == "system", "<|system|>").otherwise(F.concat(F.lit("<|user:"), "name", F.lit("|>")))
    order = F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "name", "body", head.alias("head"), own.alias("own"))
    parts = seen.groupBy("conv", "speaker", "part").agg(F.sort_array(F.collect_list(order)).alias("turns"))
    end = F.lit("<|end|>")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def step(state, t):
        first = state["at"] + F.length(t["head"])
        stop = first + F.length(t["body"]) + F.length(end)
        span = F.array(F.struct(first.alias("start"), stop.alias("end")))
        return F.struct(stop.alias("at"), F.when(t["own"], F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    rendered = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], end)), "")
    return parts.select(
        F.col("conv").alias("conv_id"), "speaker", "part", F.col("turns")[0]["turn"].alias("first_turn"), rendered.alias("rendered"), F.aggregate("turns", start, step)["mask"].alias("mask")
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from the point of view of each of its speakers."""
    return rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
