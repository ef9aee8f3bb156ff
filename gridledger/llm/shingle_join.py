"""Near-duplicate texts by a grouped prefix join over word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import blocks as B
from gridledger.llm import words as W
from gridledger.llm.components import components
from gridledger.llm.mixing import written

SETS = "id long, size long, node long, prefix array<long>, shift int, tokens binary"


class _Block:
    """The distinct shingles of each text of a block."""

    def __init__(self, table: pa.Table, length: int):
        self.table, _ = B.ordered(table)
        data, offsets = W.flat_texts(self.table["text"])
        data = W.LOWER[data]
        starts, ends, firsts = W.word_bounds(data, offsets)
        units = W.word_hashes(data, starts, ends)
        at = np.flatnonzero(W.whole_windows(firsts, length, len(units)))
        hashes, owner = W.window_hashes(units, length)[at], np.searchsorted(firsts, at, side="right") - 1
        count = np.diff(firsts)
        for n in range(1, length):  # short texts: all words as one shingle
            short = np.flatnonzero(count == n)
            whole = np.full(len(short), n, np.uint64)
            for k in range(n):
                whole = W.pair(whole, units[firsts[short] + k])
            hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
        _, first = np.unique(W.pair(hashes, owner.astype(np.uint64)), return_index=True)
        first = first[np.argsort(owner[first], kind="stable")]
        self.hashes, self.owner = hashes[first], owner[first]
        self.bounds = np.searchsorted(self.owner, np.arange(len(count) + 1))


def _rarity(table: pa.Table) -> pa.Table:
    """For each hash sent to a bucket a code that grows with the number of blocks that hold it; 0 for one block."""
    blobs = table["hashes"].to_pylist()
    values = np.frombuffer(b"".join(blobs), np.uint32)
    order = np.argsort(values)
    first = np.flatnonzero(np.concatenate([[True], values[order[1:]] != values[order[:-1]]]))
    count = np.diff(np.append(first, len(values)))
    codes = np.zeros(len(values), np.uint8)
    codes[order] = np.repeat(np.minimum(255, np.ceil(8 * np.log2(count))).astype(np.uint8), count)
    ends = np.cumsum([len(b) // 4 for b in blobs])
    bits = [codes[e - len(b) // 4 : e].tobytes() for e, b in zip(ends, blobs, strict=True)]
    return pa.table({"block": table["block"], "level": table["level"], "bucket": table["bucket"], "bits": pa.array(bits, pa.binary())})


def shingle_sets(docs: DataFrame, doc_id: str, text: str, length: int, percent: int, block_bytes: int) -> DataFrame:
    """Each text's set size, and for those that can have a partner the set and its prefix.

    Shingles are ordered from rare to common. Two sets similar enough share one of the first ``size - ceil(size *
    percent / 100) + 1`` shingles of each. Shingles that no other text holds come first and can't be shared, so a
    text with that many of them has no partner and is done.
    """
    n = B.count_blocks(docs, text, block_bytes)
    texts = B.in_blocks(docs, doc_id, text, n)

    def send(key: int, table: pa.Table, answers: pa.Table | None) -> pa.Table:
        return B.send(key, 1, n, np.unique(_Block(table, length).hashes), narrow=True)

    def sets(key: int, table: pa.Table, answers: pa.Table | None) -> pa.Table:
        block = _Block(table, length)
        distinct, which = np.unique(block.hashes, return_inverse=True)
        code = B.bits_of(answers, 1, distinct, n, codes=True)[which]
        alone = (code == 0) & (np.bincount(which, minlength=len(distinct)) == 1)[which]
        out = {k: [] for k in ("size", "node", "prefix", "shift", "tokens")}
        single = np.concatenate([[0], np.cumsum(alone)])
        for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True):
            size, unique = b - a, int(single[b] - single[a])
            prefix = size + (-size * percent) // 100 + 1
            node = tokens = shared = None
            if size and unique < prefix:
                own = block.hashes[a:b]
                node = int((W.mix(own).sum() ^ np.bitwise_xor.reduce(W.mix(own + np.uint64(9)))).astype(np.int64))
                rest = np.flatnonzero(~alone[a:b])
                order = np.lexsort((own[rest], code[a:b][rest]))[: prefix - unique]
                shared = own[rest[order]].astype(np.int64)
                tokens = np.sort(own.astype(np.uint32)).tobytes()
            for k, v in (("size", int(size)), ("node", node), ("prefix", shared), ("shift", unique), ("tokens", tokens)):
                out[k].append(v)
        kinds = {"size": pa.int64(), "node": pa.int64(), "prefix": pa.list_(pa.int64()), "shift": pa.int32(), "tokens": pa.binary()}
        return pa.table({"id": block.table["id"]} | {k: pa.array(v, kinds[k]) for k, v in out.items()})

    answers = B.ask(texts, None, send, B.SENT).groupBy("bucket").applyInArrow(_rarity, B.ANSWER)
    return written(B.ask(texts, answers, sets, SETS))


def _linked(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose sets are similar enough."""

    def verify(batches):
        for batch in batches:
            a, b = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            hit = np.zeros(len(a), dtype=bool)
            for i, (x, y) in enumerate(zip(a, b, strict=True)):
                both = np.concatenate([np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                hit[i] = 100 * common >= percent * (len(both) - common)
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(hit)) for c in batch.columns[:2]], names=["a", "b"])

    left = nodes.select(F.col("node").alias("a"), F.col("tokens").alias("x"))
    right = nodes.select(F.col("node").alias("b"), F.col("tokens").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 4, percent: int = 85, block_bytes: int = 8 << 20
) -> DataFrame:
    """Link texts whose sets of word shingles have a Jaccard similarity of ``percent`` or more; give components.

    Words are compared with A to Z in lower case. A text with fewer than ``length`` words is one shingle. Texts
    with equal sets are one node; nodes with equal size and prefix are one group. Groups that share a prefix
    shingle are candidates. Each node is first verified against one hub, the least edited of the groups it shares
    most with; only nodes that are then still in different components are compared pair by pair, so a large group
    of near copies costs one comparison for each copy.

    Returns doc_id, n_shingles and component_id, the smallest id reachable. Null and empty texts have no shingles
    and stand alone. Rows that repeat an id are compared each and share a component only if linked; null ids take
    part, and count as smallest only where all ids of a component are null. Other columns are not read.
    """
    sets = shingle_sets(docs, doc_id, text, length, percent, block_bytes)
    open_ = sets.where("node is not null")
    group = F.xxhash64("size", "prefix")
    nodes = written(open_.select("node", "size", "prefix", "shift", "tokens", group.alias("group")).dropDuplicates(["node"]))
    groups = nodes.groupBy("group").agg(F.min("node").alias("head"), F.min_by(F.struct("size", "prefix", "shift"), "node").alias("g"))
    postings = written(groups.select("group", "head", "g.size", F.posexplode("g.prefix").alias("place", "token"), "g.shift").withColumn("place", F.col("place") + F.col("shift")).drop("shift"))
    # the fewer rarer shingles come before a shared one, the nearer is the text to what its copies have in common
    nearest = F.struct((F.col("place") / F.col("size")).alias("share"), "head", "group")
    hubs = postings.groupBy("token").agg(F.min(nearest).alias("hub"), F.count("*").alias("n")).where("n > 1")
    votes = postings.join(hubs, "token").where("hub.group <> group").groupBy("group", F.col("hub.head").alias("b")).count()
    best = votes.groupBy("group").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("b"))
    members = nodes.select(F.col("node").alias("a"), "group")
    stars = members.join(best, "group").select("a", "b").union(members.join(groups, "group").select("a", F.col("head").alias("b")))
    links = written(_linked(stars.where("a <> b").distinct(), nodes, percent))
    found = components(links)
    links = links.union(_linked(_apart(postings, nodes, found, percent), nodes, percent))
    found = components(written(links))
    labels = open_.select("id", "node").join(found, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    known = labels.select("node", "label").distinct().join(least, "label").select("node", "component_id")
    return sets.join(known, "node", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def _apart(postings: DataFrame, nodes: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of nodes that are in different components so far."""
    label = F.coalesce("label", "node")
    labelled = nodes.select("node", "group").join(found, "node", "left").select("node", "group", label.alias("label"))
    # a group of one component only needs to be looked at as a whole
    held = labelled.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    rows = postings.join(held, "group")
    mixed = rows.groupBy("token").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l <> h").select("token")
    rows = written(rows.join(mixed, "token").select("token", "group", "size", "place", "low", "high"))
    a, b = (rows.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("group", "size", "place", "low", "high")]) for side in "ab")
    most = 1 + F.least(F.col("size_a") - F.col("place_a") - 1, F.col("size_b") - F.col("place_b") - 1)
    both = F.col("size_a") + F.col("size_b")
    differ = F.expr("low_a <> high_a or low_b <> high_b or low_a <> low_b")
    pairs = a.join(b, "token").where(F.expr("group_a <= group_b") & differ & (most * (100 + percent) >= both * percent))
    pairs = pairs.select("group_a", "group_b").distinct()
    x = labelled.select(F.col("group").alias("group_a"), F.col("node").alias("a"), F.col("label").alias("x"))
    y = labelled.select(F.col("group").alias("group_b"), F.col("node").alias("b"), F.col("label").alias("y"))
    return pairs.join(x, "group_a").join(y, "group_b").where("x <> y").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, for sets of four-word shingles at 85% similarity."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
