"""Texts dealt into blocks of bounded size, and hashes compared between blocks.

Operators that look for repeated passages hash them inside each block, send every distinct hash once per block
to the bucket that owns its value, and get one bit per hash back. A passage that a third of all texts share thus
costs one hash per block, however many texts hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT = "bucket int, block int, level int, hashes binary, ids binary"
ANSWER = "block int, level int, bucket int, bits binary"
SENT_ARROW = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("level", pa.int32()), ("hashes", pa.binary()), ("ids", pa.binary())])
ANSWER_ARROW = pa.schema([("block", pa.int32()), ("level", pa.int32()), ("bucket", pa.int32()), ("bits", pa.binary())])
NO_ID = np.iinfo(np.int64).min


def count_blocks(docs: DataFrame, text: str, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` hold all texts."""
    total = docs.agg(F.sum(F.octet_length(F.col(text))).alias("n")).first()["n"] or 0
    return max(1, -(-int(total) // block_bytes))


def in_blocks(docs: DataFrame, doc_id: str, text: str, blocks: int) -> DataFrame:
    """Columns block, id and text; rows of one id share a block."""
    return docs.select(
        F.pmod(F.xxhash64(F.col(doc_id)), F.lit(blocks)).cast("int").alias("block"),
        F.col(doc_id).cast("long").alias("id"),
        F.col(text).cast("string").alias("text"),
    )


def ordered(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A block's rows by id (null first), then text; and the ids with null as the smallest number."""
    ids = table["id"].fill_null(NO_ID)
    table = table.select(["id", "text"]).append_column("key", ids)
    table = table.sort_by([("key", "ascending"), ("text", "ascending")]).combine_chunks()
    return table, table["key"].to_numpy()


def send(block: int, level: int, buckets: int, hashes: np.ndarray, ids: np.ndarray | None = None, narrow: bool = False) -> pa.Table:
    """Distinct hashes of a block, dealt to buckets by their high bits. ``narrow`` keeps only the low four bytes."""
    to, order, bounds = dealt(hashes, buckets)
    values = hashes[order].astype(np.uint32 if narrow else np.uint64)
    keys = None if ids is None else ids[order]
    rows = [(int(b), x, y) for b, x, y in zip(to, bounds[:-1], bounds[1:], strict=True)]
    return pa.table(
        {
            "bucket": pa.array([b for b, _, _ in rows], pa.int32()),
            "block": pa.array([block] * len(rows), pa.int32()),
            "level": pa.array([level] * len(rows), pa.int32()),
            "hashes": pa.array([values[x:y].tobytes() for _, x, y in rows], pa.binary()),
            "ids": pa.array([None if keys is None else keys[x:y].tobytes() for _, x, y in rows], pa.binary()),
        },
        schema=SENT_ARROW,
    )


def dealt(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets that get any hash, the order that puts hashes of a bucket together, and the bounds of each."""
    to = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.argsort(to.astype(np.uint16 if buckets < 65536 else np.uint32), kind="stable")
    found, first = np.unique(to[order], return_index=True)
    return found, order, np.append(first, len(hashes))


def answer(table: pa.Table) -> pa.Table:
    """For each hash sent to a bucket, one bit for its block.

    With ids, the bit says that another block holds the hash under a smaller id. Without, it says that another
    block holds it too.
    """
    out = []
    levels = table["level"].to_numpy()
    for level in np.unique(levels):
        part = table.filter(pa.array(levels == level))
        blobs, ids = part["hashes"].to_pylist(), part["ids"].to_pylist()
        kind = np.uint64 if ids[0] is not None else np.uint32
        hashes = np.frombuffer(b"".join(blobs), dtype=kind)
        lengths = np.array([len(b) for b in blobs]) // kind().itemsize
        if ids[0] is None:
            bit = shared(hashes)
        else:
            bit = later(hashes, np.frombuffer(b"".join(ids), dtype=np.int64))
        ends = np.cumsum(lengths)
        bits = [np.packbits(bit[e - n : e]).tobytes() for e, n in zip(ends, lengths, strict=True)]
        out.append(pa.table({"block": part["block"], "level": part["level"], "bucket": part["bucket"], "bits": pa.array(bits, pa.binary())}, schema=ANSWER_ARROW))
    return pa.concat_tables(out)


def shared(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    equal = values[order[1:]] == values[order[:-1]]
    out = np.zeros(len(values), dtype=bool)
    out[order[1:][equal]] = True
    out[order[:-1][equal]] = True
    return out


def later(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each value also occurs under a smaller id."""
    order = np.argsort(values)
    values, ids = values[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    least = np.repeat(np.minimum.reduceat(ids, first), np.diff(np.append(first, len(values))))
    out = np.zeros(len(values), dtype=bool)
    out[order] = ids > least
    return out


def bits_of(answers: pa.Table, level: int, hashes: np.ndarray, buckets: int, codes: bool = False) -> np.ndarray:
    """The answers of one level, in the order of the hashes that the block had sent: bits, or ``codes`` of a byte each."""
    out = np.zeros(len(hashes), dtype=np.uint8 if codes else bool)
    if not len(hashes):
        return out
    to, order, bounds = dealt(hashes, buckets)
    mine = answers.filter(pa.array(answers["level"].to_numpy() == level))
    bits = dict(zip(mine["bucket"].to_pylist(), mine["bits"].to_pylist(), strict=True))
    for bucket, x, y in zip(to, bounds[:-1], bounds[1:], strict=True):
        blob = np.frombuffer(bits[int(bucket)], np.uint8)
        out[order[x:y]] = blob if codes else np.unpackbits(blob, count=y - x).astype(bool)
    return out


def ask(texts: DataFrame, answers: DataFrame | None, visit: Callable[[int, pa.Table, pa.Table | None], pa.Table], schema: str) -> DataFrame:
    """Run ``visit`` on every block with the answers it has so far."""
    if answers is None:
        return texts.groupBy("block").applyInArrow(lambda key, table: visit(key[0].as_py(), table, None), schema)
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda key, table, known: visit(key[0].as_py(), table, known), schema)


def answers(sent: DataFrame) -> DataFrame:
    """One row of bits for each row that blocks have sent."""
    return sent.groupBy("bucket").applyInArrow(answer, ANSWER)


def texts_of(data: np.ndarray, pieces: Iterable[tuple[int, int]]) -> list[bytes]:
    return [data[a:b].tobytes() for a, b in pieces]
