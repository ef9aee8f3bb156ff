"""Remove byte strings that an earlier document holds, found by sorting suffixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import blocks as B
from gridledger.llm import words as W
from gridledger.llm.suffixes import Suffixes

RUN = 64  # most windows in a run
KEPT = "doc_id long, n_bytes long, n_removed long, removed array<struct<first:long,last:long>>, kept binary"
SENT = "bucket int, block int, stage int, grams binary, spans binary, ids binary, texts binary, sizes binary"
ANSWER = "block int, stage int, bucket int, bits binary, more binary"
ANSWER_ARROW = pa.schema([("block", pa.int32()), ("stage", pa.int32()), ("bucket", pa.int32()), ("bits", pa.binary()), ("more", pa.binary())])


def gram_of(window: int) -> int:
    """Bytes of a gram: about half a window, in eights.

    The longer the gram, the rarer it occurs by chance. Of short ones, a large corpus holds nearly every one twice,
    and then no run drops out before suffixes are sorted.
    """
    return max(16, window // 16 * 8)


class _Block:
    """A block's texts as runs: neighbouring windows that have the same smallest gram."""

    def __init__(self, table: pa.Table, window: int, key: int, buckets: int):
        self.table, self.ids = B.ordered(table)
        self.data, self.offsets = W.flat_texts(self.table["text"])
        self.window, self.key, self.buckets = window, key, buckets
        whole = W.whole_windows(self.offsets, window, len(self.data))
        if not whole.any():
            self.first = self.last = self.owner = np.zeros(0, np.int64)
            self.gram = np.zeros(0, np.uint64)
            return
        gram = gram_of(window)
        eights = np.ndarray(len(self.data) - 7, dtype="<u8", buffer=self.data, strides=(1,))
        grams = W.pair(eights[:-8], eights[8:])
        for have in range(16, gram, 8):
            grams = W.pair(grams[:-8], eights[have:])
        least = W._sliding(grams, window - gram + 1, np.minimum)
        new = np.ones(len(whole), dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
        new[self.offsets[self.offsets < len(whole)]] = True
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(whole)))
        if (size > RUN).any():  # text that repeats itself
            parts = -(-size // RUN)
            step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            first, end = np.repeat(first, parts) + step * RUN, np.repeat(first + size, parts)
            size = np.minimum(end - first, RUN)
        on = whole[first]
        self.first, self.last = first[on], (first + size)[on] - 1
        self.gram = W.mix(least[self.first])
        self.owner = self.ids[np.searchsorted(self.offsets, self.first, side="right") - 1]

    def narrow(self, on: np.ndarray) -> None:
        self.first, self.last, self.gram, self.owner = self.first[on], self.last[on], self.gram[on], self.owner[on]

    def grams(self):
        """Distinct grams, and which of them each run has."""
        return np.unique(self.gram, return_inverse=True)

    def spans(self):
        """Distinct texts of runs: their hashes, first run and place of each run among them."""
        return np.unique(W.word_hashes(self.data, self.first, self.last + self.window), return_index=True, return_inverse=True)

    def send(self, stage: int, grams: np.ndarray, runs: np.ndarray | None = None, spans: np.ndarray | None = None, texts: bool = False) -> pa.Table:
        to, order, bounds = B.dealt(grams, self.buckets)
        out = {name: [] for name in ("grams", "spans", "ids", "texts", "sizes")}
        for x, y in zip(bounds[:-1], bounds[1:], strict=True):
            at = order[x:y]
            out["grams"].append(grams[at].astype(np.uint32).tobytes())
            out["spans"].append(None if spans is None else spans[at].tobytes())
            out["ids"].append(None if runs is None else self.owner[runs[at]].tobytes())
            first, end = (self.first[runs[at]], self.last[runs[at]] + self.window) if texts else (np.zeros(0, int),) * 2
            out["texts"].append(b"".join(B.texts_of(self.data, zip(first, end, strict=True))) if texts else None)
            out["sizes"].append((end - first).astype(np.int32).tobytes() if texts else None)
        n = len(to)
        head = {"bucket": pa.array(to.astype(np.int32)), "block": pa.array(np.full(n, self.key, np.int32)), "stage": pa.array(np.full(n, stage, np.int32))}
        return pa.table(head | {k: pa.array(v, pa.binary()) for k, v in out.items()})

    def bits(self, answers: pa.Table, stage: int, grams: np.ndarray, column: str = "bits", sizes: np.ndarray | None = None) -> np.ndarray:
        """Answered bits in the order of what was sent: one for each item, or ``sizes`` of them."""
        to, order, bounds = B.dealt(grams, self.buckets)
        mine = answers.filter(pa.array(answers["stage"].to_numpy() == stage))
        blobs = dict(zip(mine["bucket"].to_pylist(), mine[column].to_pylist(), strict=True))
        counts = np.ones(len(grams), np.int64) if sizes is None else sizes
        ends = np.cumsum(counts)
        out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=bool)
        for bucket, x, y in zip(to, bounds[:-1], bounds[1:], strict=True):
            at = order[x:y]
            n = counts[at]
            got = np.unpackbits(np.frombuffer(blobs[int(bucket)], np.uint8), count=int(n.sum())).astype(bool)
            out[np.repeat(ends[at] - n, n) + _within(n)] = got
        return out


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 50, block_bytes: int = 4 << 20) -> DataFrame:
    """Cut every byte that lies in a string of ``window`` bytes which also starts in a text with a smaller id.

    Texts are read as UTF-8; matches do not cross texts, and strings are judged on the input. Neighbouring
    strings with the same smallest gram (24 bytes for a window of 50) form a run. First, runs whose gram occurs once in the corpus
    drop out. Next, runs whose whole text stands under a smaller id are cut whole. Runs that share a gram but
    differ elsewhere meet in the gram's bucket, where their suffixes are sorted by hash comparison and equal
    strings are verified byte by byte.

    Returns doc_id, n_bytes, n_removed, removed (byte ranges, both ends included) and kept (the remaining bytes,
    which can break inside a character). Null and empty texts give no bytes. Rows with a null id come before all
    others; rows that repeat an id count as one text's equals and do not cut each other. Other columns are not read.
    """
    if window < 24:
        raise ValueError("window must be 24 bytes or more")
    n = B.count_blocks(docs, text, block_bytes)
    texts = B.in_blocks(docs, doc_id, text, n)
    buckets = min(n, 64 + n // 4)  # each block writes to each bucket, so fewer buckets keep rows few in a large corpus

    def visit(key: int, table: pa.Table, answers: pa.Table | None, stage: int):
        """What the block sends at ``stage`` (1 grams, 2 whole runs, 3 texts), or at 4 the starts of cut strings."""
        block = _Block(table, window, key, buckets)
        grams, which = block.grams()
        if stage == 1:
            return block.send(1, grams)
        twice = np.bincount(which, minlength=len(grams)) > 1
        block.narrow((block.bits(answers, 1, grams) | twice)[which])
        spans, run, which = block.spans()
        if stage == 2:
            return block.send(2, block.gram[run], run, spans)
        cut = block.bits(answers, 2, block.gram[run])[which] | (block.owner > block.owner[run][which])
        open_ = block.bits(answers, 2, block.gram[run], "more") & ~cut[run]
        asked = run[open_]
        if stage == 3:
            return block.send(3, block.gram[asked], asked, texts=True)
        sizes = block.last - block.first + 1
        late = [np.repeat(block.first[cut], sizes[cut]) + _within(sizes[cut])]
        got = block.bits(answers, 3, block.gram[asked], sizes=sizes[asked])
        place = np.full(len(run), -1)
        place[open_] = np.cumsum(sizes[asked]) - sizes[asked]
        rest = np.flatnonzero(~cut & (place[which] >= 0))
        within = _within(sizes[rest])
        hit = got[np.repeat(place[which[rest]], sizes[rest]) + within]
        late.append((np.repeat(block.first[rest], sizes[rest]) + within)[hit])
        return _kept(block, np.concatenate(late))

    def answer(table: pa.Table) -> pa.Table:
        return _answer(table, window)

    known = None
    for stage in (1, 2, 3):
        sent = B.ask(texts, known, lambda key, table, answers, stage=stage: visit(key, table, answers, stage), SENT)
        new = sent.groupBy("bucket").applyInArrow(answer, ANSWER)
        known = new if known is None else known.unionByName(new)
    return B.ask(texts, known, lambda key, table, answers: visit(key, table, answers, 4), KEPT)


def _answer(table: pa.Table, window: int) -> pa.Table:
    """A bucket's answers: is the gram held elsewhere; is the run held earlier, and does its gram have other runs; which strings are held earlier."""
    stage, blobs = table["stage"][0].as_py(), table["grams"].to_pylist()
    grams = np.frombuffer(b"".join(blobs), np.uint32)
    lengths = np.array([len(b) // 4 for b in blobs])
    more = None
    if stage == 1:
        bits = B.shared(grams)
    else:
        ids = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64)
    if stage == 2:
        spans = np.frombuffer(b"".join(table["spans"].to_pylist()), np.uint64)
        bits, more = B.later(spans, ids), _several(grams, spans)
    elif stage == 3:
        sizes = np.frombuffer(b"".join(table["sizes"].to_pylist()), np.int32).astype(np.int64)
        text = np.frombuffer(b"".join(table["texts"].to_pylist()), np.uint8)
        strings = sizes - window + 1
        bits = _held_earlier(text, np.repeat(np.cumsum(sizes) - sizes, strings) + _within(strings), np.repeat(ids, strings), window)
        lengths = np.add.reduceat(strings, np.cumsum(lengths) - lengths)
    ends = np.cumsum(lengths)
    pack = lambda x: [np.packbits(x[e - k : e]).tobytes() for e, k in zip(ends, lengths, strict=True)]
    more = [None] * len(ends) if more is None else pack(more)
    return pa.table({"block": table["block"], "stage": table["stage"], "bucket": table["bucket"], "bits": pa.array(pack(bits), pa.binary()), "more": pa.array(more, pa.binary())}, schema=ANSWER_ARROW)


def _several(grams: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether the gram of each run has runs of other texts too."""
    order = np.argsort(grams)
    first = np.flatnonzero(np.concatenate([[True], grams[order[1:]] != grams[order[:-1]]]))
    ordered = spans[order]
    differ = np.minimum.reduceat(ordered, first) != np.maximum.reduceat(ordered, first)
    out = np.zeros(len(grams), dtype=bool)
    out[order] = np.repeat(differ, np.diff(np.append(first, len(grams))))
    return out


def _held_earlier(text: np.ndarray, starts: np.ndarray, ids: np.ndarray, window: int) -> np.ndarray:
    """Whether the string at each start also stands under a smaller id; equal strings are neighbours once suffixes are sorted."""
    suffixes = Suffixes(text, window)
    order = suffixes.sort(starts)
    first = np.flatnonzero(~suffixes.equal_neighbours(starts[order]))
    least = np.repeat(np.minimum.reduceat(ids[order], first), np.diff(np.append(first, len(order))))
    out = np.zeros(len(starts), dtype=bool)
    out[order] = ids[order] > least
    return out


def _kept(block: _Block, late: np.ndarray) -> pa.Table:
    covered = np.zeros(len(block.data) + 1, np.int32)
    covered[late] += 1
    covered[late + block.window] -= 1
    gone = np.cumsum(covered[:-1]) > 0
    raw, removed, kept, counts = block.data.tobytes(), [], [], []
    for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8))).tolist()
        removed.append([{"first": x, "last": y - 1} for x, y in zip(edges[::2], edges[1::2], strict=True)])
        counts.append(sum(edges[1::2]) - sum(edges[::2]))
        kept.append(b"".join(raw[a + x : a + y] for x, y in zip([0, *edges[1::2]], [*edges[::2], b - a], strict=True)))
    spans = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    return pa.table(
        {
            "doc_id": block.table["id"],
            "n_bytes": pa.array(np.diff(block.offsets), pa.int64()),
            "n_removed": pa.array(counts, pa.int64()),
            "removed": pa.array(removed, spans),
            "kept": pa.array(kept, pa.binary()),
        }
    )


def repeated_byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once strings of 50 bytes known from earlier documents are cut, as counts and a digest."""
    out = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
