"""Remove passages that the corpus has already shown, by doubling repeated windows of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import blocks as B
from gridledger.llm import words as W

KEPT = "doc_id long, n_words long, n_removed long, removed array<struct<first:long,last:long>>, kept_text string"


def levels(first: int, window: int) -> list[int]:
    """Window lengths from ``first``, each twice the last, up to ``window`` itself."""
    out = [first]
    while out[-1] * 2 < window:
        out.append(out[-1] * 2)
    return [x for x in out if x < window] + [window]


class _Block:
    """The words of one block, and the windows that are still candidates after the levels answered so far."""

    def __init__(self, table: pa.Table, window: int):
        self.table, self.ids = B.ordered(table)
        self.data, self.offsets = W.flat_texts(self.table["text"])
        self.starts, self.ends, self.firsts = W.word_bounds(self.data, self.offsets)
        self.units = W.word_hashes(self.data, self.starts, self.ends)
        self.window = window
        self.open = W.whole_windows(self.firsts, window, len(self.units))

    def candidates(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows of ``length`` words that stand for the open long windows."""
        hashes = W.window_hashes(self.units, length)
        if length == self.window:
            at = np.flatnonzero(self.open)
        else:
            at = W.chosen(hashes, self.open, self.window - length + 1)
        return at, hashes[at]

    def keep(self, length: int, repeated: np.ndarray) -> None:
        """Close every long window that holds no repeated window of ``length`` words."""
        held = np.zeros(len(self.open) + self.window - length + 1, np.int32)
        held[repeated + 1] = 1
        total = np.cumsum(held)
        self.open &= total[self.window - length + 1 :][: len(self.open)] > total[: len(self.open)]

    def owners(self, at: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.firsts, at, side="right") - 1]


def remove_repeated_windows(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 20, first: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words whose sequence starts earlier in the corpus.

    Earlier means under a smaller id, or in the same text at an earlier word. Windows are judged on the input.
    Level by level, windows of ``first`` words that occur more than once are extended to twice the length, and
    only long windows that still hold a repeated one stay candidates. At lengths below ``window`` one window in
    each long one, chosen by its content, is compared; at the last level every candidate is.

    Returns doc_id, n_words, n_removed, removed (word ranges, both ends included) and kept_text (words joined by
    one space). Null and empty texts have no words and give an empty text. Rows with a null id come before all
    others. Rows that repeat an id are read in the order of their texts, and the later one loses what they share.
    Other columns of ``docs`` are not read. Windows are compared by 64-bit hashes.
    """
    if not 0 < first <= window:
        raise ValueError("first must lie between 1 and window")
    n = B.count_blocks(docs, text, block_bytes)
    texts, steps = B.in_blocks(docs, doc_id, text, n), levels(first, window)

    def visit(known: list[int], table: pa.Table, answers: pa.Table | None) -> tuple[_Block, np.ndarray]:
        block, late = _Block(table, window), np.zeros(0, np.int64)
        for length in known:
            at, hashes = block.candidates(length)
            distinct, first_at, which = np.unique(hashes, return_index=True, return_inverse=True)
            bits = B.bits_of(answers, length, distinct, n)[which]
            if length < window:
                block.keep(length, at[bits | (np.bincount(which, minlength=len(distinct)) > 1)[which]])
            else:
                late = at[bits | (first_at[which] != np.arange(len(at)))]
        return block, late

    def sender(known: list[int], length: int):
        def send(key: int, table: pa.Table, answers: pa.Table | None) -> pa.Table:
            block, _ = visit(known, table, answers)
            at, hashes = block.candidates(length)
            distinct, first_at = np.unique(hashes, return_index=True)
            ids = block.owners(at[first_at]) if length == window else None
            return B.send(key, length, n, distinct, ids, narrow=length < window)

        return send

    def cut(key: int, table: pa.Table, answers: pa.Table | None) -> pa.Table:
        block, late = visit(steps, table, answers)
        covered = np.zeros(len(block.units) + 1, np.int32)
        covered[late] += 1
        covered[late + window] -= 1
        gone = np.cumsum(covered[:-1]) > 0
        return _kept(block, gone)

    answers = None
    for i, length in enumerate(steps):
        new = B.answers(B.ask(texts, answers, sender(steps[:i], length), B.SENT))
        answers = new if answers is None else answers.unionByName(new)
    return B.ask(texts, answers, cut, KEPT)


def _kept(block: _Block, gone: np.ndarray) -> pa.Table:
    removed, kept, counts = [], [], []
    raw = block.data.tobytes()
    for i in range(len(block.ids)):
        a, b = block.firsts[i], block.firsts[i + 1]
        mine = gone[a:b]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]).astype(np.int8)))
        removed.append([{"first": int(x), "last": int(y) - 1} for x, y in zip(edges[::2], edges[1::2], strict=True)])
        counts.append(int(mine.sum()))
        parts, at = [], 0
        for x, y in [*zip(edges[::2], edges[1::2], strict=True), (b - a, b - a)]:
            if x > at:
                parts += raw[block.starts[a + at] : block.ends[a + x - 1]].split()
            at = y
        kept.append(b" ".join(parts).decode())
    spans = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    return pa.table(
        {
            "doc_id": block.table["id"],
            "n_words": pa.array(np.diff(block.firsts), pa.int64()),
            "n_removed": pa.array(counts, pa.int64()),
            "removed": pa.array(removed, spans),
            "kept_text": pa.array(kept, pa.string()),
        }
    )


def repeated_window_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once repeated passages of 20 words are cut, as counts and a digest."""
    out = remove_repeated_windows(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
