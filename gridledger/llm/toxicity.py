"""Toxicity score by logistic regression over hashed word n-grams and skip-grams, learned online (FTRL-proximal)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import words as W
from gridledger.llm.mixing import written
from gridledger.llm.rules import chosen_labels, learning_rows

BITS = 20
# letters in lower case; all other ASCII bytes part words
LETTERS = np.where((W.LOWER >= 97) & (W.LOWER <= 122) | (W.LOWER >= 128), W.LOWER, 32).astype(np.uint8)


def features(texts: pa.Array, slice_bytes: int = 4 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of texts, slice by slice: all feature numbers, and the bounds of each text among them.

    Features are words, the first four bytes of words (their stem), pairs of neighbours and pairs with one word
    between. Feature 0 stands at the end of
    every text as the constant.
    """
    data, offsets = W.flat_texts(texts)
    a = 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + slice_bytes, side="right")) - 1)
        part, at = LETTERS[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a]
        starts, ends, firsts = W.word_bounds(part, at)
        one = W.word_hashes(part, starts, ends)
        owner = np.repeat(np.arange(b - a), np.diff(firsts))
        groups, owners = [one, W.word_hashes(part, starts, np.minimum(ends, starts + 4)) + np.uint64(1)], [owner, owner]
        groups[1] = W.mix(groups[1])
        for gap, salt in ((1, 2), (2, 3)):
            same = owner[gap:] == owner[:-gap]
            groups.append(W.pair(one[:-gap] + np.uint64(salt), one[gap:])[same])
            owners.append(owner[gap:][same])
        numbers = (np.concatenate(groups) >> np.uint64(64 - BITS)).astype(np.int64)
        numbers = np.concatenate([np.maximum(numbers, 1), np.zeros(b - a, np.int64)])
        owners = np.concatenate([*owners, np.arange(b - a)])
        order = np.argsort(owners, kind="stable")
        yield numbers[order], np.searchsorted(owners[order], np.arange(b - a + 1))
        a = b


@dataclass
class Learner:
    """FTRL-proximal state: each coordinate has its own learning rate and a soft threshold."""

    z: np.ndarray
    n: np.ndarray
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        size = np.maximum(np.abs(z) - self.l1, 0) * np.sign(z)
        return -size / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        at = np.unique(at)
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * weights
        self.n[at] = n + error * error


def _lesson(state):
    """One pass over a learner's rows, a partition, from a shared state."""

    def learn(batches):
        learner = Learner(*(x.astype(np.float64) for x in state.value))
        for batch in batches:
            labels, k = batch.column("label").to_pylist(), 0
            for numbers, bounds in features(batch.column("text")):
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    learner.learn(numbers[a:b], labels[k])
                    k += 1
        yield pa.RecordBatch.from_pydict({name: [getattr(learner, name).astype(np.float32).tobytes()] for name in "zn"})

    return learn


def fit_toxicity(labelled: DataFrame, passes: int = 3, learners: int = 4) -> np.ndarray:
    """Weights learned from the columns id, text and label (0 or 1).

    The rows are dealt to ``learners`` tasks, each in the order of a hash. After each pass the states of the learners
    that met a coordinate are averaged there. A state has 2**20 coordinates (8 MB) however many rows there are, so
    the driver gets 8 MB from each learner.
    """
    dealt = labelled.repartition(learners, "id").sortWithinPartitions(F.xxhash64("id"), "text")
    rows = written(dealt).coalesce(learners)  # never more states than learners, whatever deals the rows
    spark, z, n = labelled.sparkSession, np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32)
    for _ in range(passes):
        state = spark.sparkContext.broadcast((z, n))
        states = rows.mapInArrow(_lesson(state), "z binary, n binary").toArrow()
        new_z, new_n = (np.stack([np.frombuffer(x, np.float32) for x in states[name].to_pylist()] or [old]) for name, old in (("z", z), ("n", n)))
        met = new_n != n
        times = met.sum(0)
        z = np.where(times, np.where(met, new_z, 0).sum(0, dtype=np.float64) / np.maximum(times, 1), z).astype(np.float32)
        n = np.where(times, np.where(met, new_n, 0).sum(0, dtype=np.float64) / np.maximum(times, 1), n).astype(np.float32)
        state.unpersist()
    return Learner(z, n).weights(slice(None)).astype(np.float32)


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.5, max_rows: int = 20_000) -> DataFrame:
    """Score every whole text for toxicity with weights learned from ``labels`` (columns of the id and toxic).

    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on). Learning takes the rows of at most
    ``max_rows`` ids, none of them held out; the ids are chosen before any text is read.
    Null and empty texts have the constant only. Rows that repeat an id are each scored; null ids are scored and
    never learned from. Without labels every score is 0.5. Other columns are not read.
    """
    table = docs.select(F.col(doc_id).cast("long").alias("id"), F.lower(F.col(text)).alias("text"))
    known = labels.select(F.col(doc_id).cast("long").alias("id"), F.col("toxic").cast("int").alias("label"))
    chosen = F.broadcast(chosen_labels(table, known, max_rows))  # max_rows pairs of numbers at most
    weights = fit_toxicity(table.join(chosen, "id"))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(parts):
        for part in parts:
            odds = [np.zeros(0)]
            for numbers, bounds in features(part.column(1)):
                odds.append(_sums(shared.value, numbers, bounds))
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -35, 35)))
            yield pa.RecordBatch.from_pydict({"id": part.column(0), "score": pa.array(scores, pa.float64())})

    out = table.mapInArrow(score, "id long, score double")
    held = F.coalesce(~learning_rows(), F.lit(False)).alias("held_out")
    return out.select(F.col("id").alias("doc_id"), held, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def _sums(weights: np.ndarray, numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The weights of each text's distinct features, summed."""
    found = weights[numbers]
    on = np.flatnonzero(found)  # few: most weights are 0
    owner = np.searchsorted(bounds, on, side="right") - 1
    _, first = np.unique(owner * np.int64(1 << BITS) + numbers[on], return_index=True)
    return np.bincount(owner[first], weights=found[on][first], minlength=len(bounds) - 1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
