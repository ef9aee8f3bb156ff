"""A quality score from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import words as W
from gridledger.llm.mixing import written

STATISTICS = [
    "words", "word_length", "line_length", "upper", "digit", "symbol", "high", "doubled", "capitals", "long_words", "distinct",
]
_ASCII = np.arange(256)
UPPER = (_ASCII >= 65) & (_ASCII <= 90)
DIGIT = (_ASCII >= 48) & (_ASCII <= 57)
LETTER = UPPER | ((_ASCII >= 97) & (_ASCII <= 122)) | (_ASCII >= 128)
SYMBOL = ~(LETTER | DIGIT | W.SPACE) & ~np.isin(_ASCII, [ord(c) for c in ".,'-"])


def statistics(texts: pa.Array, slice_bytes: int = 4 << 20) -> dict[str, np.ndarray]:
    """Statistics of each text, named as in STATISTICS; 0 for null and empty texts. Shares are of bytes or words."""
    data, offsets = W.flat_texts(texts)
    out, a = [], 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + slice_bytes, side="right")) - 1)
        out.append(_statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
        a = b
    return {k: np.concatenate([x[k] for x in out]) if out else np.zeros(0) for k in STATISTICS}


def _statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    size = np.diff(offsets)

    def total(mask: np.ndarray, at: np.ndarray = offsets) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[at])

    starts, ends, firsts = W.word_bounds(data, offsets)
    words, length = np.diff(firsts), ends - starts
    over = lambda x, y: x / np.maximum(y, 1)
    symbol = SYMBOL[data]
    doubled = np.zeros(len(data), dtype=bool)
    doubled[1:] = symbol[1:] & (data[1:] == data[:-1])
    owner = np.repeat(np.arange(len(size)), words)
    hashes = np.unique(W.pair(W.word_hashes(W.LOWER[data], starts, ends), owner.astype(np.uint64)), return_index=True)[1]
    upper = UPPER[data]
    capital = np.concatenate([[0], np.cumsum(upper)])
    return {
        "words": words.astype(float),
        "word_length": over(total(length, firsts), words),
        "line_length": over(words, total(data == 10) + 1),
        "upper": over(total(upper), size),
        "digit": over(total(DIGIT[data]), size),
        "symbol": over(total(symbol), size),
        "high": over(total(data >= 128), size),
        "doubled": over(total(doubled), size),
        "capitals": over(total(2 * (capital[ends] - capital[starts]) > length, firsts), words),
        "long_words": over(total(length > 12, firsts), words),
        "distinct": over(np.bincount(owner[hashes], minlength=len(size)), words),
    }


def with_statistics(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Columns id and one for each statistic, for every row."""

    def batches(parts):
        for part in parts:
            yield pa.RecordBatch.from_pydict({"id": part.column(0), **{k: pa.array(v, pa.float64()) for k, v in statistics(part.column(1)).items()}})

    schema = "id long, " + ", ".join(f"{k} double" for k in STATISTICS)
    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string")).mapInArrow(batches, schema)


@dataclass(frozen=True)
class Rule:
    """Bounds that all hold, as (statistic, above, bound), and what they add to the log-odds."""

    bounds: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        out = F.lit(True)
        for name, above, bound in self.bounds:
            out = out & ((F.col(name) > bound) if above else (F.col(name) <= bound))
        return out.cast("double")


@dataclass(frozen=True)
class RuleModel:
    """Rules with non-zero weights."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """Probability of label 1 as a column over the statistics."""
        odds = F.lit(self.intercept)
        for rule in self.rules:
            odds = odds + rule.column() * rule.weight
        return 1 / (1 + F.exp(-odds))


def tree_rules(tree) -> list[Rule]:
    """The path to every node below the root, as a rule."""
    found, open_ = [], [(tree._java_obj.rootNode(), ())]
    while open_:
        node, path = open_.pop()
        if path:
            found.append(Rule(path))
        if node.subtreeDepth() > 0:
            name, bound = STATISTICS[node.split().featureIndex()], float(node.split().threshold())
            open_ += [(node.leftChild(), (*path, (name, False, bound))), (node.rightChild(), (*path, (name, True, bound)))]
    return found


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, lasso: float = 2e-4, seed: int = 7) -> RuleModel:
    """Fit a rule ensemble to the statistics and the column label (0 or 1).

    Boosted trees propose rules; a logistic regression with an L1 penalty weighs them and drops most. With no rows
    the score is 0.5, with one label only it is the smoothed share of that label.
    """
    rows = labelled.sort("id").transform(written)
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        good, all_ = counts.get(1, 0), sum(counts.values())
        return RuleModel(math.log((good + 0.5) / (all_ - good + 0.5)), ())
    data = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, seed=seed, maxBins=64).fit(data)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree)))
    held = rows.select("label", *[rule.column().alias(f"r{i}") for i, rule in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    fit = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=lasso, maxIter=60, standardization=False).fit(held)
    weights = fit.coefficients.toArray()
    return RuleModel(float(fit.intercept), tuple(Rule(r.bounds, float(w)) for r, w in zip(rules, weights, strict=True) if w))


def learning_rows(doc_id: str = "id") -> Column:
    """Rows to learn from: four fifths by checksum of the id; the rest is held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0


def chosen_labels(ids: DataFrame, labels: DataFrame, max_rows: int = 20_000, seed: int = 7) -> DataFrame:
    """At most ``max_rows`` ids to learn from, with their labels: those of ``ids`` that have a label of 0 or 1.

    Both tables have the column id, ``labels`` also label. The ids are the first by a hash. A bound on the hash,
    from their number, leaves few more than are taken, so no task sees all of them. Of several labels for one id
    the least counts.
    """
    known = labels.where(learning_rows() & F.col("label").isin(0, 1)).groupBy("id").agg(F.min("label").alias("label"))
    found = written(known.join(ids.select("id"), "id", "left_semi").withColumn("by", F.xxhash64("id", F.lit(seed))))
    share = min(1.0, (max_rows + 10 * math.sqrt(max_rows)) / max(1, found.count()))
    return written(found.where(F.col("by") <= int(-(2**63) + share * (2**64 - 2**12))).orderBy("by", "id").limit(max_rows).select("id", "label"))


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.3, max_rows: int = 20_000) -> DataFrame:
    """Score every text for quality with rules learned from ``labels`` (columns of the id and quality).

    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on). Learning takes the rows of at most
    ``max_rows`` ids, none of them held out. Null and empty texts have all statistics 0 and are scored like any other; rows that repeat an id are each
    scored. Null ids are scored and never learned from. Other columns are not read.
    """
    table = written(with_statistics(docs, doc_id, text))
    known = labels.select(F.col(doc_id).cast("long").alias("id"), F.col("quality").cast("int").alias("label"))
    model = fit_rules(table.join(chosen_labels(table, known, max_rows), "id"))
    score = table.select(F.col("id").alias("doc_id"), F.coalesce(~learning_rows(), F.lit(False)).alias("held_out"), model.score().alias("score"))
    return score.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
