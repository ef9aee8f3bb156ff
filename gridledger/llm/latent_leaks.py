"""Find benchmark passages in a corpus: latent semantic search first, then a check of the word order and the answer.

Texts are cut into pieces of eight words, items into passages of eight words at every start. A text that holds an item
of 15 words or more thus has a piece that equals a passage, and equal words have equal places in the latent space,
however few dimensions it has: copies are found for certain, reworded passages by their cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import words as W
from gridledger.llm.toxicity import LETTERS

# letters in lower case and digits; all other ASCII bytes part words
SIGNS = np.where((W.LOWER >= 48) & (W.LOWER <= 57), W.LOWER, LETTERS)

LEAKS = "doc_id long, item_id long, cosine double, overlap double, kind string, first_word long, last_word long"


PIECE = 8
# Cells of the latent space in which the passages near a piece are looked for
PROBES = 4
# Share of a passage's weight that a piece near to it must hold in common words: few dimensions tell topics apart, not words
SHARED = 0.4


@dataclass(frozen=True)
class Items:
    """One slice of the benchmark: ids, words as term numbers, and where the answer (the last sentence) begins."""

    ids: list
    terms: list[np.ndarray]
    answers: list[int]
    vocabulary: np.ndarray
    flags: np.ndarray

    @staticmethod
    def of(rows: list) -> Items:
        texts = pa.array([row["text"] for row in rows], pa.string())
        data, offsets = W.flat_texts(texts)
        starts, ends, firsts = W.word_bounds(SIGNS[data], offsets)
        hashes = W.word_hashes(SIGNS[data], starts, ends)
        vocabulary = np.unique(hashes)
        flags = np.zeros(1 << 16, dtype=bool)
        flags[(vocabulary >> np.uint64(48)).astype(np.int64)] = True
        terms = np.searchsorted(vocabulary, hashes)
        answers = []
        for i, row in enumerate(rows):
            raw = row["text"].encode().rstrip(b" .!?\n\r\t")
            last = offsets[i] + max(raw.rfind(b". "), raw.rfind(b".\n"), raw.rfind(b"? "), 0)
            answers.append(int(np.searchsorted(starts[firsts[i] : firsts[i + 1]], last)))
        return Items([row["item_id"] for row in rows], [terms[a:b] for a, b in zip(firsts[:-1], firsts[1:], strict=True)], answers, vocabulary, flags)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Term number of each word; words outside the benchmark get the number after the last."""
        out = np.full(len(hashes), len(self.vocabulary))
        near = np.flatnonzero(self.flags[(hashes >> np.uint64(48)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[near]), len(self.vocabulary) - 1)
        hit = self.vocabulary[at] == hashes[near]
        out[near[hit]] = at[hit]
        return out


def _slices(column: pa.Array, slice_bytes: int = 4 << 20):
    """Word hashes of texts, slice by slice: first text, hashes and bounds of each text among them."""
    data, offsets = W.flat_texts(column)
    a = 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + slice_bytes, side="right")) - 1)
        part = SIGNS[data[offsets[a] : offsets[b]]]
        starts, ends, firsts = W.word_bounds(part, offsets[a : b + 1] - offsets[a])
        yield a, W.word_hashes(part, starts, ends), firsts
        a = b


def _weights(texts: DataFrame, items: Items) -> np.ndarray:
    """Inverse document frequency over the whole corpus for each term."""
    n = len(items.vocabulary)

    def count(batches):
        total, docs = np.zeros(n, np.int64), 0
        for batch in batches:
            docs += batch.num_rows
            for _, hashes, firsts in _slices(batch.column(1)):
                numbers = items.numbers(hashes)
                on = np.flatnonzero(numbers < n)
                owner = np.searchsorted(firsts, on, side="right") - 1
                total += np.bincount(np.unique(owner * np.int64(n) + numbers[on]) % n, minlength=n)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array([*at, n], pa.int64()), "docs": pa.array([*total[at], docs], pa.int64())})

    found = texts.mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    docs = np.zeros(n + 1)
    docs[found["term"]] = found["docs"]
    return np.log((docs[-1] + 1) / (docs[:-1] + 1)) + 0.01


def latent_space(spark: SparkSession, items: Items, weights: np.ndarray, rank: int, seed: int = 7, passages_at_once: int = 4096) -> np.ndarray:
    """Latent vector of each term, by randomised SVD of the TF-IDF matrix of the items' passages of eight words.

    The matrix is multiplied with random vectors, the product orthogonalised, and the small matrix in that basis
    decomposed. Tasks hold ``passages_at_once`` passages each and send sums for the terms in them.
    """
    n, terms = len(weights), np.concatenate(items.terms)
    ends = np.cumsum([len(t) for t in items.terms])
    cuts = np.concatenate([np.arange(end - len(t), end, PIECE) for t, end in zip(items.terms, ends, strict=True)])
    width, tasks = min(n, len(cuts), rank) + 8, -(-len(cuts) // passages_at_once)
    bounds = np.append(cuts, len(terms))

    def summed(basis: np.ndarray, back: bool) -> np.ndarray:
        def part(batches):
            for batch in batches:
                for task in batch.column(0).to_pylist():
                    mine = bounds[task * passages_at_once : (task + 1) * passages_at_once + 1]
                    words = terms[mine[0] : mine[-1]]
                    product = np.add.reduceat(basis[words] * weights[words, None], mine[:-1] - mine[0])
                    rows, values = np.arange(basis.shape[1]), product.T @ product
                    if back:
                        order = np.argsort(words, kind="stable")
                        rows, first = np.unique(words[order], return_index=True)
                        values = np.add.reduceat(np.repeat(product, np.diff(mine), axis=0)[order], first) * weights[rows, None]
                    yield pa.RecordBatch.from_pydict({"row": pa.array(rows, pa.int64()), "values": pa.array(list(values), pa.list_(pa.float64()))})

        rows = spark.range(0, tasks, 1, tasks).mapInArrow(part, "row long, values array<double>")
        sums = rows.groupBy("row").agg(F.array(*[F.sum(F.col("values")[i]) for i in range(basis.shape[1])]).alias("v")) if tasks > 1 else rows.withColumnRenamed("values", "v")
        return np.stack(sums.orderBy("row").toPandas()["v"].to_list())

    basis = np.linalg.qr(summed(np.random.default_rng(seed).standard_normal((n, width)), True))[0]
    values, vectors = np.linalg.eigh(summed(basis, False))
    return (basis @ vectors[:, np.argsort(-values)[:rank]] * weights[:, None]).astype(np.float32)


class Passages:
    """Passages of ``size`` words at every start of the items that are long enough for them, in cells around pivots.

    A passage lies in the cell of the pivot nearest to it. Pivots are passages drawn with a fixed seed, about the
    root of their number. Points are computed when a cell is searched, so a passage takes a few bytes.
    """

    def __init__(self, items: Items, chosen: list[int], size: int, vectors: np.ndarray, weights: np.ndarray):
        self.size, self.weights, self.outside = size, weights, float(np.median(weights))
        # the last row stands for all words outside the benchmark, the last column counts them
        self.vectors = np.zeros((len(vectors) + 1, vectors.shape[1] + 1), np.float32)
        self.vectors[:-1, :-1], self.vectors[-1, -1] = vectors, 1
        self.terms = np.concatenate([items.terms[i] for i in chosen])
        counts = np.array([len(items.terms[i]) for i in chosen])
        self.item = np.repeat(chosen, counts - size + 1)
        self.offset = np.concatenate([np.arange(n - size + 1) for n in counts])
        self.start = np.repeat(np.cumsum(counts) - counts, counts - size + 1) + self.offset
        pick = np.random.default_rng(11).choice(len(self.start), int(np.ceil(np.sqrt(len(self.start)))), replace=False)
        self.pivots = self.points(self.terms, self.start[pick])
        step = max(256, (1 << 22) // len(pick))
        cell = np.concatenate([np.argmax(self.points(self.terms, self.start[a : a + step]) @ self.pivots.T, axis=1) for a in range(0, len(self.start), step)])
        self.order = np.argsort(cell, kind="stable")
        self.bounds = np.searchsorted(cell[self.order], np.arange(len(pick) + 1))

    def points(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Unit vectors of the ``size`` words from each start on; words outside the benchmark lead away from all items."""
        out = self.vectors[terms[starts]]
        for k in range(1, self.size):
            out += self.vectors[terms[starts + k]]
        out[:, -1] = np.sqrt(out[:, -1]) * self.outside
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)

    def near(self, terms: np.ndarray, starts: np.ndarray, least: float):
        """Pieces and passages whose cosine is ``least`` or more, among the cells nearest to each piece."""
        cells, probes = len(self.pivots), min(PROBES, len(self.pivots))
        step = min(16384, max(256, (1 << 22) // cells))
        for a in range(0, len(starts), step):
            points = self.points(terms, starts[a : a + step])
            # too many words outside the benchmark to be near to any passage
            inside = np.flatnonzero(points[:, -1] <= np.sqrt(1 - least**2))
            if not len(inside):
                continue
            points = points[inside]
            nearest = np.argpartition(points @ -self.pivots.T, probes - 1, axis=1)[:, :probes].ravel()
            order = np.argsort(nearest, kind="stable")
            bounds = np.searchsorted(nearest[order], np.arange(cells + 1))
            for cell in np.unique(nearest):
                who = order[bounds[cell] : bounds[cell + 1]] // probes
                what = self.order[self.bounds[cell] : self.bounds[cell + 1]]
                if len(what):
                    cosine = points[who] @ self.points(self.terms, self.start[what]).T
                    i, j = np.nonzero(cosine >= least)
                    for b in range(0, len(i), 1 << 16):
                        piece, passage = a + inside[who[i[b : b + (1 << 16)]]], what[j[b : b + (1 << 16)]]
                        on = self.shared(terms, starts[piece], self.start[passage]) >= SHARED
                        yield piece[on], passage[on], cosine[i[b : b + (1 << 16)], j[b : b + (1 << 16)]][on]

    def shared(self, terms: np.ndarray, starts: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """The share of each passage's weight that lies in words of the piece it is near to."""
        words = self.terms[passages[:, None] + np.arange(self.size)]
        found = np.zeros(words.shape, dtype=bool)
        for k in range(self.size):
            found |= words == terms[starts + k][:, None]
        weights = self.weights[words]
        return (weights * found).sum(1) / weights.sum(1)


def common_subsequence(item: np.ndarray, text: np.ndarray, weights: np.ndarray) -> float:
    """Weight of the heaviest common subsequence of two texts, as a share of the item's weight."""
    best = np.zeros(len(text) + 1)
    for term in item:
        step = np.where(text == term, best[:-1] + weights[term], 0)
        best[1:] = np.maximum(best[1:], step)
        np.maximum.accumulate(best, out=best)
    return float(best[-1] / max(weights[item].sum(), 1e-9))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", rank: int = 64, near: float = 0.5,
    copied: float = 0.8, reworded: float = 0.55, shared_bytes: int = 8 << 20,
) -> DataFrame:
    """Documents that hold a passage of ``benchmark`` (columns item_id and text), exact or reworded.

    A piece of a text and a passage of an item whose cosine reaches ``near`` in a latent space of ``rank`` dimensions
    make the item a candidate at that place if they also share words of 40% of the passage's weight.
    There the longest common subsequence, weighted by rarity, must reach
    ``copied`` of the item (kind ``copy``), or ``reworded`` of it with ``copied`` of its answer, the last sentence
    (kind ``paraphrase``). Words are letters in lower case and digits. Items of 7 to 14 words are searched by pieces of
    four words, those of 3 to 6 by pairs; items of one or two words are left out, as any text may hold them.

    The corpus is read twice, whatever the number of items: for the rarity of words and for the search. Only a benchmark
    of more than ``shared_bytes`` of text is searched in parts of that size, as every task holds a part.

    Returns the best match for each document and item. Null and empty texts and items match nothing. Rows that
    repeat an id are each searched. An empty benchmark gives no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.lower(F.col(text)).alias("text"))
    rows = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")).where(r"text rlike '[\\p{L}\\p{N}]'")
    found = spark.createDataFrame([], LEAKS)
    for part in _parts(rows, shared_bytes):
        items = Items.of(part)
        sizes = np.array([min(PIECE, 1 << ((len(terms) + 1) // 2).bit_length() - 1) if len(terms) > 2 else 0 for terms in items.terms])
        if not sizes.any():
            continue
        weights = _weights(texts, items)
        vectors = latent_space(spark, items, weights, rank)
        passages = [Passages(items, np.flatnonzero(sizes == size).tolist(), int(size), vectors, weights) for size in np.unique(sizes[sizes > 0])]
        shared = spark.sparkContext.broadcast((items, weights, passages))
        found = found.union(texts.mapInArrow(_searcher(shared, near, copied, reworded), LEAKS))
    return found


def _parts(rows: DataFrame, size: int):
    """The benchmark in parts of about ``size`` bytes of text, by id."""
    part, held = [], 0
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        part.append(row)
        held += len(row["text"].encode())
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def _searcher(shared, near: float, copied: float, reworded: float):
    def search(batches):
        items, weights, passages = shared.value
        counted = [np.unique(terms, return_counts=True) for terms in items.terms]
        mass = np.array([weights[terms].sum() for terms in items.terms])
        least = min(copied, reworded)
        for batch in batches:
            ids, out = batch.column(0), []
            for first, hashes, firsts in _slices(batch.column(1)):
                terms, best = items.numbers(hashes), {}
                for doc, item, begin, cosine in _candidates(terms, firsts, passages, near):
                    own = items.terms[item]
                    # words may have been added or left out before the place where the two meet
                    x, y = max(int(firsts[doc]), begin - len(own) // 2), min(int(firsts[doc + 1]), begin + len(own) + len(own) // 2)
                    around = terms[x:y]
                    bound = _common_words(*counted[item], around, weights) / mass[item]
                    if bound < least - 1e-9 or (doc, item) in best and bound <= best[doc, item][3]:
                        continue
                    overlap = common_subsequence(own, around, weights)
                    kind = "copy" if overlap >= copied else None
                    if kind is None and overlap >= reworded and common_subsequence(own[items.answers[item] :], around, weights) >= copied:
                        kind = "paraphrase"
                    if kind and ((doc, item) not in best or overlap > best[doc, item][3]):
                        best[doc, item] = (ids[first + doc].as_py(), items.ids[item], cosine, overlap, kind, x - int(firsts[doc]), y - int(firsts[doc]) - 1)
                out += best.values()
            columns = list(zip(*out, strict=True)) if out else [[]] * 7
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.string(), pa.int64(), pa.int64())
            names = ["doc_id", "item_id", "cosine", "overlap", "kind", "first_word", "last_word"]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return search


def _common_words(words: np.ndarray, counts: np.ndarray, text: np.ndarray, weights: np.ndarray) -> float:
    """Weight of the words that an item and a text share in any order, each as often as both hold it."""
    at = np.searchsorted(words[:-1], text)
    return float(np.minimum(np.bincount(at[words[at] == text], minlength=len(words)), counts) @ weights[words])


def _candidates(terms: np.ndarray, firsts: np.ndarray, passages: list[Passages], near: float):
    """Document, item, the word where the item would begin, and cosine; the nearest first, each place once."""
    for group in passages:
        counts = np.diff(firsts) // group.size
        doc = np.repeat(np.arange(len(counts)), counts)
        start = firsts[doc] + (np.arange(len(doc)) - (np.cumsum(counts) - counts)[doc]) * group.size
        hits = list(group.near(terms, start, near))
        if not hits:
            continue
        piece, passage, cosine = (np.concatenate(column) for column in zip(*hits, strict=True))
        order = np.argsort(-cosine, kind="stable")
        places = np.stack([doc[piece], group.item[passage], start[piece] - group.offset[passage]], axis=1)[order]
        once = np.sort(np.unique(places, axis=0, return_index=True)[1])
        for (d, i, begin), c in zip(places[once].tolist(), cosine[order][once].tolist(), strict=True):
            yield d, i, begin, c


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items they hold."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
