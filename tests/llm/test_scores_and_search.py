"""Classifiers by held-out accuracy; searches and renderings against plain versions."""

from __future__ import annotations

import os
import random
from zlib import crc32

import pytest

from gridledger.llm.latent_leaks import find_leaks
from gridledger.llm.nearest import top_inner_products, whole_vectors
from gridledger.llm.perspectives import rotate_perspectives
from gridledger.llm.rules import chosen_labels, document_quality, score_quality
from gridledger.llm.toxicity import document_toxicity, score_toxicity
from tests.conftest import data_root


@pytest.mark.parametrize("score, label, least", [(document_quality, "quality", 0.97), (document_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, score, label, least):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = score(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", label, "score").collect()
    assert sum(r.predicted == r[label] for r in rows) >= least * len(rows) > 500
    for value in (0, 1):  # neither label may be had by always answering the other
        of_value = [r.predicted == value for r in rows if r[label] == value]
        assert sum(of_value) >= 0.75 * len(of_value) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def test_learning_rows_are_chosen_by_id(spark):
    ids = spark.range(3000).union(spark.range(5))
    labels = spark.range(1000, 6000).selectExpr("id", "int(id % 3) label")
    chosen = chosen_labels(ids, labels, max_rows=100).collect()
    assert len({r.id for r in chosen}) == len(chosen) == 100 and {r.label for r in chosen} == {0, 1}
    assert all(1000 <= r.id < 3000 and r.label == r.id % 3 and crc32(str(r.id).encode()) % 5 for r in chosen)
    assert sorted(chosen_labels(ids.repartition(7), labels, max_rows=100).collect()) == sorted(chosen)


def test_scores_without_labels(spark, docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (score_quality, score_toxicity):
        assert {r.score for r in score(docs, labels).collect()} == {0.5}
        assert score(no_docs, labels).collect() == []


def test_top_inner_products(spark):
    vectors = [(i, [float((i * k) % 7 - 3) / 3 for k in (1, 2, 3)]) for i in range(300)]
    odd = [(300, None), (400, [1.0, None, 2.0]), (500, [float("nan"), 1.0, 1.0]), (600, [float("inf"), 0.0, 0.0])]
    rows = whole_vectors(spark.createDataFrame(vectors + odd, "vec_id long, v array<double>"), "vec_id", "v")
    plain = {r.vec_id: r.vector for r in rows.collect()}
    assert len(plain) == 300
    want = set()
    for query in (0, 100, 200):
        scores = sorted((-sum(a * b for a, b in zip(plain[query], v, strict=True)), i) for i, v in plain.items() if i != query)
        want |= {(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:10])}
    found = top_inner_products(rows, rows.where("vec_id % 100 = 0"), pivots=5, rows_per_part=20)
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found.collect()} == want
    assert top_inner_products(rows.limit(0), rows).collect() == []
    few = rows.where("vec_id < 3")
    assert top_inner_products(few, few).count() == 6


def test_top_inner_products_of_a_small_cluster(spark):
    copies = spark.createDataFrame([(i, [3, 4]) for i in range(40)], "vec_id long, vector array<long>")
    want = {(q, rank + 1, i) for q in range(40) for rank, i in enumerate([i for i in range(11) if i != q][:10])}
    assert {(r.query_id, r.rank, r.vec_id) for r in top_inner_products(copies, copies).collect()} == want


def test_top_inner_products_of_repeated_rows(spark):
    rng = random.Random(6)
    plain = [(i % 60, [rng.randrange(-9, 9) for _ in range(3)]) for i in range(90)]
    plain += [(7, [5, 5, 5])] * 31 + [(8, [1, 1, 1])] * 2
    table = spark.createDataFrame([*plain, (9, [1, 2]), (10, [1])], "vec_id long, vector array<long>")
    want = []
    for query, vector in {(i, tuple(v)) for i, v in plain}:
        scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i) for i, v in plain if i != query)
        want += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:10])]
    assert sorted(map(tuple, top_inner_products(table, table, pivots=6, rows_per_part=15).collect())) == sorted(want)


def test_leaks(spark, docs, no_docs):
    # made up for the test
    item = "The quiet harbour keeps nine copper lanterns. Each lantern burns until the tide returns. The answer is forty two lamps."
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "Zebras paint violet ladders under frozen clocks every second winter.")], "item_id long, text string")
    around = "some other words stand here " * 12
    reworded = item.replace("quiet", "silent").replace("Each lantern", "Every light").replace("keeps", "holds")
    texts = [(1, around + item.upper() + around), (2, around), (3, around + reworded), (4, None), (5, "")]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 1)}
    assert find_leaks(docs, benchmark).collect() == []
    assert find_leaks(no_docs, benchmark).collect() == []
    assert find_leaks(docs, benchmark.limit(0)).collect() == []


def test_leaks_of_a_large_benchmark(spark):
    # made up for the test: every document is a copy of one item
    rng = random.Random(3)
    items = [(i, " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(rng.randrange(8, 40)))) for i in range(1100)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_leaks(benchmark.withColumnRenamed("item_id", "doc_id"), benchmark)
    assert {r.doc_id for r in found.where("doc_id = item_id and kind = 'copy'").collect()} == set(range(1100))


def test_reworded_items_of_a_large_benchmark(spark):
    # made up for the test: every tenth word of each item is replaced, and other words stand around it
    rng = random.Random(6)
    stock = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(3000)]
    items = [(i, rng.choices(stock, k=rng.randrange(16, 60))) for i in range(1200)]
    texts = []
    for i, words in items:
        reworded = [rng.choice(stock) if n % 10 == i % 10 else word for n, word in enumerate(words)]
        texts.append((i, " ".join(rng.choices(stock, k=rng.randrange(40)) + reworded + rng.choices(stock, k=30))))
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items] + [(5000, "yes"), (5001, stock[0])], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).select("doc_id", "item_id").collect()
    assert all(r.doc_id == r.item_id for r in found) and len(found) >= 0.9 * len(items)


def test_leaks_whatever_stands_around(spark):
    # made up for the test: a short passage that a third of all documents hold among rare words, and a long one
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    short, long = words(8), words(800)
    texts = [(i, f"{words(60)} {short if i % 3 == 0 else ''} {words(60)}") for i in range(300)] + [(300, f"{words(50)} {long} {words(50)}")]
    benchmark = spark.createDataFrame([(1, short), (2, long)], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 1) for i in range(0, 300, 3)} | {(300, 2)}


def test_leaks_of_numbers(spark):
    # made up for the test
    benchmark = spark.createDataFrame([(1, "12 + 30 + 57 = 99"), (2, "Add 415 to 386 and halve 922. It is 1262.")], "item_id long, text string")
    texts = [(1, "So 12 + 30 + 57 = 99 holds"), (2, "So 13 + 31 + 58 = 102 holds"), (3, "Add 415 to 386 and halve 922. It is 1262."), (4, "Add 77 to 31 and halve 64. It is 140.")]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2)}


def test_perspectives(spark):
    # made up for the test
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bo", "<|end|>"), (1, 3, "Ann", None), (2, 0, None, "x"), (3, 0, "system", "x")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    found = {(r.conv_id, r.speaker): r for r in rows}
    assert set(found) == {(1, "Ann"), (1, "Bo"), (2, "unknown")}
    ann = found[1, "Ann"]
    assert ann.rendered == "<|system|>Be kind.<|end|><|assistant|>Hi<|end|><|user:Bo|>< |end|><|end|><|assistant|><|end|>"
    assert [ann.rendered[m.start : m.end] for m in ann["mask"]] == ["Hi<|end|>", "<|end|>"]
    long = spark.createDataFrame([(1, i, "ab"[i % 2], "t") for i in range(600)], "conv_id long, turn int, role string, text string")
    system = spark.createDataFrame([(1, None, "system", "Be kind.")], long.schema)
    whole = rotate_perspectives(long.union(system)).orderBy("speaker").collect()
    assert [(r.speaker, r.rendered.count("<|end|>"), len(r["mask"])) for r in whole] == [("a", 601, 300), ("b", 601, 300)]
    assert all(r.rendered.startswith("<|system|>Be kind.<|end|>") for r in whole)
    assert rotate_perspectives(long, rows_per_part=256).groupBy("speaker").count().orderBy("speaker").collect() == [("a", 3), ("b", 3)]
