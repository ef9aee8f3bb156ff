"""Mixing and sharding by their promises, and the whole pipeline on a small corpus."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline
from gridledger.llm.mixing import mix_sources, mixed_texts, repeating_weights
from gridledger.llm.shards import assign_shards


def shared_out(sizes: dict, weights: dict, total: float) -> dict:
    """Give out ``total`` by weight, again and again, with twice its size as the most for each source."""
    out, open_ = {}, dict(weights)
    while True:
        left = total - sum(out.values())
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s in share if share[s] > 2 * sizes[s]]
        if not over:
            return out | share
        for s in over:
            out[s] = 2 * sizes[s]
            del open_[s]


def test_mix(spark, docs, rows):
    nameless = (None, "word " * 300, "en", "s1", 1, 0, "x")
    docs, rows = docs.union(spark.createDataFrame([nameless], docs.schema)), [*rows, nameless]
    mix = mix_sources(docs, repeating_weights(docs, [5, 2, 1]), block=32, slots_per_shard=16)
    found = mix.collect()
    sizes = defaultdict(int)
    for row in rows:
        sizes[row[3]] += len((row[1] or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = shared_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    taken = Counter()
    for r in found:
        assert abs(r.target - want[r.source]) < 1e-6 * (1 + r.target) and r.source_size == sizes[r.source]
        n = sum(p.words for p in r.pieces)
        assert n <= 2 * r.size
        taken[r.source] += n
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert len({p.shard for r in found for p in r.pieces}) > 3
    again = mix_sources(docs.repartition(5), repeating_weights(docs, [5, 2, 1]), block=32, slots_per_shard=16).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    docs = docs.withColumnsRenamed({"block": "size", "id": "pieces"})  # names that the mix uses too
    texts = mixed_texts(docs, mix)
    assert texts.columns == docs.columns
    assert sum(len(r.text.split()) for r in texts.collect()) == sum(taken.values())


def test_shards_fit(docs, rows, no_docs):
    found = assign_shards(docs, ["doc_id"], 6000).collect()
    assert len(found) == len(rows)
    total = Counter()
    for r in found:
        total[r.shard] += len((r.text or "").encode())
    assert max(total.values()) <= 6000 and {r.shard: r.shard_bytes for r in found} == dict(total)
    for a in total:  # no bucket was split without need, and no prefix covers another
        assert not any(b != a and b.startswith(a) for b in total)
        assert not a or sum(n for b, n in total.items() if b.startswith(a[:-1])) > 6000
    assert assign_shards(no_docs, ["doc_id"], 6000).collect() == []
    # one key can't be split
    assert {r.shard_bytes > 6000 for r in assign_shards(docs, ["id"], 6000).collect()} == {True}


def test_pipeline(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    rows = out.collect()
    assert {"doc_id", "text", "lang", "source", "n_chars", "shard"} <= set(out.columns)
    assert len({r.doc_id for r in rows}) > 100


def test_leaks_are_dropped_by_row(spark, tmp_path):
    # made up for the test: one id stands on a leak and on a clean text, and another leak has no id
    item = "Seven amber kites circle the old lighthouse while nobody counts the passing grey ferries below it."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"So they say: {item}"), (1, "Clean words only."), (None, item), (None, "Clean too."), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, rows[1:2] + rows[3:]))
