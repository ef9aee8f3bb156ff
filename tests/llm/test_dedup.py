"""Repeated passages and near duplicates against brute force."""

from __future__ import annotations

import re

import numpy as np

from gridledger.llm.components import components
from gridledger.llm.repeated_bytes import gram_of, remove_repeated_bytes
from gridledger.llm.repeated_windows import levels, remove_repeated_windows
from gridledger.llm.shingle_join import near_duplicates
from gridledger.llm.suffixes import Suffixes

WORD = r"[^\x20\x09-\x0D]+"


def test_levels_double_up_to_the_window():
    assert levels(10, 20) == [10, 20]
    assert levels(5, 20) == [5, 10, 20]
    assert levels(6, 20) == [6, 12, 20]
    assert levels(20, 20) == [20]


def check_windows(rows, result, window):
    seen, want = set(), {}
    for row in rows:
        words = re.findall(WORD, row[1] or "")
        gone = [False] * len(words)
        for a in range(len(words) - window + 1):
            key = tuple(words[a : a + window])
            if key in seen:
                gone[a : a + window] = [True] * window
            seen.add(key)
        want[row[0]] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in result} == want
    assert any(n for _, n, _ in want.values())


def test_repeated_windows(docs, rows):
    check_windows(rows, remove_repeated_windows(docs, block_bytes=9000).collect(), 20)
    check_windows(rows, remove_repeated_windows(docs, window=12, first=3, block_bytes=20000).collect(), 12)


def test_repeated_bytes(docs, rows):
    seen, want = set(), {}
    for row in rows:
        raw = (row[1] or "").encode()
        gone, new = [False] * len(raw), []
        for a in range(len(raw) - 49):
            new.append(raw[a : a + 50])
            if new[-1] in seen:
                gone[a : a + 50] = [True] * 50
        seen.update(new)
        want[row[0]] = (len(raw), sum(gone), bytes(c for c, g in zip(raw, gone, strict=True) if not g))
    found = remove_repeated_bytes(docs, block_bytes=9000).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == want
    for r in found:
        assert sum(x["last"] - x["first"] + 1 for x in r.removed) == r.n_removed


def test_suffixes_sort_like_bytes():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 99, 3000).astype(np.uint8)
    text[1000:1200] = text[:200]
    suffixes = Suffixes(text, 50)
    starts = rng.permutation(2950)
    order = suffixes.sort(starts)
    got = [bytes(suffixes.text[i : i + 50]) for i in starts[order]]
    assert got == sorted(got)
    assert list(suffixes.equal_neighbours(starts[order]))[1:] == [a == b for a, b in zip(got, got[1:], strict=False)]


def test_near_duplicates(docs, rows):
    sets = {}
    for row in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        sets[row[0]] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        before = dict(label)
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                    label[i] = min(label[i], label[j])
        if label == before:
            break
    found = near_duplicates(docs, block_bytes=9000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), label[i]) for i, s in sets.items()}
    assert len(set(label.values())) < len(label) - 20


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 51), (51, 50), (7, 7)], "a long, b long")
    found = {r.node: r.label for r in components(edges).collect()}
    assert found == {i: 0 for i in range(21)} | {50: 50, 51: 50}


def test_empty_tables(no_docs):
    assert remove_repeated_windows(no_docs).collect() == []
    assert remove_repeated_bytes(no_docs).collect() == []
    assert near_duplicates(no_docs).collect() == []


def test_equal_suffixes_are_merged_once(monkeypatch):
    # made-up text: one passage 200 times, each time after another number
    text = np.frombuffer(b"".join(b"%04d" % i + b"the same passage stands here again and again, whatever number comes first" for i in range(200)), np.uint8)
    merged = []
    merge = Suffixes._merge
    monkeypatch.setattr(Suffixes, "_merge", lambda self, starts, *rest: merged.append(len(starts)) or merge(self, starts, *rest))
    suffixes, starts = Suffixes(text, 50), np.arange(len(text) - 50)
    order = suffixes.sort(starts)
    got = [bytes(suffixes.text[i : i + 50]) for i in starts[order]]
    assert got == sorted(got)
    assert sum(merged) < len(starts) / 1.5


def test_grams_grow_with_the_window():
    assert [gram_of(window) for window in (24, 50, 100)] == [16, 24, 48]
