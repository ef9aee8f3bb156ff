"""The hash tree against one built level by level in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gridledger.llm.merkle import folded_root, leaf_hash, manifest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS])


def tree(nodes):
    """Root, and for each node its siblings from below."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            siblings[i] += [nodes[j] for j in (place ^ 1,) if j < len(nodes)]
            at[i] = place // 2
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


@pytest.mark.parametrize("height", [2, 12])
def test_manifest_equals_a_tree_built_level_by_level(spark, docs, height):
    # made-up rows; one stands three times, two have no id
    odd = spark.createDataFrame([(3, "again", "de", None, 5, 0, "x")] * 3 + [(None, "a", "en", "s", 1, 0, ""), (None, "b", "en", "s", 1, 0, "")], docs.schema)
    table = docs.union(odd)
    rows = [r.asDict() for r in table.collect()]
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    want, subroots = [], []
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r)))
        root, siblings = tree([leaf_of(r) for r in ordered])
        subroots.append(root)
        want.append((root, [(r["doc_id"], leaf_of(r)) for r in ordered], siblings))
    root, upper = tree(subroots)
    expected = sorted(
        (repr(i), leaf, subroot, root, "".join(s + up)) for (subroot, leaves, siblings), up in zip(want, upper, strict=True) for (i, leaf), s in zip(leaves, siblings, strict=True)
    )
    found = manifest(table, leaf_hash(*[F.col(c) for c in FIELDS]), height=height)
    got = found.withColumn("again", folded_root(F.col("leaf"), F.col("path"))).withColumn("other", folded_root(F.sha2("leaf", 256), F.col("path"))).collect()
    assert sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, "".join(p[1:] for p in r.path)) for r in got) == expected
    assert all(r.again == root and r.other != root for r in got)


def test_empty_table_has_no_rows(no_docs):
    assert manifest(no_docs, leaf_hash(F.col("doc_id"))).count() == 0


def test_one_row_is_its_own_root(docs):
    row = manifest(docs.where("doc_id = 3"), leaf_hash(F.col("doc_id"))).first()
    assert row.root == row.leaf == row.subroot == digest("1:3") and row.path == []
