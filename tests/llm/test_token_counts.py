"""Token counts against the tokenizer's own."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from gridledger.llm.token_counts import Transducer, count_tokens

ODD = ["a", "b", "s", "t", "r", "e", "l", "'", "'s", "'re", "'ll", " ", "  ", "\n", "\t", "1", "23", "!", "...", "é", "中", "語", "\xa0", "\x1c", "🙂", "²", "<|endoftext|>", "<|", "the", "aaaa", "-----", "\x85"]


@pytest.fixture(scope="module")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_chunks_of_any_size_give_the_same_counts(definition):
    # made-up strings
    rng, machine, tokenizer = random.Random(1), Transducer(definition), Tokenizer.from_str(definition)
    for _ in range(4000):
        text = "".join(rng.choice(ODD) for _ in range(rng.randrange(0, 25)))
        assert machine.count(text, rng.choice([1, 2, 3, 7, 1000])) == len(tokenizer.encode(text, add_special_tokens=False).ids), text


def test_every_row_is_counted(spark, definition, docs, rows, no_docs):
    tokenizer = Tokenizer.from_str(definition)
    odd = [(None, "no id", "en", "s", 1, 0, ""), (1, "one id, two texts", "en", "s", 1, 0, ""), (9999, "word " * 100_000 + "x" * 50_000, "en", "s", 1, 0, "")]
    got = count_tokens(docs.union(spark.createDataFrame(odd, docs.schema)), definition).collect()
    want = [(r[0], r[1] or "") for r in rows + odd]
    counts = [len(tokenizer.encode(text, add_special_tokens=False).ids) for _, text in want]
    assert sorted(map(tuple, got), key=repr) == sorted(((i, len(t.encode()), n, n > 1024) for (i, t), n in zip(want, counts, strict=True)), key=repr)
    assert count_tokens(no_docs, definition).count() == 0
