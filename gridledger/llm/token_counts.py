"""Exact token counts of texts from a tokenizer compiled into a finite-state transducer."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridledger.functions.text import UNICODE_WHITE_SPACE

# What the split pattern of byte-level vocabularies cuts off after an apostrophe that begins a piece
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# White space after another character always begins a new piece, so a text is a row of such stretches
STRETCH = re.compile(f"[{UNICODE_WHITE_SPACE}]*[^{UNICODE_WHITE_SPACE}]+|[{UNICODE_WHITE_SPACE}]+")
CHUNK = 1 << 16
# A worker that has compiled so many moves starts anew; counts don't depend on it
MOST_MOVES, MOST_STRETCHES = 200_000, 1_000_000


class State(dict):
    """Moves by character: the next state, and by how much the tokens of the text so far rise (or fall)."""

    __slots__ = ("at",)


class Chunk(NamedTuple):
    """What a chunk adds to any text before it: the tokens between its edges, and the open stretches at its edges."""

    open: list[str]
    tokens: int


class Merges:
    """Byte-pair merges as a deterministic machine over symbols.

    The last token of a text's first n symbols is the one token that fits the last token before it, and whether
    two tokens fit depends on them alone. So the machine keeps the places from which a token may still grow, each
    with the symbols since, the last token before it, and how many tokens fewer there are up to it.
    """

    start = (("", None, 0),)

    def __init__(self, vocabulary, merges):
        self.ranks = {tuple(pair): i for i, pair in enumerate(merges)}
        self.made = {a + b: (i, a, b) for (a, b), i in self.ranks.items()}
        self.known: dict[str, int] = dict.fromkeys(vocabulary, 1)  # 1: a token, 2: tokens begin so, 3: both
        for start in {token[:i] for token in vocabulary for i in range(1, len(token))}:
            self.known[start] = self.known.get(start, 0) + 2
        self.whole = lru_cache(1 << 16)(lambda token: self.merged(token) == [token])

    def merged(self, symbols: str) -> list[str]:
        parts = list(symbols)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, left: str | None, right: str) -> bool:
        """Whether ``right`` stays a token after ``left``: no merge across their border comes before their own.

        The merges that made the two are undone from the last to the first; equal merges happen from left to right.
        """
        if left is None:
            return self.whole(right)
        before = len(self.ranks)
        while True:
            if self.ranks.get((left, right), before) < before:
                return False
            one, two = self.made.get(left), self.made.get(right)
            if one and (not two or one[0] > two[0]):
                before, left = one[0], one[2]
            elif two:
                before, right = two[0] + 1, two[1]
            else:
                return True

    def move(self, places: tuple, symbols: str) -> tuple[tuple, int]:
        """The places after more symbols, and by how much the number of tokens changes."""
        change = 0
        for symbol in symbols:
            token, rise, on = None, 0, []
            for since, before, less in places:
                grown = since + symbol
                known = self.known.get(grown, 0)
                if known & 1 and token is None and self.fits(before, grown):
                    token, rise = grown, less + 1
                if known & 2:
                    on.append((grown, before, less))
            places = (*[(since, before, less - rise) for since, before, less in on], ("", token, 0))
            change += rise
        return places, change


class Transducer:
    """A byte-level BPE tokenizer (a ``tokenizers`` JSON file) as a machine that reads characters and counts tokens.

    States are compiled when a text first needs them. A state is the kind of piece that the text is in (letters,
    digits, white space or others), the state of the merges inside the piece, and what the next character may
    still change: white space gives its last character to the piece that follows, and an apostrophe may begin a
    contraction.
    """

    def __init__(self, definition: str):
        content = json.loads(definition)
        split, model = content["pre_tokenizer"], content["model"]
        if content["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"] or model["type"] != "BPE":
            raise ValueError("only byte-level BPE tokenizers without normalizer and prefix space can be compiled")
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merges = Merges(model["vocab"], merges)
        special = [re.escape(token["content"]) for token in content["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.pieces = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.kind = lru_cache(1 << 16)(self._kind)
        self.states: dict[tuple, State] = {}
        self.stretches: dict[str, int] = {}
        self.moves = 0

    def _kind(self, char: str) -> tuple[str, str]:
        """A character's kind, shown by what it joins, and its bytes as the symbols that merges are written in."""
        symbols = "".join(piece for piece, _ in self.pieces("a" + char))[1:]
        return next((kind for kind, other in (("letter", "a"), ("digit", "1"), ("other", "!")) if len(self.pieces(other + char)) == 1), "space"), symbols

    def state(self, *at) -> State:
        if at not in self.states:
            self.states[at] = State()
            self.states[at].at = at
        return self.states[at]

    def begin(self, char: str) -> tuple[State, int]:
        """A new piece that begins with ``char``."""
        kind, symbols = self.kind(char)
        places, tokens = self.merges.move(Merges.start, symbols)
        return self.state(kind, places, (char, tokens) if kind == "space" else char if char == "'" else None), tokens

    def move(self, state: State, char: str) -> tuple[State, int]:
        """Compile the move from a state by a character."""
        kind, places, note = state.at
        new, symbols = self.kind(char)
        if kind == "space" and new != "space":
            last, rise = note
            if last != " ":  # the last white space becomes a piece of its own
                after, tokens = self.begin(char)
                return after, tokens + self.begin(last)[1] - rise
            places, tokens = self.merges.move(Merges.start, self.kind(last)[1] + symbols)
            return self.state(new, places, None), tokens - rise
        if isinstance(note, str) and note[1:] + char in CONTRACTIONS:
            whole = self.merges.move(Merges.start, note + char)[1]
            return self.state("", (), None), whole - sum(self.begin(c)[1] for c in note)
        if new != kind:
            after, tokens = self.begin(char)
            if note == "'" and char in "rvl":
                after = self.state(*after.at[:2], note + char)
            return after, tokens
        places, tokens = self.merges.move(places, symbols)
        return self.state(kind, places, (char, tokens) if kind == "space" else None), tokens

    def walk(self, state: State, text: str) -> tuple[State, int]:
        """The state after a text, read character by character, and by how much the tokens rise."""
        total = 0
        for char in text:
            step = state.get(char)
            if step is None:
                step = state[char] = self.move(state, char)
                self.moves += 1
            state, tokens = step
            total += tokens
        return state, total

    def tokens(self, stretches: list[str]) -> int:
        """Tokens of stretches, each a single move once it has been read by characters."""
        total, known = 0, self.stretches
        for stretch in stretches:
            found = known.get(stretch)
            if found is None:
                found = known[stretch] = self.walk(self.state("", (), None), stretch)[1]
            total += found
        return total

    def chunk(self, stretches: list[str], tokens: int = 0) -> Chunk:
        """Count all but the first and the last stretch, which neighbours may continue."""
        return Chunk(stretches[:1] + stretches[1:][-1:], tokens + self.tokens(stretches[1:-1]))

    def join(self, left: Chunk, right: Chunk) -> Chunk:
        """Two neighbouring chunks as one. Joining is associative, so chunks can be joined in any bracketing."""
        between = STRETCH.findall(left.open[-1] + right.open[0])
        return self.chunk(left.open[:-1] + between + right.open[1:], left.tokens + right.tokens)

    def count(self, text: str, size: int = CHUNK) -> int:
        """Tokens of a whole text. Chunks are read on their own, then joined in pairs, pairs of pairs and so on."""
        if self.moves > MOST_MOVES:
            self.states, self.moves = {}, 0
        if len(self.stretches) > MOST_STRETCHES:
            self.stretches = {}
        parts = self.special.split(text)
        total = len(parts) - 1  # special tokens stand between the parts
        for part in filter(None, parts):
            chunks = [self.chunk(STRETCH.findall(part[i : i + size])) for i in range(0, len(part), size)]
            while len(chunks) > 1:
                pairs = zip(chunks[::2], chunks[1::2])
                chunks = [self.join(*pair) for pair in pairs] + (chunks[-1:] if len(chunks) % 2 else [])
            total += chunks[0].tokens + self.tokens(chunks[0].open)
        return total


@lru_cache(2)
def compiled(definition: str) -> Transducer:
    """The machine of a tokenizer, kept by a worker for its next tasks."""
    return Transducer(definition)


def count_tokens(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text", limit: int = 1024) -> DataFrame:
    """Tokens of every whole text by the tokenizer whose JSON ``definition`` is given, without added special tokens.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens). Null texts are empty and
    have no tokens. Every row is counted, those that repeat an id or have none too. Other columns are not read.
    Texts stay where they are read; a task holds one batch of them and at most about MOST_MOVES compiled moves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.octet_length(whole).cast("long").alias("n_bytes"), whole.alias("text"))

    def count(batches):
        machine = compiled(shared.value)
        for batch in batches:
            tokens = [machine.count(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizers`` is the folder of vocabularies, by default that in TOKENIZER_DIR."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), file.read())
