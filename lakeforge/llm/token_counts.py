"""Exact token counts by a finite-state machine compiled from a BPE tokenizer.

The machine reads the bytes of a word and keeps, for every place where a token that is
still open may have begun, the token that ends there.  That is enough to know how the
word read so far is tokenized, so each transition carries the change in the number of
tokens.  States and transitions are compiled when a word first needs them.

Texts are read in chunks.  A chunk's effect is a map: white space brings the machine
back to its start, so all entry states agree from the first white space on, and only the
text before it and after the last one depends on the neighbours.  The maps compose
associatively; a text's count is their product by pairwise reduction.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeforge.llm.byte_bpe import read_file
from lakeforge.llm.units import per_worker

CHUNK_CHARS = 1 << 16
#: The machine and the word counts are compiled anew once they hold this many entries.
LIMIT = 800_000


def byte_symbols() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves and the others for the characters from
    U+0100 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class Node:
    """A prefix of tokens; ``inner`` and ``last`` are the tokens spelled by it, inside a word and at its end."""

    __slots__ = ("inner", "last", "next")

    def __init__(self) -> None:
        self.next: dict[str, Node] = {}
        self.inner: str | None = None
        self.last: str | None = None


class State:
    """Open places as (node, token that ends there, tokens since), with known transitions.

    ``end`` is the number of tokens to add if the word ends here.
    """

    __slots__ = ("end", "next", "places")

    def __init__(self, places: tuple, end: int):
        self.places = places
        self.end = end
        self.next: dict[str, tuple[State, int]] = {}


class WordMachine:
    """Counts the tokens of words for a BPE with an end-of-word suffix."""

    def __init__(self, merges: list[tuple[str, str]], vocabulary: dict[str, int], suffix: str):
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.suffix = suffix
        self.root = Node()
        for token in vocabulary:
            last = token.endswith(suffix)
            node = self.root
            for symbol in token.removesuffix(suffix):
                node = node.next.setdefault(symbol, Node())
            if last:
                node.last = token
            else:
                node.inner = token
        self.apart: dict[tuple[str | None, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = State(((self.root, None, 0),), 0)

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(self.suffix):
            token = token.removesuffix(self.suffix)
            return [*token[:-1], token[-1] + self.suffix]
        return list(token)

    def merge(self, parts: list[str]) -> list[str]:
        """Tokens of a short sequence of symbols by the merge rules."""
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, len(self.ranks)) for pair in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == len(self.ranks):
                break
            at = ranks.index(rank)
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2:]]
        return parts

    def _stay_apart(self, left: str | None, right: str) -> bool:
        """Whether two neighbouring tokens are what the rules make of their symbols."""
        found = self.apart.get((left, right))
        if found is None:
            tokens = [right] if left is None else [left, right]
            found = self.merge([s for t in tokens for s in self._symbols(t)]) == tokens
            self.apart[left, right] = found
        return found

    def _compile(self, state: State, symbol: str) -> tuple[State, int]:
        places, token, change, end = [], None, 0, 0
        for node, before, since in state.places:
            child = node.next.get(symbol)
            if child is None:
                continue
            if child.inner is not None and token is None and self._stay_apart(before, child.inner):
                token, change = child.inner, since + 1
            if child.last is not None and self._stay_apart(before, child.last):
                end = since + 1
            if child.next:
                places.append((child, before, since))
        places = (*((n, t, s - change) for n, t, s in places), (self.root, token, 0))
        key = (*((id(n), t, s) for n, t, s in places), end - change)
        found = self.states.setdefault(key, State(places, end - change))
        state.next[symbol] = found, change
        return found, change

    def count(self, word: str) -> int:
        """Tokens of a word given as byte symbols."""
        state, total = self.start, 0
        for symbol in word:
            step = state.next.get(symbol) or self._compile(state, symbol)
            state = step[0]
            total += step[1]
        return total + state.end


class Effect(NamedTuple):
    """What a chunk does: text before its first white space, tokens between, text after its last.

    Without white space there is only ``head``, and ``tail`` is None.
    """

    head: str
    count: int
    tail: str | None


class TokenCounter:
    """Counts tokens as the tokenizers library does for a lower-casing word-level BPE file."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        model = config["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.machine = WordMachine(merges, model["vocab"], model["end_of_word_suffix"])
        self.normalize = Tokenizer.from_str(definition.decode("utf-8")).normalizer.normalize_str
        self.pieces = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.symbols = str.maketrans(dict(enumerate(byte_symbols())))
        special = [re.escape(t["content"]) for t in config["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of a text without white space."""
        if word.isascii() and word.isprintable() and not self.special.search(word):
            return sum(map(self.machine.count, self.pieces(word.lower())))  # already normal, and its own byte symbols
        count = len(self.special.findall(word))
        for part in self.special.split(word):
            for piece in self.pieces(self.normalize(part)) if part else ():
                count += self.machine.count(piece.encode("utf-8").decode("latin-1").translate(self.symbols))
        return count

    def _count_words(self, words: list[str]) -> int:
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > LIMIT:
            self.known, new = {}, set(words)
        if len(self.machine.states) > LIMIT:
            self.machine.reset()
        self.known.update((w, self.count_word(w)) for w in new)
        return sum(map(self.known.__getitem__, words))

    def effect(self, chunk: str) -> Effect:
        for space in "\t\n\v\f\r":
            chunk = chunk.replace(space, " ")
        words = chunk.split(" ")
        if len(words) == 1:
            return Effect(chunk, 0, None)
        return Effect(words[0], self._count_words([w for w in words[1:-1] if w]), words[-1])

    def compose(self, left: Effect, right: Effect) -> Effect:
        if left.tail is None:
            return right._replace(head=left.head + right.head)
        if right.tail is None:
            return left._replace(tail=left.tail + right.head)
        between = self._count_words([left.tail + right.head])
        return Effect(left.head, left.count + between + right.count, right.tail)

    def count(self, text: str) -> int:
        effects = [self.effect(text[i: i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)] or [Effect("", 0, None)]
        while len(effects) > 1:
            paired = [self.compose(a, b) for a, b in zip(effects[::2], effects[1::2])]
            effects = paired + effects[2 * len(paired):]
        head, count, tail = effects[0]
        return count + self._count_words([head, tail or ""])


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``docs``.

    ``n_tokens`` is what the tokenizers library gives for the whole text without added
    tokens; NULL counts as empty and has none.  ``over_limit`` tells whether a text has more
    than ``limit``.  Other columns are ignored; repeated rows stay.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_file(docs, tokenizer_path))
    key = sha256(definition.value).hexdigest()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = per_worker(("counts", key), lambda: TokenCounter(definition.value))
        for batch in batches:
            counts = [counter.count(text) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:2], pa.array(counts, pa.int64()), pa.array([n > limit for n in counts], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text")).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
