"""Exact byte-pair token counts of every prefix of a text.

A byte-pair encoding has two properties that make counting cheap. A text is
first split into pieces that never share a token, so counts add up over
pieces. Inside a piece, the encoding of a prefix is the encoding of a shorter
prefix plus one last token, and that last token is the only one that can
follow the shorter prefix's last token unmerged. A dynamic programme over the
prefixes of a piece therefore finds the count at every prefix in one pass over
its bytes, with an automaton that knows which tokens end at each of them.
Questions about truncation and budgets read those counts instead of encoding
the cut text again. Words repeat across texts and are counted once per task,
and the new ones of many texts are merged side by side.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.texts import large_text

# How byte-level vocabularies split a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same split in the faster standard engine, for the characters on which both agree.
PLAIN_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
NOT_PLAIN = r"[^\t\n\r -~¡-±´-¸º»¿-ɏ‐-‧]"
# A space inside white space, which is split as a whole. Any other space begins a piece.
INNER_SPACE = r" (?<=\s )(?!\S)"
KEPT_PIECES = 1_000_000
NO_MERGE = (1 << 60, -1)
TEXTS = 1024  # whose new words are merged side by side
SHORT_PIECE = 64  # bytes; longer pieces need too many rounds


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabulary files write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordCounter(dict):
    """Text between two spaces -> number of tokens with the space before it, filled on demand."""

    def __init__(self, pieces: PrefixCounter):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> int:
        if len(self) > KEPT_PIECES:
            self.clear()
        n = self[word] = self.pieces.count_pieces(" " + word)
        return n


class TokenEnds(dict):
    """The tokens that end at a place in a piece, longest first; next byte -> the state after it."""

    def __init__(self, counter: PrefixCounter, read: bytes):
        super().__init__()
        self.counter, self.read = counter, read
        ends = [(len(read) - i, counter.ids.get(read[i:])) for i in range(len(read))]
        self.tokens = [(size, token) for size, token in ends if token is not None]

    def __missing__(self, byte: int) -> TokenEnds:
        found = self[byte] = self.counter.state(self.read + bytes([byte]))
        return found


class PrefixCounter(dict):
    """Piece -> number of tokens, filled on demand by the prefix programme."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()

        def plain(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.ids = {plain(t): i for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
        self.tokens = {i: t for t, i in self.ids.items()}
        self.begun = {t[:n] for t in self.ids for n in range(len(t) + 1)}
        self.states: dict[bytes, TokenEnds] = {}
        self.start = self.state(b"")
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = map(plain, pair.split(" ") if isinstance(pair, str) else pair)
            self.merges[self.ids[a], self.ids[b]] = (rank, self.ids[a + b])
        self.follows: dict[tuple[int, int], bool] = {}
        pairs = sorted((a << 32 | b, *merged) for (a, b), merged in self.merges.items())
        self.pairs, self.ranks, self.results = np.array(pairs, np.int64).reshape(-1, 3).T.copy()
        self.letters = np.array([self.ids.get(bytes([b]), -1) for b in range(256)], np.int64)
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.pieces, self.plain, self.odd = regex.compile(PIECES), re.compile(PLAIN_PIECES), re.compile(NOT_PLAIN)
        self.inner_space, self.words = re.compile(INNER_SPACE), WordCounter(self)

    def state(self, read: bytes) -> TokenEnds:
        """The state after some bytes, of which only the longest end that begins a token matters."""
        while read not in self.begun:
            read = read[1:]
        if read not in self.states:
            self.states[read] = TokenEnds(self, read)
        return self.states[read]

    def merged(self, out: list[int]) -> list[int]:
        """The encoding of adjacent symbols, by merging the best pair again and again."""
        merge = self.merges.get
        agenda = [merge(pair, NO_MERGE) for pair in zip(out, out[1:])]
        while agenda and (best := min(agenda)) is not NO_MERGE:
            at = agenda.index(best)
            out[at : at + 2] = [best[1]]
            del agenda[at]
            if at:
                agenda[at - 1] = merge((out[at - 1], out[at]), NO_MERGE)
            if at < len(agenda):
                agenda[at] = merge((out[at], out[at + 1]), NO_MERGE)
        return out

    def stays(self, last: int, token: int) -> bool:
        """Whether ``token`` after ``last`` (-1: after nothing) is left unmerged."""
        if len(self.follows) > KEPT_PIECES:
            self.follows.clear()
        before = [] if last < 0 else [last]
        letters = b"".join(self.tokens[t] for t in (*before, token))
        same = self.merged([self.ids[letters[i : i + 1]] for i in range(len(letters))]) == [*before, token]
        self.follows[last, token] = same
        return same

    def prefixes(self, piece: bytes) -> list[int]:
        """Token counts of ``piece[:0]``, ``piece[:1]``, ... ``piece``."""
        counts, last = [0], [-1]
        follows, state = self.follows.get, self.start
        for end, byte in enumerate(piece, 1):
            state = state[byte]
            for size, token in state.tokens:
                before = last[end - size]
                known = follows((before, token))
                if known or known is None and self.stays(before, token):
                    counts.append(counts[end - size] + 1)
                    last.append(token)
                    break
        return counts

    def __missing__(self, piece: str) -> int:
        if len(self) > KEPT_PIECES:
            self.clear()
        n = self[piece] = self.prefixes(piece.encode())[-1]
        return n

    def ranked(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, merged token) of each pair of tokens; pairs that do not merge come last."""
        pair = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        found = self.pairs[at] == pair
        return np.where(found, self.ranks[at], NO_MERGE[0]), self.results[at]

    def merged_sizes(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each piece, none empty. A round merges the best pair of every piece."""
        size = np.array([len(p) for p in pieces], np.int64)
        tokens, piece = self.letters[np.frombuffer(b"".join(pieces), np.uint8)], np.repeat(np.arange(len(pieces)), size)
        rank, result = self.ranked(tokens, np.append(tokens[1:], 0))
        rank[np.append(piece[1:] != piece[:-1], True)] = NO_MERGE[0]
        while len(tokens):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            held = np.diff(starts, append=len(piece))
            best = np.repeat(np.minimum.reduceat(rank, starts), held)
            hits = np.flatnonzero((rank == best) & (best < NO_MERGE[0]))
            hits = hits[np.diff(piece[hits], prepend=-1) != 0]
            size[piece[hits]] -= 1
            tokens[hits] = result[hits]
            # The second token of a merged pair goes, as do pieces without a pair to merge.
            keep = best < NO_MERGE[0]
            keep[hits + 1] = False
            hits = (np.cumsum(keep) - 1)[hits]
            tokens, piece, rank, result = tokens[keep], piece[keep], rank[keep], result[keep]
            changed = np.concatenate([hits, hits[hits > 0] - 1])
            after = np.minimum(changed + 1, len(tokens) - 1)
            rank[changed], result[changed] = self.ranked(tokens[changed], tokens[after])
            rank[changed[(piece[after] != piece[changed]) | (after == changed)]] = NO_MERGE[0]
        return size

    def learn(self, texts: list[str]) -> None:
        """Count the words of some texts that are new, all their pieces side by side."""
        for known in (self, self.words):
            if len(known) > KEPT_PIECES:
                known.clear()
        found = set()
        for text in texts:
            found.update(text.split(" "))
        split = {word: self.split(" " + word) for word in found if word not in self.words}
        new = {piece: piece.encode() for pieces in split.values() for piece in pieces if piece not in self}
        new = {piece: data for piece, data in new.items() if len(data) <= SHORT_PIECE}
        if new:
            self.update(zip(new, self.merged_sizes(list(new.values())).tolist()))
        self.words.update((word, sum(map(self.__getitem__, pieces))) for word, pieces in split.items())

    def split(self, text: str) -> list[str]:
        return (self.pieces if self.odd.search(text) else self.plain).findall(text)

    def count_pieces(self, text: str) -> int:
        return sum(map(self.__getitem__, self.split(text)))

    def count_words(self, text: str) -> int:
        """Tokens of a text without special strings, cut at spaces where that cuts no piece."""
        if self.inner_space.search(text):
            return self.count_pieces(text)
        first, space, others = text.partition(" ")
        return self.count_pieces(first) + (sum(map(self.words.__getitem__, others.split(" "))) if space else 0)

    def count(self, text: str) -> int:
        """Tokens of the whole text; a special string in it is one token."""
        parts = self.special.split(text) if "<" in text else [text]
        return len(parts) - 1 + sum(map(self.count_words, parts))

    def truncation(self, text: str, budget: int) -> int:
        """Characters of the longest prefix before which no prefix exceeds ``budget`` tokens."""
        used = at = 0
        for i, part in enumerate(self.special.split(text)):
            if i:
                found = self.special.match(text, at)
                if used == budget:
                    return at
                used, at = used + 1, found.end()
            for piece in self.split(part):
                if used + self[piece] > budget or len(piece.encode()) > budget - used:
                    counts, size = self.prefixes(piece.encode()), 0
                    for j, c in enumerate(piece):
                        size += len(c.encode())
                        if used + counts[size] > budget:
                            return at + j
                used, at = used + self[piece], at + len(piece)
        return at


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(
    df: DataFrame, vocabulary: str, *, key: str = "doc_id", text: str = "text", budget: int | None = None
) -> DataFrame:
    """(key, n_bytes, n_tokens) of each whole text, and with ``budget`` also ``n_kept_chars``.

    ``vocabulary`` is the path of a byte-level BPE file in the tokenizers
    library's JSON format, readable on every executor. Counts equal that
    library's, without added begin or end tokens. ``n_kept_chars`` is where to
    cut the text to stay within ``budget`` tokens. A null text counts as
    empty; repeated rows stay; other columns are not returned.
    """
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(vocabulary)
        for batch in batches:
            texts = large_text(batch.column(1))
            strings = texts.to_pylist()
            found = []
            for at in range(0, len(strings), TEXTS):
                counts.learn(strings[at : at + TEXTS])
                found += map(counts.count, strings[at : at + TEXTS])
            out = [
                batch.column(0),
                pa.array([len(s.encode()) for s in strings], pa.int64()),
                pa.array(found, pa.int64()),
            ]
            names = ["key", "n_bytes", "n_tokens"]
            if budget is not None:
                out.append(pa.array([counts.truncation(s, budget) for s in strings], pa.int64()))
                names.append("n_kept_chars")
            yield pa.RecordBatch.from_arrays(out, names=names)

    schema = f"key {kind}, n_bytes long, n_tokens long" + ", n_kept_chars long" * (budget is not None)
    found = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(run, schema)
    return found.withColumnRenamed("key", key)
