"""Merge-based SentencePiece encoding with seeded dropout, and its exact inverse.

A merge agenda holds every pair of neighbouring symbols that forms a known
piece; the best-scored pair merges first, the leftmost among equals. With
dropout, each candidate that comes up is skipped if its keyed hash is small
enough. The key is made of the seed, the row, the word and how often the word
stood in the text before, so a word is split anew wherever it stands, an edit
leaves the splits of all other words alone, one seed always gives the same
segmentation and another seed a different one. Every segmentation decodes to
the same text. Pieces never hold a word mark after another character, so text
is cut into words. Each task remembers how a word splits when no candidate is
skipped; the agendas of all other words run side by side, one candidate of each
a turn.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.llm.texts import large_text, mix, slices

MARK = "▁"  # stands for a space inside pieces
KEPT_CHUNKS = 1_000_000
SLICE_BYTES = 1 << 21
REPEATED_CHUNK = 22  # longer ones rarely recur
PLACE_BITS = 5  # enough for the place of a pair in such a word
SIDE_BY_SIDE = 4096  # words whose agendas then stay in the processor's cache
NO_PAIR = np.int32(2**31 - 1)
TRIES = 3  # candidates a character, at most: each merge offers two new pairs
STEP = np.uint64(0x9E3779B97F4A7C15)  # between the keys of neighbouring candidates
LONG_CHUNK = 100
NEVER = float("inf")
LETTER = "[A-Za-zÀ-ÖØ-öø-ɏ]"


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges of the given starts and sizes, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class DropoutCodec:
    """Encoder and decoder for one merge-type model file."""

    def __init__(self, path: str, dropout: float, seed: int):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        usable = [
            i for i in range(len(self.pieces))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        ]
        if any(re.search(f"[^{MARK}]{MARK}|\\n|{LETTER}[.,;:!?]", self.pieces[i]) for i in usable):
            raise ValueError("the model has pieces that reach over the ends of words")
        self.ids = {self.pieces[i]: i for i in usable}
        self.order = {self.pieces[i]: (-model.get_score(i)) for i in usable}
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(len(self.pieces)) if model.is_byte(i)}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte pieces, so some texts would not decode")
        self.bytes = [p.replace(MARK, " ").encode() for p in self.pieces]
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        self.seed = seed
        self.limit = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
        self.chunks = re.compile(f"\\n+|{MARK}*{LETTER}+(?![^{MARK}.,;:!?\\n])|{MARK}*[^{MARK}\\n]+|{MARK}+")
        self.letters = {p for p in self.ids if len(p) == 1}
        self.letter_parts = np.zeros(max(map(ord, self.letters), default=0) + 1, np.int32)
        for letter in self.letters:
            self.letter_parts[ord(letter)] = self.ids[letter] + 1
        # All pairs of pieces that form a piece, sorted, with their rank in the agenda and the part that they become.
        names = list(self.ids)
        ranks = np.unique([self.order[p] for p in names], return_inverse=True)[1].tolist()
        pairs = sorted(
            ((self.ids[p[:i]] + 1) * (len(self.pieces) + 1) + self.ids[p[i:]] + 1, rank << PLACE_BITS, self.ids[p] + 1)
            for p, rank in zip(names, ranks) for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids
        )
        self.pairs, self.pair_ranks, self.pair_parts = np.array([*pairs, (2**63 - 1, NO_PAIR, 0)], np.int64).T.copy()
        self.forget()

    def forget(self) -> None:
        """Start with no words but the two special ones: any long chunk, and a mark that the text itself holds."""
        self.numbers = {"": 1}
        mark = [self.byte_ids[b] for b in MARK.encode()]
        self.whole = np.array(mark, np.int32)  # the ids of all words, one after another
        self.starts, self.sizes, self.tries = np.zeros(2, np.int64), np.array([0, len(mark)]), np.zeros(2, np.int64)
        self.hashes, self.plain = np.zeros(2, np.uint64), np.zeros(2, bool)

    def learn(self, chunks: list[str]) -> None:
        """Number new words and segment them without skips."""
        plain = np.array([self.letters.issuperset(c) for c in chunks], bool)
        ids, sizes, tries = self.merge_together([c for c, p in zip(chunks, plain) if p], None)
        odd = [self.segment(c, ()) for c, p in zip(chunks, plain) if not p]
        for own, kind in (([c for c, p in zip(chunks, plain) if p], True), ([c for c, p in zip(chunks, plain) if not p], False)):
            self.numbers.update(zip(own, range(len(self.numbers) + 1, len(self.numbers) + 1 + len(own))))
            self.hashes = np.append(self.hashes, np.array([xxhash.xxh64_intdigest(c) for c in own], np.uint64))
            self.plain = np.append(self.plain, np.full(len(own), kind))
        sizes = np.append(sizes, np.array([len(i) for i, _ in odd], np.int64))
        self.starts = np.append(self.starts, len(self.whole) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.tries = np.append(self.tries, np.append(tries, np.array([t for _, t in odd], np.int64)))
        self.whole = np.concatenate([self.whole, ids, *[np.array(i, np.int32) for i, _ in odd]])

    def merge_together(self, chunks: list[str], keys: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all words, number of ids of each, number of tries) for words made of known letters.

        With ``keys``, each candidate is skipped by the hash of its word's key and its turn.
        """
        order = np.argsort([len(c) for c in chunks], kind="stable")  # like lengths finish together
        found, sizes, tries = [], np.zeros(len(chunks), np.int64), np.zeros(len(chunks), np.int64)
        for start in range(0, len(chunks), SIDE_BY_SIDE):
            rows = order[start : start + SIDE_BY_SIDE]
            parts, tries[rows] = self._merge_block([chunks[i] for i in rows.tolist()], None if keys is None else keys[rows])
            sizes[rows] = np.count_nonzero(parts, axis=1)
            found.append(parts[parts > 0] - 1)
        ids = np.concatenate([*found, np.zeros(0, np.int32)])
        held = sizes[order]
        starts = np.empty(len(chunks), np.int64)
        starts[order] = np.cumsum(held) - held
        return ids[ranges(starts, sizes)], sizes, tries

    def _merge_block(self, chunks: list[str], keys: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """(parts of each word, 0 between them; number of tries).

        Row ``i`` of the arrays is the ``i``-th letter of all words; the last row stands for what is outside of them.
        """
        n, width = len(chunks), max(map(len, chunks))
        letters = np.array(chunks, f"U{width}").view(np.uint32).reshape(n, width)
        parts = np.zeros((width + 1, n), np.int32)
        parts[:width] = self.letter_parts[letters].T
        after = np.repeat(np.minimum(np.arange(1, width + 2), width)[:, None], n, axis=1)
        before = np.repeat(np.append(width, np.arange(width))[:, None], n, axis=1)
        agenda, joined = np.full((width + 1, n), NO_PAIR), np.zeros((width + 1, n), np.int32)

        def offer(place: np.ndarray, word: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            pair = left.astype(np.int64) * (len(self.pieces) + 1) + right
            at = np.searchsorted(self.pairs, pair)
            known = self.pairs[at] == pair
            agenda[place, word] = np.where(known, self.pair_ranks[at] + place, NO_PAIR)
            joined[place, word] = self.pair_parts[at]

        place, word = np.nonzero(parts[1:])
        offer(place, word, parts[place, word], parts[place + 1, word])
        tries, turn = np.zeros(n, np.int64), 0
        while True:
            best = agenda.min(axis=0)
            word = np.flatnonzero(best != NO_PAIR)
            if not len(word):
                return parts[:width].T, tries
            place = best[word] & ((1 << PLACE_BITS) - 1)
            tries[word] += 1
            if keys is not None:
                skip = self.skips(keys[word], turn)
                agenda[place[skip], word[skip]] = NO_PAIR
                place, word = place[~skip], word[~skip]
            turn += 1
            own, gone = joined[place, word], after[place, word]
            following, leading = after[gone, word], before[place, word]
            parts[place, word], parts[gone, word], agenda[gone, word] = own, 0, NO_PAIR
            after[place, word], before[following, word] = following, place
            offer(place, word, own, parts[following, word])
            offer(leading, word, parts[leading, word], own)

    def merge_short(self, chunk: str, skips: Collection[int]) -> tuple[list[str], int]:
        """The agenda as a plain list of pair scores, which is fastest for words."""
        score = self.order.get
        parts, tries = list(chunk), 0
        agenda = [score(chunk[i : i + 2], NEVER) for i in range(len(chunk) - 1)]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            pair = parts[i] + parts[i + 1]
            tries += 1
            if tries in skips:
                agenda[i] = NEVER
                continue
            parts[i] = pair
            del parts[i + 1], agenda[i]
            if i:
                agenda[i - 1] = score(parts[i - 1] + pair, NEVER)
            if i < len(agenda):
                agenda[i] = score(pair + parts[i + 1], NEVER)
        return parts, tries

    def merge_long(self, chunk: str, skips: Collection[int]) -> tuple[list[str], int]:
        """The agenda as a heap, for chunks whose length would make scans slow."""
        order, tries = self.order, 0
        parts: list[str | None] = list(chunk)
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(order[pair], i, pair) for i in range(end - 1) if (pair := chunk[i : i + 2]) in order]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if parts[i] is None or j >= end or parts[i] + parts[j] != pair:
                continue
            tries += 1
            if tries in skips:
                continue
            parts[i], parts[j] = pair, None
            k = after[i] = after[j]
            if k < end:
                before[k] = i
                if (wider := pair + parts[k]) in order:
                    heappush(agenda, (order[wider], i, wider))
            h = before[i]
            if h >= 0 and (wider := parts[h] + pair) in order:
                heappush(agenda, (order[wider], h, wider))
        return [p for p in parts if p is not None], tries

    def segment(self, chunk: str, skips: Collection[int]) -> tuple[list[int], int]:
        """Ids of one chunk after running the agenda without the tries numbered in ``skips``, and the number of tries."""
        parts, tries = (self.merge_short if len(chunk) <= LONG_CHUNK else self.merge_long)(chunk, skips)
        out: list[int] = []
        for part in parts:
            found = self.ids.get(part)
            out.extend([found] if found is not None else [self.byte_ids[b] for b in part.encode()])
        return out, tries

    def skips(self, keys: np.ndarray, turn: int | np.ndarray) -> np.ndarray:
        """Whether the candidate of that turn, from 0, is skipped for each key."""
        return mix(keys + np.asarray(turn).astype(np.uint64) * STEP) < self.limit

    def cut(self, text: str) -> list[str]:
        """The words of a text. The mark itself, where a text holds it, is an empty one."""
        chunks: list[str] = []
        for k, part in enumerate(text.split(MARK) if text else ()):
            marked = part.replace(" ", MARK)
            chunks += [""] if k else []
            chunks += self.chunks.findall(marked if k else MARK + marked)
        return chunks

    def encode_all(self, texts: list[str], rows: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, one after another; where each text starts, and the end), with the skips of their rows."""
        if len(self.starts) > KEPT_CHUNKS:
            self.forget()
        cut = [self.cut(t) for t in texts]
        chunks = [c for own in cut for c in own]
        self.learn([c for c in dict.fromkeys(chunks) if c not in self.numbers and len(c) <= REPEATED_CHUNK])
        known = self.numbers.get
        number = np.array([known(c, 0) for c in chunks], np.int64)
        first = np.cumsum([0, *map(len, cut)])
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        # The key of each word: how often it stood in the text before, its own hash, the row and the seed.
        place = text * len(self.starts) + number
        order = np.argsort(place, kind="stable")
        new = np.flatnonzero(np.diff(place[order], prepend=-1))
        before = np.empty(len(place), np.uint64)
        before[order] = np.arange(len(place)) - np.repeat(new, np.diff(new, append=len(place)))
        row_keys = np.array([xxhash.xxh64_intdigest(str(row), self.seed) for row in rows], np.uint64)
        keys = mix(mix(self.hashes[number] + row_keys[text]) + before)

        # Words keep their whole segmentation unless one of its candidates is skipped.
        changed = number == 0
        open_words, turn = np.flatnonzero(self.tries[number] > 0), 0
        while self.limit and len(open_words):
            skip = self.skips(keys[open_words], turn)
            changed[open_words[skip]] = True
            turn += 1
            open_words = open_words[~skip]
            open_words = open_words[self.tries[number[open_words]] > turn]
        starts, sizes = self.starts[number], self.sizes[number]
        together = np.flatnonzero(changed & self.plain[number])
        ids, sizes[together], _ = self.merge_together([chunks[i] for i in together.tolist()], keys[together])
        starts[together] = len(self.whole) + np.cumsum(sizes[together]) - sizes[together]
        source, end = [self.whole, ids], len(self.whole) + len(ids)
        for at in np.flatnonzero(changed & ~self.plain[number]).tolist():
            turns = np.flatnonzero(self.skips(keys[at], np.arange(TRIES * len(chunks[at])))) + 1
            own = self.segment(chunks[at], set(turns.tolist()))[0]
            starts[at], sizes[at] = end, len(own)
            source.append(np.array(own, np.int32))
            end += len(own)
        return np.concatenate(source)[ranges(starts, sizes)], np.append(0, np.cumsum(sizes))[first]

    def encode(self, text: str, row: int = 0) -> list[int]:
        """Ids of the whole text, with the skips of that row."""
        return self.encode_all([text], [row])[0].tolist()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids))[1:].decode()


@lru_cache(maxsize=2)
def codec(path: str, dropout: float, seed: int) -> DropoutCodec:
    return DropoutCodec(path, dropout, seed)


def encode_texts(
    df: DataFrame,
    model: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """(key, n_tokens, tokens, lossless) for each whole text.

    One seed always gives the same tokens; a training job passes another seed
    for each epoch to see other segmentations. Rows that differ in key
    are segmented independently. Without dropout the tokens are
    the model's own. ``lossless`` says that the tokens
    decode to the same text. Null texts count as empty and have no tokens;
    repeated rows stay; other columns are not returned.
    """
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model, dropout, seed)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                strings = large_text(part.column(1)).to_pylist()
                ids, starts = own.encode_all(strings, part.column(2).to_pylist())
                tokens = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
                same = [own.decode(ids[a:b].tolist()) == s for a, b, s in zip(starts, starts[1:], strings)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(starts), pa.int64()), tokens, pa.array(same, pa.bool_())],
                    names=["key", "n_tokens", "tokens", "lossless"],
                )

    schema = f"key {kind}, n_tokens long, tokens array<int>, lossless boolean"
    source = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    found = source.withColumn("row", F.xxhash64("key")).mapInArrow(run, schema)
    return found.withColumnRenamed("key", key)


def decode_tokens(df: DataFrame, model: str, *, key: str = "doc_id", tokens: str = "tokens") -> DataFrame:
    """(key, text): the texts that the token lists stand for; null tokens give the empty text."""
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model, 0.0, 0)
        for batch in batches:
            texts = [own.decode(t or []) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["key", "text"])

    found = df.select(F.col(key).alias("key"), F.col(tokens).alias("tokens")).mapInArrow(run, f"key {kind}, text string")
    return found.withColumnRenamed("key", key)
