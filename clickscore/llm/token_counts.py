"""Token counts of a byte-level BPE tokenizer from compiled finite-state transducers.

Two deterministic transducers read a text:

* The splitter reads kinds of characters and marks where the tokenizer's
  pattern begins a new piece. Texts are cut into chunks of equal length; each
  chunk's effect is a map from every state to the state after it. A parallel
  prefix scan composes the maps and so gives all chunks their true start state.
* The counter reads the bytes of a piece. Its transitions carry how many tokens
  the piece has more (or fewer) with this byte. Its states are compiled when they
  are first met, and all pieces advance together.

The counter rests on a property of BPE: the tokens of a prefix are those of a
shorter prefix and one more token, and that token is the only one that can
stand after the one before it. So a state needs only the places from which a
token may still grow, each with the token before it and its count.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from clickscore.llm.text import slices, with_score

#: Kinds of characters: letter, number, other, an apostrophe that begins a contraction of one or of two letters, a
#: blank before a word, another last white space, white space before white space, the border between texts.
LETTER, NUMBER, OTHER, SHORT, LONG, BLANK, LAST, SPACE, BORDER = range(9)
#: States: a new piece begins; in letters, numbers, other signs; after a blank; in white space; one or two letters to go.
NEW, LETTERS, NUMBERS, OTHERS, AFTER_BLANK, SPACES, ONE, TWO = range(8)
#: Stand in a joined text for the border of two texts and for a special token.
TEXT_BORDER, SPECIAL = "\ud800", "\ud801"

CHUNK = 256
#: Slots for transitions of the counter. It starts anew when a group of pieces finds half of them taken.
SLOTS = 1 << 21
GROUP_BYTES = 1 << 19
LONG_PIECE = 1024


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether the character begins a piece, by state * 9 + kind."""
    following = np.tile([LETTERS, NUMBERS, OTHERS, ONE, TWO, AFTER_BLANK, NEW, SPACES, NEW], (8, 1)).astype(np.uint8)
    begins = np.ones((8, 9), bool)
    stays = {LETTERS: {LETTER: LETTERS}, NUMBERS: {NUMBER: NUMBERS}, SPACES: {SPACE: SPACES},
             OTHERS: dict.fromkeys((OTHER, SHORT, LONG), OTHERS), ONE: {LETTER: NEW}, TWO: {LETTER: ONE},
             AFTER_BLANK: {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: OTHERS, LONG: OTHERS}}
    for state, kinds in stays.items():
        for kind, after in kinds.items():
            following[state, kind], begins[state, kind] = after, False
    return following.ravel(), begins.ravel()


NEXT, BEGINS = _splitter()


@lru_cache(maxsize=1)
def character_kinds() -> bytes:
    """The kind of every character as the tokenizers library classes it, whose
    version of Unicode is not that of Python. Found once, before the tasks start."""
    table = np.full(0x110000, OTHER, np.uint8)
    surrogates, block = range(0xD800, 0xE000), 0x800
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        others = pre_tokenizers.Split(Regex(pattern), "removed")
        for start in range(0, len(table), block):
            if start not in surrogates:
                fits = np.ones(block, bool)
                for _, (begin, end) in others.pre_tokenize_str("".join(map(chr, range(start, start + block)))):
                    fits[begin:end] = False
                table[start:start + block][fits] = kind
    table[[ord(TEXT_BORDER), ord(SPECIAL)]] = BORDER
    return table.tobytes()


def kinds_of(points: np.ndarray, character: np.ndarray) -> np.ndarray:
    """The splitter's input for code points; it looks up to two characters ahead."""
    kind = character[points]
    after = np.append(kind[1:], BORDER)
    ends = (kind == SPACE) & (after != SPACE) & (after != BORDER)
    one, two = np.append(points[1:], 0), np.append(points[2:], [0, 0])[:len(points)]
    quote = points == ord("'")
    short = np.isin(one, [ord(c) for c in "stmd"])
    pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kind = np.where(ends, np.where(points == 32, BLANK, LAST), kind)
    return np.where(quote & short, SHORT, np.where(quote & pair, LONG, kind)).astype(np.uint8)


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Where pieces begin, by chunks whose state maps a prefix scan composes."""
    chunks = -(-len(kinds) // CHUNK)
    table = np.full(chunks * CHUNK, BORDER, np.uint8)
    table[:len(kinds)] = kinds
    columns = np.ascontiguousarray(table.reshape(chunks, CHUNK).T)
    maps = np.tile(np.arange(8, dtype=np.uint8), (chunks, 1))
    for column in columns:
        maps = NEXT[maps * np.uint8(9) + column[:, None]]
    step = 1
    while step < chunks:
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        step *= 2
    state = np.append(np.uint8(NEW), maps[:-1, NEW])
    begins = np.empty_like(columns, bool)
    for row, column in zip(begins, columns, strict=True):
        at = state * np.uint8(9) + column
        row[:] = BEGINS[at]
        state = NEXT[at]
    return np.flatnonzero(begins.T.ravel()[:len(kinds)])


class TokenCounter:
    """Counts tokens as a byte-level BPE tokenizer file defines them."""

    def __init__(self, definition: str, kinds: bytes):
        self.character = np.frombuffer(kinds, np.uint8)
        spec = json.loads(definition)
        model, before = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or before["type"] != "ByteLevel" or before["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        # the file writes each byte as a visible character: itself, or the next free one from 256 on
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.bytes_of = {t: bytes(byte[c] for c in text) for text, t in model["vocab"].items() if text not in special}
        self.tokens = {text: t for t, text in self.bytes_of.items()}
        self.growing = {text[:i] for text in self.tokens for i in range(len(text))}
        self.merges = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            vocab = model["vocab"]
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        self.follows: dict[tuple[int | None, int], bool] = {}
        self._clear()

    def _clear(self) -> None:
        self.ids = {((b"", None, 0),): 0}
        self.states = [((b"", None, 0),)]
        self.known = 0
        self.keys = np.full(SLOTS, -1, np.int64)
        self.next = np.zeros(SLOTS, np.int32)
        self.more = np.zeros(SLOTS, np.int16)

    def _slots(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each transition, and which of them are not compiled yet."""
        key = state * 256 + byte
        slot = (key * 0x9E3779B1 >> 11) & (SLOTS - 1)
        there = self.keys[slot]
        other = np.flatnonzero((there != key) & (there >= 0))
        while len(other):
            slot[other] = (slot[other] + 1) & (SLOTS - 1)
            there[other] = now = self.keys[slot[other]]
            other = other[(now != key[other]) & (now >= 0)]
        return slot, there < 0

    def merged(self, text: bytes) -> list[int]:
        """The tokens of a short piece, by merging the best pair again and again."""
        ids = [self.tokens[bytes([b])] for b in text]
        while len(ids) > 1:
            rank, at = min((self.merges.get(pair, (1 << 30,))[0], i) for i, pair in enumerate(zip(ids, ids[1:])))
            if rank == 1 << 30:
                break
            ids[at:at + 2] = [self.merges[ids[at], ids[at + 1]][1]]
        return ids

    def _may_follow(self, last: int | None, token: int) -> bool:
        key = last, token
        if key not in self.follows:
            if len(self.follows) > 1_000_000:
                self.follows.clear()
            before = [] if last is None else [last]
            self.follows[key] = self.merged(b"".join(self.bytes_of[t] for t in [*before, token])) == [*before, token]
        return self.follows[key]

    def _step(self, state: tuple, byte: int) -> tuple[tuple, int]:
        """The state after ``byte``, and how many tokens more the piece has."""
        grown, found = [], None
        for text, last, count in state:
            text += bytes([byte])
            token = self.tokens.get(text)
            if found is None and token is not None and self._may_follow(last, token):
                found = token, count + 1
            if text in self.growing:
                grown.append((text, last, count))
        token, more = found
        return (*((text, last, count - more) for text, last, count in grown), (b"", token, 0)), more

    def _compile(self, state: int, byte: int) -> None:
        after, more = self._step(self.states[state], byte)
        if after not in self.ids:
            self.ids[after] = len(self.states)
            self.states.append(after)
        slot = self._slots(np.array([state]), np.array([byte]))[0][0]
        self.keys[slot], self.next[slot], self.more[slot] = state * 256 + byte, self.ids[after], more
        self.known += 1

    def _long_piece(self, data: np.ndarray) -> int:
        state = ((b"", None, 0),)
        total = 0
        for byte in data.tolist():
            state, more = self._step(state, byte)
            total += more
        return total

    def count_pieces(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of tokens of each piece of ``data``. Equal pieces of up to
        seven bytes, which fit into a number with their size, are read once."""
        found = np.zeros(len(starts), np.int64)
        short = np.flatnonzero(sizes < 8)
        key = sizes[short].astype(np.int64)
        for place in range(7):
            there = sizes[short] > place
            key[there] |= data[starts[short[there]] + place].astype(np.int64) << (8 * place + 8)
        code, distinct = pd.factorize(key)
        first = np.zeros(len(distinct), np.int64)
        first[code[::-1]] = short[::-1]
        once = np.concatenate([first, np.flatnonzero(sizes >= 8)])
        found[once] = self._count_each(data, starts[once], sizes[once])
        found[short] = found[first][code]
        return found

    def _count_each(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(starts), np.int64)
        for i in np.flatnonzero(sizes > LONG_PIECE):
            found[i] = self._long_piece(data[starts[i]:starts[i] + sizes[i]])
        usual = np.flatnonzero(sizes <= LONG_PIECE)
        groups = np.cumsum(sizes[usual]) // GROUP_BYTES
        for group in np.split(usual, np.flatnonzero(np.diff(groups)) + 1) if len(usual) else []:
            if self.known > SLOTS // 2:
                self._clear()
            order = group[np.argsort(-sizes[group], kind="stable")]
            size, start = sizes[order], starts[order]
            left = len(order) - np.searchsorted(size[::-1], np.arange(size[0]), "right")
            state, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
            for place, n in enumerate(left):
                byte = data[start[:n] + place]
                slot, new = self._slots(state[:n], byte)
                if new.any():
                    for key in np.unique(state[:n][new] * 256 + byte[new]).tolist():
                        self._compile(*divmod(key, 256))
                    slot, _ = self._slots(state[:n], byte)
                total[:n] += self.more[slot]
                state[:n] = self.next[slot]
            found[order] = total
        return found

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; 0 for null."""
        joined = [t or "" for t in texts]
        if self.special:
            joined = [self.special.sub(SPECIAL, t) for t in joined]
        whole = TEXT_BORDER.join(["", *joined])
        points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        data = np.frombuffer(whole.encode("utf-8", "surrogatepass"), np.uint8)
        width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        offset = np.append(0, np.cumsum(width))
        begins = piece_starts(kinds_of(points, self.character))
        starts = offset[begins]
        sizes = np.diff(np.append(starts, len(data)))
        first = points[begins]
        text = np.cumsum(first == ord(TEXT_BORDER)) - 1
        special, plain = first == ord(SPECIAL), (first != ord(SPECIAL)) & (first != ord(TEXT_BORDER))
        counts = special.astype(np.int64)
        counts[plain] = self.count_pieces(data, starts[plain], sizes[plain])
        return np.bincount(text, counts, len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def compiled(definition: str, kinds: bytes) -> TokenCounter:
    """One counter for each process, which keeps what it has compiled."""
    return TokenCounter(definition, kinds)


def token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of ``text`` (0 for null),
    as the byte-level BPE tokenizer in the JSON file gives them, without added
    begin or end. Special tokens written in a text count as one token."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kinds = character_kinds()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = compiled(definition, kinds)
        for batch in slices(batches, rows=2048, size=1 << 22):
            found = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())],
                                             [*batch.schema.names, "n_tokens"])

    return with_score(docs, count, "n_tokens", "long")
