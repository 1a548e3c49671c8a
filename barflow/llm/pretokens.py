"""Split texts into the pieces that byte-pair encodings treat separately, and encode each distinct piece once.

``byte_level_pieces`` splits as the pattern of byte-level encodings does: contractions, runs of letters,
of digits or of other signs, each with one space before it, and white space.  ``word_pieces`` drops white
space and keeps digits apart.  Both work on whole buffers of UTF-8 text by array operations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex

from barflow.llm.texts import ragged, span_hashes

SPACE, LETTER, NUMBER, OTHER, EDGE = range(5)


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    text, table = "".join(map(chr, points)), np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for m in regex.finditer(pattern, text):
            table[points[m.start()]:points[m.end() - 1] + 1] = kind
    return table


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position and class of every character."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    point = lead.astype(np.int32)
    for size, low, high in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0x100)):
        own = np.flatnonzero((lead >= low) & (lead < high))
        if len(own):
            value = point[own] & (0xFF >> (size + 1))
            for k in range(1, size):
                value = (value << 6) | (data[at[own] + k] & 0x3F)
            point[own] = value
    return at, _classes()[point]


def _starts(data: np.ndarray, offsets: np.ndarray, joined: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at, kind = _characters(data)
    n = len(at)
    first = np.zeros(n + 1, bool)  # first characters of texts
    first[np.searchsorted(at, offsets)] = True
    before = np.full(n, EDGE, np.uint8)
    before[1:] = kind[:-1]
    before[first[:-1]] = EDGE
    start = np.ones(n + 3, bool)
    start[:n] = kind != before
    if joined:
        white = kind == SPACE
        last = np.zeros(n, bool)  # white space right before something else
        last[:-1] = white[:-1] & ~white[1:] & ~first[1:-1]
        start[:n] |= last
        start[np.flatnonzero(last & (data[at] == 0x20)) + 1] = False
    else:
        start[:n] |= kind == NUMBER
    quote = np.flatnonzero((data[at] == 0x27) & start[:n])
    if len(quote):
        end = offsets[np.searchsorted(offsets, at[quote], "right")]
        padded = np.append(data, np.zeros(3, np.uint8))
        one = np.where(at[quote] + 1 < end, padded[at[quote] + 1], 0)
        two = np.where(at[quote] + 2 < end, padded[at[quote] + 2], 0)
        short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
        long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
        start[quote[short | long] + 1] = False
        start[quote[short] + 2] = True
        start[quote[long] + 2] = False
        start[quote[long] + 3] = True
    return at, kind, start[:n]


def byte_level_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every piece; together they cover all bytes."""
    at, _, start = _starts(data, offsets, True)
    starts = at[start]
    return starts, np.append(starts[1:], len(data)) if len(starts) else starts


def word_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every piece that is not white space."""
    at, kind, start = _starts(data, offsets, False)
    starts = at[start]
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    solid = kind[start] != SPACE
    return starts[solid], ends[solid]


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: visible Latin-1 signs stand for themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return {b: chr(b) if b in plain else chr(next(other)) for b in range(256)}


def model_encoder(vocabulary: str):
    """Ids of pieces by the tokenizers library's model; the split into pieces comes before it."""
    from tokenizers import Tokenizer

    model, letters = Tokenizer.from_str(vocabulary).model, _byte_letters()
    return lambda pieces: [[t.id for t in model.tokenize(p.decode("latin-1").translate(letters))] for p in pieces]


class PieceCodes:
    """Token ids of pieces, each distinct piece encoded once while it is remembered.

    ``encode`` maps a list of pieces (bytes) to their lists of ids. The memory is a table of ``2**bits``
    slots addressed by the piece's hash and is emptied once it holds ``most`` pieces.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], bits: int = 20, most: int = 1_500_000):
        self.encode, self.bits, self.most = encode, bits, most
        self._clear()

    def _clear(self) -> None:
        self.keys, self.slots = np.zeros(1 << self.bits, np.uint64), np.zeros(1 << self.bits, np.int64)
        self.first, self.length, self.ids = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), np.zeros(1 << 18, np.int32)
        self.count = self.used = 0

    def _add(self, pieces: list[bytes]) -> np.ndarray:
        coded = self.encode(pieces)
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        total = int(lengths.sum())
        while self.count + len(coded) > len(self.first):
            self.first, self.length = np.resize(self.first, 2 * len(self.first)), np.resize(self.length, 2 * len(self.length))
        while self.used + total > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        own = np.arange(self.count, self.count + len(coded))
        self.first[own], self.length[own] = self.used + np.cumsum(lengths) - lengths, lengths
        self.ids[self.used:self.used + total] = np.fromiter((i for x in coded for i in x), np.int32, total)
        self.count, self.used = self.count + len(coded), self.used + total
        return own

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces end to end, and the number of ids of each."""
        if self.count > self.most:
            self._clear()
        key = span_hashes(data, starts, ends)
        slot = (key >> np.uint64(64 - self.bits)).astype(np.int64)
        word, new = self.slots[slot], np.flatnonzero(self.keys[slot] != key)
        if len(new):
            _, one, which = np.unique(key[new], return_index=True, return_inverse=True)
            one, raw = new[one], data.tobytes()
            own = self._add([raw[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())])
            word[new] = own[which]
            self.keys[slot[one]], self.slots[slot[one]] = key[one], own
        lengths = self.length[word]
        return self.ids[ragged(self.first[word], lengths)], lengths


@lru_cache(1)
def shared_codes(vocabulary: str) -> PieceCodes:
    """Token ids by the tokenizers library's model, remembered from one task to the next of the same worker."""
    return PieceCodes(model_encoder(vocabulary), bits=21)
