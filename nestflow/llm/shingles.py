"""Hashed word shingles of whole texts, computed for many texts at once with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return in the UTF-8 text; only A-Z is lower-cased. Words and shingles are 64-bit
hashes, so two different shingles are taken for equal with a probability of 2**-64 a pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np

# Texts are hashed together up to this many bytes; a longer text is hashed alone.
BLOCK_BYTES = 4 << 20
# Longer words are hashed one at a time instead of eight bytes of every word at a time.
LONG_WORD = 512

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one 64-bit mix in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole sequence as its only shingle; a text without
    words, or null, has none.
    """
    for block in _blocks(texts):
        words, bounds = word_hashes(block)
        full = rolling_hashes(words, width)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= width:
                yield distinct(full[start:end - width + 1])
            else:
                yield rolling_hashes(words[start:end], end - start) if end > start else words[:0]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, list[int]]:
    """One hash per word of all texts in order, and where each text's words begin and end."""
    joined = b" ".join([b"", *texts, b"        "])
    data = np.frombuffer(joined, np.uint8)
    blank = _BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    text_starts = np.cumsum([1, *[len(t) + 1 for t in texts]])
    return _hash_words(joined, starts, ends - starts), np.searchsorted(starts, text_starts).tolist()


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def _blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        data = text.encode("utf-8", "surrogatepass").lower() if text else b""
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data)
    if block:
        yield block


def rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words."""
    count = max(0, len(words) - width + 1)
    mixed = np.full(count, width, np.uint64)
    for k in range(width):
        mixed = mixed * _STEP + words[k:k + count]
    return scramble(mixed)


def _hash_words(joined: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    # Eight bytes from any position on, read as one number.
    eights = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,))
    hashes = scramble((eights[starts] & _LOW_BYTES[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * _STEP)
    rest = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD))
    done = 8
    while len(rest):
        part = eights[starts[rest] + done] & _LOW_BYTES[np.minimum(lengths[rest] - done, 8)]
        hashes[rest] = scramble(hashes[rest] * _STEP + part)
        done += 8
        rest = rest[lengths[rest] > done]
    for k in np.flatnonzero(lengths > LONG_WORD):
        word = joined[starts[k]:starts[k] + lengths[k]]
        hashes[k] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes
