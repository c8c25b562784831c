"""Finds benchmark items inside training texts, also after a few edits.

An item of m characters with at most k edits keeps m - q + 1 - k * q of its character
q-grams (the q-gram lemma), all close to one diagonal. Shared q-grams are therefore counted in
overlapping diagonal bands; bands that reach the bound are verified by a banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from nestflow.llm.storage import in_slices, read_table

Q = 12
# Edits that an item may have had, as a share of its length.
MAX_EDITS = 0.06
# Shorter items must occur as they are, between word boundaries.
SHORT_BYTES = 30
# Benchmarks are searched for in blocks of about this size, so each task's table is bounded.
BLOCK_BYTES = 8 << 20
_BLANK_TO_SPACE = bytes.maketrans(b"\t\n\r\x0b\x0c", b"     ")
_TABLE_BITS = 22
_FIRST_BAND = 1 << 39


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of the stored ``benchmark`` that one of the ``documents`` holds."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``(id, item_id, position, edits)``: each document with each item it holds.

    Letter case and kinds of white space do not count as edits. ``position`` is the byte
    at which the item would begin if it ended where it does without edits. Edits may be ``MAX_EDITS`` of
    the item's length, and fewer if they could change all its q-grams, as in a repetitive one. Items under
    ``SHORT_BYTES`` match without edits, as whole words. Null texts and null or blank items match
    nothing; repeated rows match each on their own. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).filter("text is not null")
    id_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((docs, id_column), (items, "item")))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    parts = [texts.mapInArrow(partial(_search, block, to_arrow_type(items.schema["item"].dataType)),
                              f"id {id_type}, item {item_type}, position long, edits int")
             for block in _item_blocks(items)]
    return reduce(DataFrame.unionByName, parts).withColumnsRenamed({"id": id_column, "item": item_column})


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no item, with all their columns."""
    items = benchmark.select(F.lit(0).alias("item"), F.col(item_text_column).alias("text")).filter("text is not null")
    for block in _item_blocks(items):
        docs = docs.mapInArrow(partial(_keep_clean, block, text_column), docs.schema)
    return docs


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The items and their texts in blocks of bounded size; one empty block if there are none."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        yield [(r["item"], r["text"]) for r in rows]


def normalised(text: str) -> bytes:
    return text.lower().encode("utf-8", "surrogatepass").translate(_BLANK_TO_SPACE)


def gram_hashes(data: bytes) -> np.ndarray:
    """One hash per q-gram of the text, from the two overlapping groups of eight bytes in it."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    mixed = eights[:len(data) - Q + 1] * np.uint64(0x9E3779B97F4A7C15)
    mixed += eights[Q - 8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(31))


@dataclass
class Items:
    """The distinct q-grams of all longer items, sorted by hash, and an automaton of the short ones."""

    texts: list[bytes]
    edits: np.ndarray
    needed: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    position: np.ndarray
    possible: np.ndarray
    short: ahocorasick.Automaton

    @classmethod
    def of(cls, texts: list[bytes]) -> Items:
        each = [np.unique(gram_hashes(t) if len(t) >= SHORT_BYTES else np.empty(0, np.uint64), return_index=True) for t in texts]
        distinct = np.array([len(h) for h, _ in each], np.int64)
        # As many edits as leave at least one q-gram, so that no allowed match goes without a vote.
        edits = np.minimum(np.array([int(len(t) * MAX_EDITS) for t in texts], np.int64), np.maximum(distinct - 1, 0) // Q)
        hashes = np.concatenate([np.empty(0, np.uint64), *[h for h, _ in each]])
        order = np.argsort(hashes, kind="stable")
        possible = np.zeros(1 << _TABLE_BITS, bool)
        possible[hashes & np.uint64((1 << _TABLE_BITS) - 1)] = True
        short = ahocorasick.Automaton()
        for k, text in enumerate(texts):
            if text.strip() and len(text) < SHORT_BYTES:
                word = text.strip().decode("latin-1")
                short.add_word(word, (len(word), [*short.get(word, (0, []))[1], k]))
        short.make_automaton()
        return cls(texts, edits, distinct - edits * Q, hashes[order], np.repeat(np.arange(len(texts)), distinct)[order],
                   np.concatenate([np.empty(0, np.int64), *[p for _, p in each]])[order], possible, short)

    def matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Item, position and edits of each item in a text."""
        if len(self.short):
            yield from self._short_matches(data)
        grams = gram_hashes(data)
        at = np.flatnonzero(self.possible[grams & np.uint64((1 << _TABLE_BITS) - 1)])
        low = np.searchsorted(self.hashes, grams[at])
        count = np.searchsorted(self.hashes, grams[at], side="right") - low
        if not count.any():
            return
        at = np.repeat(at, count)
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, diagonal = self.item[entry], at - self.position[entry]
        # Each gram counts in the two bands that cover its diagonal.
        width = self.edits[item] + 1
        band = np.concatenate([diagonal // width, diagonal // width - 1]) + _FIRST_BAND
        places, votes = np.unique(np.tile(item, 2) << 40 | band, return_counts=True)
        places = places[votes >= self.needed[places >> 40]]
        # Neighbouring bands of an item are one region, aligned once.
        opens = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        best: dict[int, tuple[int, int]] = {}
        for place, bands in zip(places[opens].tolist(), np.diff(opens, append=len(places)).tolist()):
            k, limit = place >> 40, int(self.edits[place >> 40])
            if best.get(k, (1, 0))[0] == 0:
                continue
            start, span = ((place & (1 << 40) - 1) - _FIRST_BAND) * (limit + 1), (bands + 1) * (limit + 1)
            if may_hold(self.texts[k], data, start, span, limit):
                found = align(self.texts[k], data, start, span, limit)
                if found and (k not in best or found < best[k]):
                    best[k] = found
        for k, (distance, position) in best.items():
            yield k, position, distance

    def _short_matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """The first exact occurrence of each short item between word boundaries."""
        seen = set()
        for end, (size, items) in self.short.iter(data.decode("latin-1")):
            around = data[max(end - size, 0):end - size + 1] if end >= size else b"", data[end + 1:end + 2]
            if items[0] not in seen and not any(c.isalnum() or c >= b"\x80" for c in around):
                seen.add(items[0])
                yield from ((k, end - size + 1, 0) for k in items)


def may_hold(item: bytes, data: bytes, start: int, width: int, limit: int) -> bool:
    """Whether enough of the item's shorter q-grams lie in the region: the same lemma, with a closer bound."""
    region = data[max(start - limit, 0):max(start + width + limit + len(item), 0)]
    if len(region) < 4:
        return False
    parts, whole = (np.ndarray((len(t) - 3,), "<u4", t, strides=(1,)) for t in (item, region))
    return np.isin(parts, whole).sum() >= len(parts) - 4 * limit


def align(item: bytes, data: bytes, start: int, width: int, limit: int) -> tuple[int, int] | None:
    """The fewest edits with which ``item`` lies in ``data`` on diagonals from ``start``, and where.

    None if they are more than ``limit``. Alignments may drift ``limit`` past the band.
    """
    exact = data.find(item, max(start, 0), max(start + width + len(item), 0))
    if exact >= 0:
        return 0, exact
    first = start - limit
    span = width + 2 * limit + 1
    padded = np.zeros(len(item) + span, np.uint8)
    low, high = max(first, 0), min(first + len(padded), len(data))
    padded[low - first:high - first] = np.frombuffer(data, np.uint8)[low:high]
    steps = np.arange(span)
    row = np.zeros(span, np.int64)
    for i, letter in enumerate(item):
        changed = row + (padded[i:i + span] != letter)
        changed[:-1] = np.minimum(changed[:-1], row[1:] + 1)
        row = np.minimum.accumulate(changed - steps) + steps
        if row.min() > limit:
            return None
    best = int(row.argmin())
    return int(row[best]), max(first + best, 0)


def _keep_clean(items: list[tuple[object, str]], text_column: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = Items.of([normalised(text) for _, text in items])
    for batch in in_slices(batches):
        yield batch.filter(pa.array([not text or next(table.matches(normalised(text)), None) is None
                                     for text in batch[text_column].to_pylist()], pa.bool_()))


def _search(items: list[tuple[object, str]], item_type: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = Items.of([normalised(text) for _, text in items])
    for batch in in_slices(batches):
        rows, found = [], []
        for k, text in enumerate(batch["text"].to_pylist()):
            for match in table.matches(normalised(text)) if text else ():
                rows.append(k)
                found.append(match)
        item, position, edits = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(pa.array(rows, pa.int64())), pa.array([items[k][0] for k in item], item_type),
             pa.array(position, pa.int64()), pa.array(edits, pa.int32())], names=["id", "item", "position", "edits"])
