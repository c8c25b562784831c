"""License notices in texts, found by conditional compression.

Candidate blocks are the stretches of a text around words that speak of rights. Each known wording
(short notices, the usual file headers and whole license texts) serves as a raw dictionary, and the
wordings are ranked by how much smaller they make a block. In that order their words are compared
with those of the block: a notice is confirmed if the block has most of its words in the same
order. Between wordings that save about as much, the fewest differences decide. SPDX tags name
their licenses themselves. Where nothing is confirmed, the notice that saves most is the guess.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from importlib.resources import files

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.storage import read_table

# Short forms of notices, as texts and source files carry them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
    "All-Rights-Reserved": "All rights reserved.",
}
CUE = re.compile(r"licen[cs]|copyright|public domain|all rights reserved|\bcc[ -]by\b", re.IGNORECASE)
WORD = re.compile(r"\w+(?:[.-]\w+)*")
# A tag with its expression, such as "(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)".
SPDX_ID = r"\w(?:[\w.-]*\w)?\+?"
SPDX_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*(\(*{SPDX_ID}(?:\)*[ \t]+(?:AND|OR|WITH)[ \t]+\(*{SPDX_ID})*)", re.IGNORECASE)
SPDX_LICENSE = re.compile(rf"(?:\b(WITH)[ \t]+)?(?<![\w.+-])(?!(?:AND|OR|WITH|NONE|NOASSERTION)\b(?!-))({SPDX_ID})", re.IGNORECASE)
# A passage without a confirmed notice is cut from its line at this distance around the cue.
AROUND_CHARS = 400
# One word in this many may be missing from a notice.
WORDS_PER_MISSING = 5
# Shorter wordings are looked for from each word that may begin them.
SHORT_WORDS = 20
# Wordings that save at least this part of what the best one saves are told apart by their differences.
NEAR_BEST = 0.9
LEVEL = 12


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in the stored ``documents``."""
    return find_licenses(read_table(spark, folder, "documents"))


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``(id, position, license, saving, missing, confirmed)``, one row per confirmed notice.

    ``position`` is the character at which the notice starts, ``missing`` the words of its known
    wording that the text lacks, and ``saving`` the part of its compressed size that this wording
    saves, null for an SPDX tag. A passage with a cue but no confirmed notice gives one row that is not confirmed, with
    the notice that saves most, or a null license if none makes it smaller. Texts without a cue,
    as empty and null ones, give no row. Other columns are ignored.
    """
    texts = sorted(notices.items()) if notices else known_texts()
    notices = notices or NOTICES
    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_scan, notices, texts),
        f"id {id_type}, position long, license string, saving double, missing array<string>, confirmed boolean",
    ).withColumnRenamed("id", id_column)


def known_texts() -> list[tuple[str, str]]:
    """Each license with each of its wordings: notices, file headers and whole texts."""
    stored = sorted((f.name, f.read_text("utf-8")) for f in files("nestflow.llm").joinpath("license_texts").iterdir()
                    if f.name.endswith(".txt"))
    texts = [(name.removesuffix(".txt").split("~")[0], text) for name, text in stored]
    # The Affero license repeats the GPL under its own name, but for one section.
    affero = re.sub(r"GNU(\s+)General", r"GNU Affero\1General", dict(stored)["GPL-3.0.txt"], flags=re.IGNORECASE)
    return [*sorted(NOTICES.items()), *texts, ("AGPL-3.0", affero)]


def tagged(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and license of each identifier in the SPDX tags of a text.

    Whether later versions are allowed is left out of the name.
    """
    for tag in SPDX_TAG.finditer(text):
        for found in SPDX_LICENSE.finditer(text, *tag.span(1)):
            if not found[1]:
                yield *found.span(2), re.sub(r"(-only|-or-later|\+)$", "", found[2], flags=re.IGNORECASE)


def blocks(text: str) -> Iterator[tuple[int, str]]:
    """The parts of a text that speak of rights, each cue once."""
    done = 0
    while cue := CUE.search(text, done):
        start = max(text.rfind("\n", 0, cue.start()) + 1, cue.start() - AROUND_CHARS, done)
        end = text.find("\n", cue.end())
        done = min(end if end >= 0 else len(text), cue.end() + AROUND_CHARS)
        yield start, text[start:done]


@dataclass
class Match:
    """A wording found in the words from ``start`` to ``end``."""

    wording: Wording
    start: int
    end: int
    # The place in the text of each word of the wording that was found.
    places: dict[int, int]

    def missing(self) -> list[str]:
        return [w for i, w in enumerate(self.wording.words) if i not in self.places]

    def telling(self) -> list[int]:
        """The places of the words that name the license, or of all words if it has no name."""
        words, names = self.wording.words, self.wording.names
        return [place for i, place in self.places.items() if not names or words[i] in names]


class Wording:
    """A known text of a license, and the search for it among the words of another text."""

    def __init__(self, license: str, text: str, notice: str) -> None:
        self.license, self.text = license, text
        self.words = [w.lower() for w in WORD.findall(text)]
        self.spare = len(self.words) // WORDS_PER_MISSING
        self.distinct = set(self.words)
        self.names = _names(text if len(self.words) < SHORT_WORDS else notice) & self.distinct
        self.forward, self.backward = _places(self.words), _places(self.words[::-1])

    def search(self, words: list[str], start: int, end: int) -> Iterator[Match]:
        """Every place from ``start`` to ``end`` that has the wording, some of them more than once.

        Between its words there may be as many others.
        """
        present = self.distinct.intersection(words[start:end])
        if not self.names <= present or len(self.distinct) - len(present) > self.spare:
            return
        size = len(self.words)
        if size < SHORT_WORDS:
            # No more words than may be missing come before the first that is there.
            first = set(self.words[:self.spare + 1])
            windows = [(k, k + 2 * size) for k in range(start, end) if words[k] in first]
        else:
            windows = [(k, k + 2 * size + size // 2) for k in range(start, end, size // 2)]
        for left, right in windows:
            yield from self.within(words, left, min(right, end))

    def within(self, words: list[str], start: int, end: int) -> Iterator[Match]:
        """The best match between two places, then those before and after it."""
        size = len(self.words)
        if end - start < size - self.spare:
            return
        rows = _common(self.forward, size, words[start:end])
        if rows[-1].bit_count() > self.spare:
            return
        last = start + bisect_left(rows, -rows[-1].bit_count(), key=lambda row: -row.bit_count()) + 1
        rows = _common(self.backward, size, words[start:last][::-1])
        places, i, j = {}, size - 1, len(rows) - 1
        while i >= 0 and j >= 0:
            if rows[j] >> i & 1:
                i -= 1
            elif j and not rows[j - 1] >> i & 1:
                j -= 1
            else:
                places[size - 1 - i] = last - 1 - j
                i, j = i - 1, j - 1
        first = min(places.values())
        if self.names <= {self.words[i] for i in places}:
            yield Match(self, first, last, places)
        yield from self.within(words, start, first)
        yield from self.within(words, last, end)


class Notices:
    """The notices confirmed in a text, each part of it explained once."""

    def __init__(self) -> None:
        self.kept: list[Match] = []
        self.taken: set[int] = set()
        self.covered: dict[str, set[int]] = defaultdict(set)

    def add(self, matches: Iterable[Match]) -> None:
        """Keeps those of the matches that explain words which no notice explains yet.

        Similar wordings match the same words; the one with the fewest differences is kept. A
        notice that names its license with words of its own is kept beside others.
        """
        found = {(m.wording.license, m.wording.text, m.start, m.end): m for m in matches}
        for _, m in sorted(found.items(), key=lambda f: (len(f[1].wording.words) - 2 * len(f[1].places), f[1].end - f[1].start, f[0])):
            telling = m.telling()
            free = len(telling) - len(self.taken.intersection(telling))
            own = free > 0 if m.wording.names else 2 * free > len(telling)
            if own and self.covered[m.wording.license].isdisjoint(range(m.start, m.end)):
                self.kept.append(m)
                self.taken.update(m.places.values())
                self.covered[m.wording.license].update(range(m.start, m.end))


def around(cues: list[int], reach: int, size: int) -> Iterator[tuple[int, int]]:
    """The stretches of ``size`` words that lie within ``reach`` words of a cue."""
    start = end = 0
    for cue in cues:
        if cue - reach > end:
            if end:
                yield start, end
            start = cue - reach
        end = min(size, cue + reach + 1)
    if end:
        yield start, end


def _places(words: list[str]) -> dict[str, int]:
    """For each word the bits of the places it has."""
    bits: dict[str, int] = defaultdict(int)
    for k, word in enumerate(words):
        bits[word] |= 1 << k
    return dict(bits)


def _common(places: dict[str, int], size: int, words: list[str]) -> list[int]:
    """The longest common subsequence with each beginning of ``words``, by bit-parallel steps.

    The zeros among the first k bits of a row count the words that the first k words of the
    wording have in common with that beginning.
    """
    row = full = (1 << size) - 1
    rows = []
    for word in words:
        if word in places:
            hit = row & places[word]
            row = ((row + hit) | (row - hit)) & full
        rows.append(row)
    return rows


def _names(notice: str) -> set[str]:
    """What tells a notice from the others: its capitalised words and numbers, less the first word."""
    return {w.lower() for w in WORD.findall(notice)[1:] if not w.islower()}


def _encoder(text: str) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
        text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


class Scanner:
    def __init__(self, notices: dict[str, str], texts: list[tuple[str, str]]) -> None:
        self.wordings = [Wording(name, text, notices.get(name, "")) for name, text in texts]
        self.plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        self.encoders = {text: _encoder(text) for _, text in texts}
        self.notices = sorted(notices.items())
        self.spelling = {name.lower(): name for name, _ in texts}

    def saving(self, text: str, passage: str) -> float:
        data = passage.encode("utf-8", "surrogatepass")
        return 1 - len(self.encoders[text].compress(data)) / len(self.plain.compress(data))

    def ranked(self, text: str, spans: list[tuple[int, int]]) -> list[tuple[int, Wording, int, int]]:
        """The bytes that each wording saves in each candidate block, most first.

        A block reaches as far around its cues as a match of the wording can.
        """
        starts = [start for start, _ in spans]
        cues = sorted({bisect_right(starts, cue.start()) - 1 for cue in CUE.finditer(text)})
        plain: dict[tuple[int, int], tuple[bytes, int]] = {}
        found = []
        for wording in self.wordings:
            for block in around(cues, 5 * len(wording.words) // 2, len(spans)):
                if block not in plain:
                    data = text[spans[block[0]][0]:spans[block[1] - 1][1]].encode("utf-8", "surrogatepass")
                    plain[block] = data, len(self.plain.compress(data))
                data, size = plain[block]
                found.append((size - len(self.encoders[wording.text].compress(data)), wording, *block))
        return sorted(found, key=lambda f: -f[0])

    def confirmed(self, text: str, spans: list[tuple[int, int]]) -> list[Match]:
        """The confirmed notices in their order.

        Every ranked wording gets its turn, so a low rank costs a notice only words that a better one explains.
        """
        words = [text[a:b].lower() for a, b in spans]
        notices = Notices()
        ranked = self.ranked(text, spans)
        first = 0
        while first < len(ranked):
            near = NEAR_BEST * ranked[first][0]
            last = next((k for k in range(first + 1, len(ranked)) if 0 < near > ranked[k][0]), len(ranked))
            notices.add(m for _, wording, start, end in ranked[first:last] for m in wording.search(words, start, end))
            first = last
        return sorted(notices.kept, key=lambda m: (m.start, m.end))

    def rows(self, text: str) -> Iterator[tuple[int, str | None, float | None, list[str], bool]]:
        if not CUE.search(text):
            return
        spans = [w.span() for w in WORD.finditer(text)]
        known = bytearray(len(text))
        for m in self.confirmed(text, spans):
            start, end = spans[m.start][0], spans[m.end - 1][1]
            known[start:end] = b"\1" * (end - start)
            yield start, m.wording.license, self.saving(m.wording.text, text[start:end]), m.missing(), True
        for start, end, name in tagged(text):
            known[start:end] = b"\1" * (end - start)
            yield start, self.spelling.get(name.lower(), name), None, [], True
        for start, block in blocks(text):
            if known.find(1, start, start + len(block)) < 0:
                saving, name = max((self.saving(notice, block), name) for name, notice in self.notices)
                have = {w.lower() for w in WORD.findall(block)}
                lacks = [w for w in WORD.findall(dict(self.notices)[name].lower()) if w not in have]
                yield start, name if saving > 0 else None, saving, lacks, False


def _scan(notices: dict[str, str], texts: list[tuple[str, str]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = Scanner(notices, texts)
    for batch in batches:
        rows, found = [], []
        for k, text in enumerate(batch["text"].to_pylist()):
            for row in scanner.rows(text or ""):
                rows.append(k)
                found.append(row)
        columns = zip(*found) if found else ((),) * 5
        kinds = (pa.int64(), pa.string(), pa.float64(), pa.list_(pa.string()), pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(pa.array(rows, pa.int64())), *[pa.array(c, t) for c, t in zip(columns, kinds)]],
            names=["id", "position", "license", "saving", "missing", "confirmed"])
