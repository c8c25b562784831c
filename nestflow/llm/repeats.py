"""Removes passages that repeat across documents, found with suffix trees over their words.

Every word starts a suffix. Two documents share a passage of ``width`` words where two of their
suffixes meet in a tree node at least that deep. One tree of all suffixes fits no memory, so the
suffixes are split by prefixes of variable length: a prefix runs from the first word of the suffix
to its anchor, the run of ``ANCHOR_WORDS`` words with the smallest hash among the first ``width``.
Equal passages have equal anchors. Neighbouring suffixes mostly share theirs and travel together,
as one strand of words.

An anchor that occurs once ends in a leaf, and its suffixes go no further. The others are gathered
in groups of bounded size, and each task builds the subtrees of one group. Anchors too frequent
for a group have their prefixes extended to all ``width`` words, whose first document is a minimum
that needs no group at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.shingles import BLOCK_BYTES, rolling_hashes, word_hashes
from nestflow.llm.storage import filter_words, keep_possible, key_filter, read_table
from nestflow.session import store

ANCHOR_WORDS = 5
# Strands whose subtrees one task builds at a time: about five suffixes and 90 bytes of words each.
GROUP_STRANDS = 1 << 17
# Bytes kept of each word's hash: two different words are taken for one with a chance of 2**-40.
WORD_BYTES = 5
_LAST_ID = 2**63 - 1


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the stored ``documents`` without passages of 13 words that an earlier one has."""
    left = without_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 13,
                    group_strands: int = GROUP_STRANDS) -> DataFrame:
    """``(id, n_words, n_removed, kept)``, one row per input row.

    A word is removed if it lies in ``width`` consecutive words that also occur in a document
    with a smaller id. ``kept`` has the other words, joined by single spaces. Words are runs of
    anything but ASCII white space, compared as they are. Null and blank texts have no words and
    shorter ones lose none. Rows that share an id take nothing from each other, and a null id counts as the
    largest. Other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("id", "text"))
    spans = store(_repeated_spans(texts, width, group_strands).groupBy("row").agg(
        F.collect_list(F.struct("start", "suffixes")).alias("spans")), "spans")
    words = filter_words(spans.count())
    marked = keep_possible(texts, key_filter(spans, "row", words), F.col("row"), others=True, words=words)
    # Only documents that may lose words are shuffled.
    cut = marked.filter("possible").join(spans, "row", "left").select("id", "text", "spans")
    whole = marked.filter("not possible").select("id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return (cut.unionByName(whole).mapInArrow(partial(_cut, width), "id long, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", id_column))


def _repeated_spans(texts: DataFrame, width: int, group_strands: int) -> DataFrame:
    """``(row, start, suffixes)``: runs of suffixes whose first words an earlier document has."""
    anchors = texts.select("text").mapInArrow(partial(_anchors, width), "anchor long")
    repeated = store(anchors.groupBy("anchor").count().filter("count > 1"), "anchors")
    known, strands = repeated.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    words = filter_words(known)
    found = keep_possible(
        texts.mapInArrow(partial(_strands, width), "anchor long, id long, row long, start int, words binary"),
        key_filter(repeated, "anchor", words), F.col("anchor"), words=words)

    # At most one in group_strands strands has such an anchor of its own.
    frequent = store(repeated.filter(F.col("count") > group_strands).select("anchor"), "frequent")
    groups = 2 * strands // group_strands + 1

    def build(group: pa.Table) -> pa.Table:
        return _subtrees(group, width)

    spans = (found.join(F.broadcast(frequent), "anchor", "left_anti")
             .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"))
             .applyInArrow(build, "row long, start int, suffixes int"))
    if frequent.isEmpty():
        return spans
    prefixes = store(found.join(F.broadcast(frequent), "anchor")
                     .mapInArrow(partial(_whole_prefixes, width), "prefix long, id long, row long, start int"), "prefixes")
    first = prefixes.groupBy("prefix").agg(F.min("id").alias("first"))
    later = prefixes.join(first, "prefix").filter("id > first").select("row", "start", F.lit(1).alias("suffixes"))
    return spans.unionByName(later)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the hashes of all their words and where each text's words begin."""
    for batch in batches:
        texts = [text.encode("utf-8", "surrogatepass") if text else b"" for text in batch["text"].to_pylist()]
        ends = np.cumsum([len(text) for text in texts])
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
            words, bounds = word_hashes(texts[start:end])
            yield batch.slice(start, end - start), words, np.array(bounds)
            start = end


def _cut_strands(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """The anchor, text, first suffix and number of suffixes of each strand.

    A strand has at most as many suffixes as an anchor can be the first of.
    """
    reach = width - ANCHOR_WORDS + 1
    suffixes = len(words) - width + 1
    if suffixes <= 0:
        return tuple(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    smallest, covered = rolling_hashes(words, ANCHOR_WORDS), 1
    while covered < reach:
        step = min(covered, reach - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text[:suffixes] == text[width - 1:]
    changed = np.concatenate(([True], (smallest[1:] != smallest[:-1]) | (text[1:suffixes] != text[:suffixes - 1])))
    first = np.flatnonzero(changed & whole)
    count = np.add.reduceat(whole, first, dtype=np.int64) if len(first) else first
    pieces = -(-count // reach)
    done = reach * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    first, count = np.repeat(first, pieces) + done, np.minimum(np.repeat(count, pieces) - done, reach)
    return smallest[first], text[first], first, count


def _anchors(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words, bounds in _blocks(batches):
        yield pa.RecordBatch.from_pydict({"anchor": _cut_strands(words, bounds, width)[0].view(np.int64)})


def _strands(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, words, bounds in _blocks(batches):
        anchor, text, first, count = _cut_strands(words, bounds, width)
        ends = np.cumsum(count + width - 1)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count + width - 1, count + width - 1)
        data = np.ascontiguousarray(words[places].view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES])
        offsets = np.concatenate(([0], ends * WORD_BYTES)).astype(np.int32)
        rows = batch.select(["id", "row"]).take(pa.array(text))
        yield pa.RecordBatch.from_pydict({
            "anchor": anchor.view(np.int64), "id": rows["id"], "row": rows["row"],
            "start": (first - bounds[text]).astype(np.int32),
            "words": pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])})


def _suffixes(strands: pa.Table | pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all strands, and for each suffix its first word and its strand."""
    column = strands["words"]
    sizes = pa.compute.binary_length(column).to_numpy().astype(np.int64) // WORD_BYTES
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, WORD_BYTES)
    words = np.zeros((len(data), 8), np.uint8)
    words[:, :WORD_BYTES] = data
    count = sizes - width + 1
    strand = np.repeat(np.arange(len(sizes)), count)
    start = np.arange(len(strand)) + strand * (width - 1)
    return words.view(np.uint64).ravel(), start, strand


def _subtrees(strands: pa.Table, width: int) -> pa.Table:
    """Builds the subtrees of a group and finds the suffixes that a deep node shares with an earlier document.

    In sorted order, the suffixes below a node lie side by side. Nodes of ``width`` words or more
    are the runs in which all neighbours have that many first words in common.
    """
    words, start, strand = _suffixes(strands, width)
    # Only equality counts below a node, so words are numbered and compared two at a time.
    number = np.unique(words, return_inverse=True)[1].astype(np.uint64)
    pairs = (number[:-1] << np.uint64(32)) | number[1:]
    keys = [pairs[start + min(k, width - 2)] for k in range(0, width, 2)]
    order = np.lexsort(keys[::-1])
    apart = np.zeros(len(order), bool)
    apart[:1] = True
    for key in keys:
        apart[1:] |= key[order[1:]] != key[order[:-1]]
    ids = strands["id"].fill_null(_LAST_ID).to_numpy()[strand]
    nodes = np.flatnonzero(apart)
    first = np.minimum.reduceat(ids[order], nodes)
    later = np.zeros(len(order), bool)
    later[order] = ids[order] > np.repeat(first, np.diff(nodes, append=len(order)))

    # Neighbouring suffixes of a strand make one span.
    at = np.flatnonzero(later)
    opens = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(strand[at]) != 0)))) if len(at) else at
    begin = at[opens]
    inside = begin - np.searchsorted(strand, strand[begin])
    return pa.table({"row": strands["row"].to_numpy()[strand[begin]],
                     "start": (strands["start"].to_numpy()[strand[begin]] + inside).astype(np.int32),
                     "suffixes": np.diff(opens, append=len(at)).astype(np.int32)})


def _whole_prefixes(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each suffix of the strands by a hash of its first ``width`` words."""
    for batch in batches:
        if not len(batch):
            continue
        words, start, strand = _suffixes(batch, width)
        inside = np.arange(len(strand)) - np.searchsorted(strand, strand)
        yield pa.RecordBatch.from_pydict({
            "prefix": rolling_hashes(words, width)[start].view(np.int64),
            "id": batch["id"].fill_null(_LAST_ID).to_numpy()[strand], "row": batch["row"].to_numpy()[strand],
            "start": (batch["start"].to_numpy()[strand] + inside).astype(np.int32)})


def _cut(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the words of the spans out of their texts."""
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            words = text.encode("utf-8", "surrogatepass").split() if text else []
            sizes.append(len(words))
            if spans:
                stays = np.ones(len(words), bool)
                for span in spans:
                    stays[span["start"]:span["start"] + span["suffixes"] + width - 1] = False
                words = [words[k] for k in np.flatnonzero(stays)]
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "n_words": pa.array(sizes, pa.int64()),
                                          "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})
