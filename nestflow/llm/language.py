"""Language identification by compression with one raw dictionary per language.

A text is encoded with zstandard once per language, each time with text of that language as
the dictionary. The language whose dictionary gives the smallest result is chosen; when the
next one is almost as small, the choice is not reliable.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.llm.storage import in_slices, read_table

# A dictionary is made of the starts of this many texts of its language, up to its size.
SAMPLE_TEXTS = 100
SAMPLE_CHARS = 2000
DICTIONARY_BYTES = 64 << 10
# Texts are encoded in pieces, so that all parts of a long text are held against the dictionary.
PIECE_BYTES = 2048
LEVEL = 5
MIN_MARGIN = 0.001
FEW_BYTES = 4
UNKNOWN = "und"


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The languages of the stored ``documents``, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(F.col("doc_id"), 4, 2)
    found = identify(docs, learn_dictionaries(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")


def is_held_out(id_column: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from learning, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % parts == part, F.lit(False))


def learn_dictionaries(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> dict[str, bytes]:
    """A dictionary per language, from a bounded sample chosen by a hash of the texts.

    Copies of a text teach once. Rows without a text or a language teach nothing.
    """
    start = F.lower(F.left(text_column, F.lit(SAMPLE_CHARS)))
    rows = (labelled.select(F.col(language_column).alias("language"), start.alias("start"))
            .filter("language is not null and trim(start) <> ''").withColumn("draw", F.xxhash64("start")))
    place = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    # Only hashes are shuffled to find the copies, not texts.
    chosen = (rows.select("language", "draw").distinct().withColumn("place", place)
              .filter(F.col("place") <= SAMPLE_TEXTS).drop("place"))
    texts: dict[str, list[str]] = {}
    for row in rows.join(F.broadcast(chosen), ["language", "draw"]).dropDuplicates(["language", "draw"]).orderBy("language", "draw").collect():
        texts.setdefault(row["language"], []).append(row["start"])
    return {language: "\n".join(t).encode()[-DICTIONARY_BYTES:] for language, t in texts.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], id_column: str = "doc_id", text_column: str = "text",
             min_margin: float = MIN_MARGIN) -> DataFrame:
    """``(id, lang_pred, score, reliable)``, one row per input row.

    ``score`` is the chosen language's share of confidence. ``reliable`` is false when the
    second-best size is within ``min_margin`` of the best. A text that is null or has no
    letter, and every text if nothing was learned, is ``und`` with score 0, not reliable.
    Other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_identify, dictionaries, min_margin),
        f"id {id_type}, lang_pred string, score double, reliable boolean").withColumnRenamed("id", id_column)


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text_column: str = "text",
                    min_margin: float = MIN_MARGIN) -> DataFrame:
    """The rows of ``docs`` whose language is reliable, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(dictionaries)
        for batch in in_slices(batches):
            yield batch.filter(pa.array([_choose(encoders, min_margin, t)[2] for t in batch[text_column].to_pylist()],
                                        pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def _encoders(dictionaries: dict[str, bytes]) -> dict[str, list[zstandard.ZstdCompressor]]:
    return {language: [_encoder(part) for part in (data, *_quarters(data))]
            for language, data in sorted(dictionaries.items())}


def _identify(dictionaries: dict[str, bytes], min_margin: float,
              batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoders = _encoders(dictionaries)
    for batch in in_slices(batches):
        rows = [_choose(encoders, min_margin, text) for text in batch["text"].to_pylist()]
        languages, scores, reliable = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(reliable, pa.bool_())],
            names=["id", "lang_pred", "score", "reliable"])


def _quarters(data: bytes) -> list[bytes]:
    size = -(-len(data) // 4)
    return [data[k:k + size] for k in range(0, len(data), size)]


def _encoder(data: bytes) -> zstandard.ZstdCompressor:
    learned = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    learned.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=learned, write_content_size=False)


def _choose(encoders: dict[str, list[zstandard.ZstdCompressor]], min_margin: float, text: str | None) -> tuple[str, float, bool]:
    if not encoders or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, False
    data = text.lower().encode("utf-8", "surrogatepass")
    pieces = [data[k:k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
    sizes = {language: sum(len(e[0].compress(p)) for p in pieces) for language, e in encoders.items()}
    best, *others = sorted(sizes, key=sizes.get)
    if len(pieces) == 1 and others and sizes[others[0]] - sizes[best] < FEW_BYTES:
        # A short text differs by a byte or two. Parts of the dictionaries give more readings.
        sizes = {language: sizes[language] + sum(len(e.compress(data)) for e in parts)
                 for language, (_, *parts) in encoders.items()}
        best, *others = sorted(sizes, key=sizes.get)
    score = 1 / (1 + sum(math.exp((sizes[best] - sizes[o]) / 2) for o in others))
    return best, score, not others or sizes[others[0]] - sizes[best] > min_margin * sizes[others[0]]
