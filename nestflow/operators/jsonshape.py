"""Which fields and types JSON texts really have, whatever schema they are read with.

Objects nest to any depth, so each text is walked in Python; every batch is summed up before Spark
merges the counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r"
SHAPES = "path string, json_type string, lines long, occurrences long, first long, last long"


def json_shapes(df: DataFrame, text: str, time: str) -> DataFrame:
    """One row per path and type found inside the JSON objects of a text column.

    A path joins the keys from the outside in by ``.`` and adds ``[]`` for the elements of an array.
    ``lines`` counts the rows that have such a value, ``occurrences`` the values; ``first_seen`` and
    ``last_seen`` are the bounds of ``time`` over those rows, null times ignored. Text after the
    object is ignored, the last value of a repeated key counts, and rows that do not start with a
    complete object are left out.
    """
    found = df.select(F.col(text).alias("text"), F.unix_micros(time).alias("time")).mapInArrow(_shapes, SHAPES)
    return found.groupBy("path", "json_type").agg(
        F.sum("lines").alias("lines"), F.sum("occurrences").alias("occurrences"),
        F.timestamp_micros(F.min("first")).alias("first_seen"), F.timestamp_micros(F.max("last")).alias("last_seen"))


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_TYPES = {dict: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): "null"}


def shape_of(text: str | None, decoder: json.JSONDecoder) -> dict[tuple[str, str], int]:
    """How often each (path, type) occurs inside the object that a text starts with."""
    text = (text or "").lstrip(WHITE_SPACE)
    if not text.startswith("{"):
        return {}
    try:
        value, _ = decoder.raw_decode(text)
    except (ValueError, RecursionError):
        return {}
    found: dict[tuple[str, str], int] = {}
    waiting: list[tuple[str | None, object]] = [(None, value)]
    while waiting:
        path, value = waiting.pop()
        if path is not None:
            key = path, _TYPES[type(value)]
            found[key] = found.get(key, 0) + 1
        if isinstance(value, dict):
            waiting += [(_storable(k) if path is None else f"{path}.{_storable(k)}", v) for k, v in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", v) for v in value]
    return found


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Only the type of a number matters, and Python limits the digits of those it reads.
    decoder = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_no_constant)
    for batch in batches:
        sums: dict[tuple[str, str], list] = {}
        for text, time in zip(batch["text"].to_pylist(), batch["time"].to_pylist()):
            for key, count in shape_of(text, decoder).items():
                total = sums.setdefault(key, [0, 0, time, time])
                total[0] += 1
                total[1] += count
                if time is not None:
                    total[2] = time if total[2] is None else min(total[2], time)
                    total[3] = time if total[3] is None else max(total[3], time)
        columns = list(zip(*[(path, kind, *total) for (path, kind), total in sums.items()])) or [[]] * 6
        types = [pa.string(), pa.string(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["path", "json_type", "lines", "occurrences", "first", "last"])


def _storable(key: str) -> str:
    """The key with a question mark for half a surrogate pair, which JSON can escape but UTF-8 cannot hold."""
    return key.encode("utf-8", "replace").decode()
