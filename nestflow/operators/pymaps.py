"""Guarded per-row Python maps: a user's function whose exceptions become failure rows.

The function runs inside ``mapInArrow``. Each input row yields one output row:
the input columns as they came, the function's ``result`` and a ``failure``
struct that is null on success and otherwise names the step, the exception
class, its message and the rendered input. A result that does not fit the
declared type is a failure of its row too. A bad row never fails the job.

Hooks: ``on_setup`` runs once per Python worker process (for example, to open
a client), ``on_partition`` once at the start of each partition's task, and
``on_batch`` once per Arrow batch (for example, to log progress).
A side value is broadcast once and handed to the function with every row. It is
meant for one small value; join a table to the rows instead (``lookup``).
"""

from __future__ import annotations

import sys
import traceback
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from nestflow.operators.routing import FAILURE, FAILURE_TYPE

# Tokens of the setup hooks that already ran in this Python process.
_SETUP_REGISTRY = "_nestflow_setup_tokens"


def _setup_once(token: str, on_setup: Callable[[], None] | None) -> None:
    if on_setup is None:
        return
    done = sys.__dict__.setdefault(_SETUP_REGISTRY, set())
    if token not in done:
        on_setup()
        done.add(token)


def map_guarded(df: DataFrame, fn: Callable[..., Any], result_type: str, step: str, *,
                on_setup: Callable[[], None] | None = None,
                on_partition: Callable[[], None] | None = None,
                on_batch: Callable[[pa.RecordBatch], None] | None = None,
                side_value: Any = None) -> DataFrame:
    """Apply ``fn(row)`` (or ``fn(row, side)``) to every row, capturing exceptions.

    ``row`` is a dict of the row's columns with nested values as lists and
    dicts. ``result_type`` is the DDL type of the function's result.
    """
    side = df.sparkSession.sparkContext.broadcast(side_value) if side_value is not None else None
    token = uuid.uuid4().hex
    result_field = T.StructField("result", T.DataType.fromDDL(result_type))
    failure_field = T.StructField(FAILURE, T.DataType.fromDDL(FAILURE_TYPE))
    names = [*df.columns, "result", FAILURE]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _setup_once(token, on_setup)
        if on_partition is not None:
            on_partition()
        shared = (side.value,) if side is not None else ()
        arrow_type = to_arrow_type(result_field.dataType)
        for batch in batches:
            if on_batch is not None:
                on_batch(batch)
            results, failures = [], []
            for row in batch.to_pylist(maps_as_pydicts="lossy"):
                try:
                    result = fn(row, *shared)
                    pa.scalar(result, arrow_type)
                    results.append(result)
                    failures.append(None)
                except Exception as exc:
                    results.append(None)
                    failures.append({"pipelineStep": step, "exceptionType": type(exc).__name__,
                                     "message": "".join(traceback.format_exception_only(exc)).strip(),
                                     "inputElement": repr(row)})
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(results, arrow_type), pa.array(failures, to_arrow_type(failure_field.dataType))],
                names=names)

    return df.mapInArrow(run, T.StructType([*df.schema.fields, result_field, failure_field]))
