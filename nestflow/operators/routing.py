"""Step-attributed failure routing over one DataFrame.

A guarded chain runs named steps in order. Instead of splitting the data at
every step, each row carries one nullable ``failure`` struct: the first rule
that matches fills it and later steps leave it alone. Good rows and failures
are then two filters of the same frame, so the chain is a single narrow stage
with no shuffle and no second pass over the input.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILURE = "failure"

FAILURE_TYPE = ("struct<pipelineStep: string, exceptionType: string, "
                "message: string, inputElement: string>")


@dataclass(frozen=True)
class Rule:
    """A row fails ``step`` with ``exception`` when ``when`` is true.

    ``message`` and ``element`` (the rendered input) are only evaluated for the
    failing rows, since they sit inside the rule's ``CASE WHEN``.
    """

    step: str
    exception: str
    when: Column
    message: Column | None = None
    element: Column | None = None


def _failure(rule: Rule) -> Column:
    message = rule.message if rule.message is not None else F.lit(None).cast("string")
    element = rule.element if rule.element is not None else F.lit(None).cast("string")
    return F.struct(F.lit(rule.step).alias("pipelineStep"),
                    F.lit(rule.exception).alias("exceptionType"),
                    message.alias("message"), element.alias("inputElement"))


def no_failure() -> Column:
    return F.lit(None).cast(FAILURE_TYPE)


def check(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Apply rules in order; a row keeps the first failure it gets."""
    if FAILURE not in df.columns:
        df = df.withColumn(FAILURE, no_failure())
    cases = [F.when(F.coalesce(r.when, F.lit(False)), _failure(r)) for r in rules]
    return df.withColumn(FAILURE, F.coalesce(F.col(FAILURE), *cases))


def failed() -> Column:
    return F.col(FAILURE).isNotNull()


def passed() -> Column:
    return F.col(FAILURE).isNull()


class Result(NamedTuple):
    """The two disjoint outputs of a guarded chain."""

    output: DataFrame
    failures: DataFrame


def split(df: DataFrame) -> Result:
    """Good rows (failure column dropped) and failed rows (failure flattened)."""
    output = df.filter(passed()).drop(FAILURE)
    failures = df.filter(failed()).select("*", f"{FAILURE}.*").drop(FAILURE)
    return Result(output, failures)


def union_failures(*frames: DataFrame) -> DataFrame:
    """Failures of several chains as one frame, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
