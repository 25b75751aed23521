"""Named row-level validation rules.

A rule is a Boolean column that valid rows satisfy. As in a SQL ``CHECK`` constraint, null passes, so a rule
on a value does not imply ``NOT NULL``.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

Rules = Mapping[str, Column]


class ValidationResult(NamedTuple):
    """Input rows, each in exactly one of two DataFrames. ``refused`` has an extra column explaining the failure."""

    accepted: DataFrame
    refused: DataFrame


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(column_names: Iterable[str]) -> Column:
    return all_of(col(name).isNotNull() for name in column_names)


def distinct_non_null(values: Iterable[Column]) -> Column:
    """Return an array of the distinct non-null ``values``. Avoids ``array_compact``, which lacks codegen support."""
    return array_except(array(*values), array(lit(None)))


def failed_rules(rules: Rules) -> Column:
    """Return an array of the names of the rules that a row fails."""
    return distinct_non_null(when(~rule, name) for name, rule in rules.items())


def split_by_rules(df: DataFrame, rules: Rules) -> ValidationResult:
    """Split ``df`` into valid and invalid rows, listing each invalid row's failed rules in ``reasons``."""
    is_valid = coalesce(all_of(rules.values()), lit(True))
    return ValidationResult(
        df.filter(is_valid),
        df.filter(~is_valid).withColumn("reasons", failed_rules(rules)),
    )


def failure_counts(rules: Rules) -> list[Column]:
    """Return aggregates for the row count (``checked``) and each rule's failure count, aliased to the rule name."""
    return [
        count("*").alias("checked"),
        *(count_if(~rule).alias(name) for name, rule in rules.items()),
    ]


def unpivot_failure_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the ``failure_counts`` columns into rows of ``rule``, ``checked`` and ``failed``."""
    return counts.unpivot([*by, "checked"], None, "rule", "failed").select(
        *by, "rule", "checked", "failed"
    )


def rule_report(df: DataFrame, rules: Rules, by: Sequence[str] = ()) -> DataFrame:
    """Count failing rows per group and rule in a single scan."""
    return unpivot_failure_counts(df.groupBy(*by).agg(*failure_counts(rules)), by)
