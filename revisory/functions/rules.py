"""Evaluate named validation rules. A condition that evaluates to null counts as a failure."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _failed_rule_columns(rules: Mapping[str, Column]) -> list[Column]:
    return [
        F.when(condition, None).otherwise(name) for name, condition in rules.items()
    ]


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first failed rule, or null if all rules pass."""
    return F.coalesce(*_failed_rule_columns(rules))


def all_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the failed rules, or an empty string if all pass."""
    return F.concat_ws(",", *_failed_rule_columns(rules))
