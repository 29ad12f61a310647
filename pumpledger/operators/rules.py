"""Row-level data-quality rules that count, drop or fail on invalid rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    count_if,
    format_string,
    lit,
    spark_partition_id,
    struct,
    to_json,
)


class RuleViolationError(PySparkException):
    """Raised when a row violates a data-quality rule."""


@dataclass(frozen=True)
class Rule:
    """A data-quality rule. A condition that evaluates to null counts as a violation."""

    name: str
    condition: Callable[[], Column]

    def holds(self) -> Column:
        """Return a non-null boolean column that is true for rows satisfying the rule."""
        return coalesce(self.condition(), lit(False))

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that violate the rule."""
        return df.where(~self.holds())

    def counts(self, df: DataFrame) -> DataFrame:
        """Return one row with the ``rule`` name and its ``passed`` and ``dropped`` counts."""
        return df.agg(lit(self.name).alias("rule"), *self._counters())

    def drop(self, df: DataFrame, observation: Observation | None = None) -> DataFrame:
        """Drop the rows that violate the rule.

        ``observation`` collects the ``passed`` and ``dropped`` counts during the first action on
        the result, without an extra pass over the data.
        """
        if observation is not None:
            df = df.observe(observation, *self._counters())
        return df.where(self.holds())

    def enforce(self, df: DataFrame) -> DataFrame:
        """Add a lazy assertion that fails the job with the rule name and the first invalid row.

        The assertion is a filter, because the optimizer would prune an unused column. Including the
        partition ID makes it non-deterministic, so later filters cannot be pushed below it.
        """
        message = format_string(
            "rule %s is broken in partition %d by %s",
            lit(self.name),
            spark_partition_id(),
            to_json(struct("*")),
        )
        return df.where(assert_true(self.holds(), message).isNull())

    def check(self, df: DataFrame) -> None:
        """Validate eagerly, raising an error with the rule name and an invalid row, if any."""
        if invalid_row := self.violations(df).select(to_json(struct("*"))).first():
            raise RuleViolationError(f"rule {self.name} is broken by {invalid_row[0]}")

    def _counters(self) -> tuple[Column, Column]:
        is_valid = self.holds()
        return count_if(is_valid).alias("passed"), count_if(~is_valid).alias("dropped")
