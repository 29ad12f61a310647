"""SCD Type 2 history: one version per key and timestamp, valid until the key's next version."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from pumpledger.functions.structs import struct_of
from pumpledger.operators.changes import ACTION, BEFORE, DELETE, INSERT, UPDATE
from pumpledger.operators.latest import greatest_per_key
from pumpledger.operators.ordered import with_lag_lead
from pumpledger.operators.traffic import SkewProfile

# Change action that updates only a version's end_at or lookahead columns, keeping its values.
CLOSE = "close"


@dataclass(frozen=True)
class Retraction:
    """Retracted records and their candidate replacements.

    ``slots`` holds the retracted keys and timestamps, and ``heirs`` holds all valid records with
    those keys and timestamps.
    """

    slots: DataFrame
    heirs: DataFrame


@dataclass(frozen=True)
class History:
    """Builds SCD Type 2 versions from change records, each valid in ``[start_at, end_at)``.

    Versions are ordered by event time (``time``), so a late-arriving record splits the interval it
    falls in. Records with the same key and timestamp are deduplicated to the greatest, comparing
    ``values`` in order with nulls lowest. Records with a null timestamp are skipped. The result is
    therefore independent of input order, batching and duplicates.

    For each column in ``lookahead``, ``next_<name>`` holds its value in the next version.
    """

    keys: Sequence[str]
    time: str
    values: Sequence[str]
    lookahead: Sequence[str] = ()

    @property
    def version_key(self) -> list[str]:
        return [*self.keys, "start_at"]

    @property
    def _from_next_version(self) -> dict[str, tuple[str, int]]:
        return {"end_at": ("start_at", 1)} | {
            f"next_{name}": (name, 1) for name in self.lookahead
        }

    def undated(self, records: DataFrame) -> DataFrame:
        """Return the records with a null timestamp, which produce no version."""
        return records.where(col(self.time).isNull())

    def versions(self, records: DataFrame) -> DataFrame:
        """Deduplicate records to one version per key and timestamp, without ``end_at``."""
        return greatest_per_key(self._dated(records, *self.values), self.version_key)

    def linked(self, versions: DataFrame) -> DataFrame:
        """Add lookahead columns and ``end_at``, the next version's start (null for the latest)."""
        return with_lag_lead(versions, self.keys, "start_at", self._from_next_version)

    def build(self, records: DataFrame) -> DataFrame:
        """Build the full history from the records."""
        return self.linked(self.versions(records))

    def merge(
        self,
        target_df: DataFrame,
        records: DataFrame,
        retraction: Retraction | None = None,
        skew: SkewProfile | None = None,
    ) -> DataFrame:
        """Return the change set that merges new records into an existing history.

        ``target_df`` only needs the versions that cover, or end at, a new or retracted timestamp,
        as they already carry the required data about their successors. A retracted version is
        replaced by the greatest valid record for its key and timestamp, or deleted if there is
        none. Keys that ``skew`` identifies as low-volume are shuffled only once.
        """
        candidate = struct_of(self.values).alias("_offer")
        staged_df = self._dated(records, candidate).unionByName(
            self._with_successors(target_df), allowMissingColumns=True
        )
        staged_df = staged_df.withColumn("_stands", lit(True))
        if retraction is not None:
            tombstones = self._dated(retraction.slots, lit(False).alias("_stands"))
            for extra_df in (tombstones, self._dated(retraction.heirs, candidate)):
                staged_df = staged_df.unionByName(extra_df, allowMissingColumns=True)
        return (
            skew.route(staged_df, self._changes) if skew else self._changes(staged_df)
        )

    def _changes(self, staged_df: DataFrame) -> DataFrame:
        """Resolve one version per key and timestamp, recompute intervals and return the changes."""
        grouped_df = staged_df.groupBy(*self.version_key).agg(
            F.max("_offer").alias("_offer"),
            first(BEFORE, ignorenulls=True).alias(BEFORE),
            first("_unread", ignorenulls=True).alias("_unread"),
            bool_and("_stands").alias("_stands"),
        )

        stored_values = when(isnotnull(BEFORE), struct_of(self.values, within=BEFORE))
        resolved_values = greatest("_offer", when(col("_stands"), stored_values))
        is_placeholder = isnull(BEFORE) & isnotnull("_unread")
        resolved_df = grouped_df.withColumn("_winner", resolved_values).select(
            *self.version_key,
            "_winner.*",
            BEFORE,
            when(is_placeholder, col("_unread")).alias("_unread"),
            (isnull("_winner") & ~is_placeholder).alias("_gone"),
            (~col("_winner").eqNullSafe(stored_values)).alias("_differs"),
        )
        filled_cols = {
            name: coalesce(f"_unread.next_{name}", name) for name in self.lookahead
        }
        resolved_df = resolved_df.withColumns(filled_cols).drop("_unread")

        # Put deleted versions in a separate window partition so they cannot close other versions.
        lead_cols = self._from_next_version
        linked_df = with_lag_lead(
            resolved_df, [*self.keys, "_gone"], "start_at", lead_cols
        )
        action = (
            when(col("_gone"), when(col("_differs"), DELETE))
            .when(isnull(BEFORE), when(col("_differs"), INSERT))
            .when(col("_differs"), UPDATE)
            .when(struct_of(lead_cols) != struct_of(lead_cols, within=BEFORE), CLOSE)
        )
        return (
            linked_df.withColumn(ACTION, action)
            .dropna(subset=[ACTION])
            .drop("_gone", "_differs")
        )

    def _with_successors(self, target_df: DataFrame) -> DataFrame:
        """Emit each version as ``before``, plus a successor placeholder (``_unread``) at its end."""
        is_next = col("_is_next")
        preimage = struct_of([*self.values, *self._from_next_version])
        exploded_df = target_df.withColumn(
            "_is_next", explode(lit([False, True]))
        ).select(
            *self.keys,
            when(is_next, col("end_at")).otherwise(col("start_at")).alias("start_at"),
            when(~is_next, preimage).alias(BEFORE),
            when(is_next, struct_of(self._from_next_version)).alias("_unread"),
        )
        return exploded_df.dropna(subset=["start_at"])

    def _dated(self, records: DataFrame, *columns: Column | str) -> DataFrame:
        time = col(self.time)
        return records.where(time.isNotNull()).select(
            *self.keys, time.alias("start_at"), *columns
        )
