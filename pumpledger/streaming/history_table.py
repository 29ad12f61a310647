"""SCD Type 2 tables, partitioned so that merge cost scales with the data a batch affects.

A closed version is partitioned by its end time, at the finest of three granularities whose periods
are at least as long as the version. A version covering a given timestamp is therefore in that
timestamp's period or the next, at each granularity. All other versions go to the ``ends``
partition, which every merge reads. It holds a few rows per key: the open version, multi-year
versions, and a sentinel for the time before the key's first version.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    posexplode,
    when,
)

from pumpledger.functions.times import hour_start, timestamp_literal
from pumpledger.operators.changes import ACTION, BEFORE, DELETE, INSERT
from pumpledger.operators.history import History, Retraction
from pumpledger.operators.sieve import KeyBitmapFilter, day_bitmask, minute_bitmask
from pumpledger.operators.traffic import SkewProfile
from pumpledger.schemas import Schema, pick_columns
from pumpledger.sources.periods import (
    PERIOD_COLUMN,
    PeriodTable,
    get_period_label,
    collect_periods,
)
from pumpledger.sources.tables import (
    BATCH_COLUMN,
    MOVED,
    KeyedTable,
    Part,
    conform_to_schema,
)

PERIOD_DAYS = (16, 128, 1024)
ENDS = "ends"

# Start time of each key's hidden sentinel version, which ends where the key's history begins.
_MIN_TIMESTAMP = "-10000-01-01"


class VersionTable(KeyedTable):
    """A ``KeyedTable`` of rows valid during ``[start_at, end_at)``, partitioned by period.

    A change's ``before`` must include the previous ``end_at``. If the row changes partition, a
    tombstone is written to the old one, so each partition can be read and compacted independently.
    """

    log: PeriodTable

    def read_open(self) -> DataFrame:
        """Return the open versions, reading only a few rows per key."""
        return self.current(self.log.live_parts([ENDS])).where(
            isnull("end_at") & _is_visible()
        )

    def read(self) -> DataFrame:
        """Return all versions, shuffling only those that a later batch may have revised."""
        parts = self.log.live_parts()
        versions = self._written(parts).where(_is_visible())
        revisions = self._revisions(parts)
        key_filter = KeyBitmapFilter(revisions, self.key)
        unchanged = key_filter.others(versions).drop(BATCH_COLUMN)
        return unchanged.union(
            self._unrevised(key_filter.candidates(versions), revisions)
        )

    def changes(self, batch: int) -> DataFrame:
        return super().changes(batch).where((col(ACTION) != MOVED) & _is_visible())

    def apply(self, changes: DataFrame, batch: int) -> None:
        changes = self._marked(changes, batch)
        action = col(ACTION)
        new_period = _get_partition_period(col("end_at"))
        old_period = _get_partition_period(col(f"{BEFORE}.end_at"))
        target_periods = array(
            when(action != DELETE, new_period), when(action != INSERT, old_period)
        )
        partitioned = changes.withColumn("_homes", array_distinct(target_periods))
        partitioned = partitioned.select(
            "*", posexplode("_homes").alias("_left", PERIOD_COLUMN)
        )
        has_moved = (col("_left") == 1) & (action != DELETE)
        partitioned = partitioned.withColumn(
            ACTION, when(has_moved, MOVED).otherwise(action)
        )
        super().apply(partitioned.dropna(subset=[PERIOD_COLUMN]), batch)

    def compact(self) -> None:
        """Compact the partitions that have changes, without reading the others."""
        versions = self.current(self.log.live_parts(self.log.changed_periods()))
        partitioned = versions.withColumn(
            PERIOD_COLUMN, _get_partition_period(col("end_at"))
        )
        self.log.replace(self._settled(partitioned.hint("rebalance", PERIOD_COLUMN)))

    def _open_log(self, spark: SparkSession, path: str, schema: Schema) -> PeriodTable:
        return PeriodTable(
            spark, path, schema, lambda: col(PERIOD_COLUMN), gather=False
        )


class HistoryTable(VersionTable):
    """Stores the versions of a ``History``, accepting arbitrarily late records.

    A merge reads only the versions around the incoming timestamps and writes only changed ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        history: History,
        **options,
    ):
        super().__init__(spark, path, schema, history.version_key, **options)
        self.history = history

    def merge(
        self, records: DataFrame, batch: int, retraction: Retraction | None = None
    ) -> None:
        """Merge records and apply an optional retraction under the given batch ID."""
        last_batch = self.last_batch()
        if batch == last_batch:
            return
        keys = self.history.keys
        time_col = self.history.time
        affected = records.select(*keys, time_col)
        if retraction is not None:
            affected = affected.union(retraction.slots.select(*keys, time_col))
        lookup_schema = pick_columns(self.schema, *keys) | {
            time_col: self.schema["start_at"]
        }
        affected = conform_to_schema(affected, lookup_schema).dropna(subset=[time_col])
        sentinels = (
            affected.select(*keys)
            .distinct()
            .withColumn(time_col, timestamp_literal(_MIN_TIMESTAMP))
        )
        records = records.unionByName(sentinels, allowMissingColumns=True)
        if last_batch < 0:
            versions = SkewProfile(affected, keys).route(records, self.history.build)
            self.apply(versions.withColumn(ACTION, lit(INSERT)), batch)
        else:
            parts = self.log.live_parts(
                {
                    ENDS,
                    *collect_periods(affected, *_get_candidate_periods(col(time_col))),
                }
            )
            skew_profile = SkewProfile(
                affected.select(*keys).union(self._written(parts).select(*keys)), keys
            )
            existing = self.versions_around(affected, parts, skew_profile.is_busy())
            self.apply(
                self.history.merge(existing, records, retraction, skew_profile), batch
            )

    def versions_around(
        self, affected: DataFrame, parts: Sequence[Part], is_hot_key: Column
    ) -> DataFrame:
        """Return stored versions that cover or end at the given keys and times, plus sentinels.

        Rows are prefiltered before any shuffle: by key and day, or by minute for the short-lived
        versions of a hot key. The result may include other current versions as false positives,
        which a merge leaves unchanged.
        """
        event_time = col(self.history.time)
        start = col("start_at")
        end = when(_is_visible(), col("end_at"))

        def build_bitmask(range_start: Column, range_end: Column) -> Column:
            day_mask = when(isnull("_hour"), day_bitmask(range_start, range_end))
            return day_mask.otherwise(minute_bitmask(range_start, range_end))

        hours = array_distinct(
            array(lit(None), when(is_hot_key, hour_start(event_time)))
        )
        lookup_keys = affected.withColumn("_hour", explode(hours))
        key_filter = KeyBitmapFilter(
            lookup_keys,
            [*self.history.keys, "_hour"],
            build_bitmask(event_time, event_time),
        )
        is_short_lived = is_hot_key & (hour_start(start) == hour_start(end))
        versions = self._written(parts).withColumn(
            "_hour", when(is_short_lived, hour_start(start))
        )
        candidates = key_filter.candidates(versions, build_bitmask(start, end)).drop(
            "_hour"
        )
        return self._unrevised(candidates, self._revisions(parts))


def _is_visible() -> Column:
    return col("start_at") > timestamp_literal(_MIN_TIMESTAMP)


def _get_partition_period(end: Column) -> Column:
    duration = end - col("start_at")
    eligible_periods = (
        when(duration <= timedelta(days), get_period_label(end, days))
        for days in PERIOD_DAYS
    )
    return coalesce(*eligible_periods, lit(ENDS))


def _get_candidate_periods(event_time: Column) -> Sequence[Column]:
    """Return the periods that may contain a closed version covering ``event_time``."""
    return [
        get_period_label(event_time + timedelta(offset), days)
        for days in PERIOD_DAYS
        for offset in (0, days)
    ]
