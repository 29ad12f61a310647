"""Tables partitioned by time period, so a batch reads only the partitions it needs.

Partitions are pruned by a *set* of periods rather than a range. An outlier row from 1970 therefore
adds one partition to the scan, not every partition since.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, date_sub, lit, pmod, unix_date

from pumpledger.functions.times import day
from pumpledger.schemas import TEXT, Schema
from pumpledger.sources.tables import Part, Table, conform_to_schema

PERIOD_COLUMN = "period"
UNDATED_PERIOD = "undated"


def get_period_label(timestamp: Column, days: int = 1) -> Column:
    """Return the label of the ``days``-day period containing a timestamp, e.g. ``2025-03-06P7D``."""
    first_day = date_sub(day(timestamp), pmod(unix_date(day(timestamp)), lit(days)))
    return coalesce(concat(first_day.cast(TEXT), lit(f"P{days}D")), lit(UNDATED_PERIOD))


def collect_periods(df: DataFrame, *period_columns: Column) -> set[str]:
    """Collect the distinct period labels in the columns. The calendar bounds the result size."""
    return {
        period
        for row in df.select(*period_columns).distinct().collect()
        for period in row
    }


class PeriodTable(Table):
    """A ``Table`` partitioned by ``period``.

    A snapshot supersedes earlier appends and the partitions it contains. Other partitions stay
    live in their existing location, so unchanged ones are never rewritten.

    Rows are shuffled by period before a write to reduce the file count. With long periods, a batch
    touches few partitions anyway, and ``gather=False`` skips the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        period: Callable[[], Column],
        *,
        gather: bool = True,
    ):
        super().__init__(spark, path, schema)
        self.period = period
        self._gather = gather

    @classmethod
    def by_time(
        cls,
        spark: SparkSession,
        path: str,
        schema: Schema,
        timestamp_column: str,
        days: int = 1,
    ) -> "PeriodTable":
        """Create a table partitioned by a timestamp column, with a separate partition for nulls."""
        return cls(
            spark, path, schema, lambda: get_period_label(col(timestamp_column), days)
        )

    def live_parts(self, periods: Collection[str] | None = None) -> list[Part]:
        """Return the live partition directories, optionally filtered to the given periods."""
        snapshot_parts = dict(self._subfolders(self._parts("snapshots")))
        partitions = [*snapshot_parts.items(), *self._subfolders(self.recent_appends())]
        return [
            part for period, part in partitions if periods is None or period in periods
        ]

    def superseded_folders(self) -> list[str]:
        live_parts = {*self.live_parts(), *self.recent_appends()}
        snapshot_parts = [
            part for _, part in self._subfolders(self._parts("snapshots"))
        ]
        return [
            part.folder
            for part in snapshot_parts + self._parts("appends")
            if part not in live_parts
        ]

    def read_periods(self, periods: Collection[str]) -> DataFrame:
        """Read the given periods without opening files in any other partition."""
        return self.read_parts(self.live_parts(periods))

    def read_like(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions for the periods present in ``df``."""
        return self.read_periods(
            collect_periods(df, self.period()) if self.last_batch() >= 0 else ()
        )

    def changed_periods(self) -> set[str]:
        """Return the periods appended to since the last snapshot."""
        return {period for period, _ in self._subfolders(self.recent_appends())}

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the partitions in ``changed_periods`` with ``df``."""
        if snapshot_dir := self._snapshot_folder(batch):
            staging_dir = self._stage(df)
            for period in self.changed_periods():
                self._files.make_folder(f"{staging_dir}/{PERIOD_COLUMN}={period}")
            self._files.publish(staging_dir, snapshot_dir)

    def _write(self, df: DataFrame, output_dir: str) -> None:
        with_period_df = conform_to_schema(
            df.withColumn(PERIOD_COLUMN, self.period()),
            self.schema | {PERIOD_COLUMN: TEXT},
        )
        output_df = (
            with_period_df.hint("rebalance", PERIOD_COLUMN)
            if self._gather
            else with_period_df
        )
        output_df.write.partitionBy(PERIOD_COLUMN).parquet(output_dir)

    def _subfolders(self, parts: list[Part]) -> list[tuple[str, Part]]:
        return [
            (name.partition("=")[2], Part(batch, f"{part_dir}/{name}"))
            for batch, part_dir in parts
            for name in self._files.names_in(part_dir)
            if name.startswith(PERIOD_COLUMN)
        ]
