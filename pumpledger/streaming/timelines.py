"""Streaming tables that depend on event-time order and are updated when reports arrive late."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from pumpledger import schemas
from pumpledger.functions import times
from pumpledger.functions.prices import plausible_price_or_null, is_believable
from pumpledger.functions.stations import is_closed
from pumpledger.operators.changes import ACTION, BEFORE, DELETE, UPDATE, compute_changes
from pumpledger.operators.history import History
from pumpledger.operators.joins import join_on
from pumpledger.operators.ordered import with_running_values
from pumpledger.operators.reshape import unpivot_groups
from pumpledger.plans import records
from pumpledger.schemas import (
    TIMESTAMP,
    PRICE,
    SERIES_KEY,
    TEXT,
    VALIDITY_FIELDS,
    Schema,
)
from pumpledger.session import run_concurrently
from pumpledger.sources.periods import PeriodTable
from pumpledger.sources.tables import KeyedTable, Table
from pumpledger.streaming.history_table import HistoryTable
from pumpledger.streaming.ingest import append_new_events
from pumpledger.streaming.runner import StreamJob

_TIME_COLUMN = "price_timestamp"
_SERIES_SCHEMA = schemas.pick_columns(schemas.PRICE_REPORTS, *SERIES_KEY)
_REPORT_SCHEMA = _SERIES_SCHEMA | {_TIME_COLUMN: TIMESTAMP, "price": PRICE}


def _create_weekly_table(
    spark: SparkSession, path: str, schema: Schema, time_col: str = _TIME_COLUMN
) -> PeriodTable:
    return PeriodTable.by_time(spark, path, schema, time_col, days=7)


class PriceHistory(StreamJob):
    """Maintains an SCD Type 2 history per series. Reports with no timestamp go to ``undated``."""

    HISTORY = History(SERIES_KEY, _TIME_COLUMN, values=("price", "postcode"))
    SCHEMA = _SERIES_SCHEMA | VALIDITY_FIELDS | {"postcode": TEXT, "price": PRICE}

    def __init__(self, spark: SparkSession, base_path: str):
        self.result = HistoryTable(
            spark, f"{base_path}/price_history", self.SCHEMA, self.HISTORY
        )
        self.undated = Table(
            spark, f"{base_path}/undated_reports", schemas.PRICE_REPORTS
        )

    def handle(self, batch_df: DataFrame, batch: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.result.merge(batch_df, batch),
            lambda: self.undated.append(self.HISTORY.undated(batch_df), batch),
        )


class PriceJumpAlerts(StreamJob):
    """Emits an alert when consecutive price points differ by at least ``min_jump`` pence.

    Each stored point includes the next point's timestamp and price. The effect of a late report
    on the alerts can therefore be derived from the changed points and applied row by row.
    """

    POINTS = History(SERIES_KEY, _TIME_COLUMN, values=("price",), lookahead=("price",))
    SCHEMA = _REPORT_SCHEMA | {
        "previous_timestamp": TIMESTAMP,
        "previous_price": PRICE,
        "jump": PRICE,
    }

    def __init__(self, spark: SparkSession, base_path: str, min_jump: int = 10):
        self._min_jump = min_jump
        point_schema = (
            _SERIES_SCHEMA | VALIDITY_FIELDS | {"price": PRICE, "next_price": PRICE}
        )
        self.points = HistoryTable(
            spark, f"{base_path}/price_points", point_schema, self.POINTS
        )
        self.result = KeyedTable(
            spark,
            f"{base_path}/price_jumps",
            self.SCHEMA,
            [*SERIES_KEY, "previous_timestamp"],
        )

    def handle(self, batch_df: DataFrame, batch: int) -> None:
        def meets_threshold(jump: Column) -> Column:
            return F.abs(jump) >= self._min_jump

        self.points.merge(records.filter_valid_reports(batch_df), batch)
        jump = col("next_price") - col("price")
        old_jump = col(f"{BEFORE}.next_price") - col(f"{BEFORE}.price")
        relevant_changes = self.points.changes(batch).where(
            meets_threshold(jump) | meets_threshold(old_jump)
        )
        alerts = relevant_changes.select(
            *SERIES_KEY,
            col("end_at").alias(_TIME_COLUMN),
            col("next_price").alias("price"),
            col("start_at").alias("previous_timestamp"),
            col("price").alias("previous_price"),
            jump.alias("jump"),
            when(meets_threshold(jump), UPDATE).otherwise(DELETE).alias(ACTION),
        )
        self.result.apply(alerts, batch)


class HourlyActivity(StreamJob):
    """Aggregates distinct report counts and plausible price statistics per clock hour and fuel."""

    _HOUR = {"hour_start": TIMESTAMP, "fuel_type_code": TEXT}
    _COUNTS = dict.fromkeys(("reports", "withdrawn", "out_of_range"), "bigint")
    _PRICES = {"min_price": PRICE, "price_sum": "decimal(28,4)", "max_price": PRICE}
    SCHEMA = _HOUR | _COUNTS | _PRICES

    def __init__(self, spark: SparkSession, base_path: str):
        self.reports = _create_weekly_table(
            spark, f"{base_path}/distinct_reports", _REPORT_SCHEMA
        )
        self.result = KeyedTable(
            spark, f"{base_path}/hourly_activity", self.SCHEMA, list(self._HOUR)
        )

    def handle(self, batch_df: DataFrame, batch: int) -> None:
        dated_reports = records.filter_dated_reports(batch_df).select(*_REPORT_SCHEMA)
        new_reports = append_new_events(self.reports, dated_reports, batch)
        price = col("price")
        plausible_price = plausible_price_or_null(price)
        by_hour = new_reports.withColumn(
            "hour_start", times.hour_start(col(_TIME_COLUMN))
        )
        batch_stats = by_hour.groupBy(*self._HOUR).agg(
            count("*").alias("reports"),
            count_if(price.isNull()).alias("withdrawn"),
            count_if(~is_believable(price)).alias("out_of_range"),
            F.min(plausible_price).alias("min_price"),
            F.sum(plausible_price).alias("price_sum"),
            F.max(plausible_price).alias("max_price"),
        )
        existing = self.result.read_matching(by_hour)
        sum_aggs = (F.sum(name).alias(name) for name in (*self._COUNTS, "price_sum"))
        min_max_aggs = F.min("min_price").alias("min_price"), F.max("max_price").alias(
            "max_price"
        )
        hourly_stats = (
            batch_stats.unionByName(existing)
            .groupBy(*self._HOUR)
            .agg(*sum_aggs, *min_max_aggs)
        )
        self.result.apply(hourly_stats, batch)

    def read(self) -> DataFrame:
        """Return the hourly aggregates, with the mean price in place of the running sum."""
        price_count = col("reports") - col("withdrawn") - col("out_of_range")
        mean_price = try_divide(col("price_sum").cast("double"), price_count)
        hourly_stats = self.result.read().withColumn("price_sum", mean_price)
        return hourly_stats.withColumnRenamed("price_sum", "mean_price")


class ReportingSessions(StreamJob):
    """Sessionizes each station's reports, splitting on gaps longer than ``max_gap_days``."""

    _MESSAGE = {"forecourt_id": "bigint", _TIME_COLUMN: TIMESTAMP}
    SCHEMA = {
        "forecourt_id": "bigint",
        "first_report": TIMESTAMP,
        "last_report": TIMESTAMP,
        "messages": "bigint",
    }

    def __init__(self, spark: SparkSession, base_path: str, max_gap_days: int = 7):
        if max_gap_days < 1:
            raise ValueError("the gap that ends a spell must be at least one day")
        self._max_gap = timedelta(days=max_gap_days)
        self.messages = _create_weekly_table(
            spark, f"{base_path}/distinct_messages", self._MESSAGE
        )
        self.result = KeyedTable(
            spark,
            f"{base_path}/reporting_spells",
            self.SCHEMA,
            ["forecourt_id", "first_report"],
        )

    def handle(self, batch_df: DataFrame, batch: int) -> None:
        dated_messages = records.filter_dated_reports(batch_df).select(*self._MESSAGE)
        new_messages = append_new_events(self.messages, dated_messages, batch)

        # Same-day messages always share a session, so pre-aggregate to one row per station and day.
        daily_intervals = new_messages.groupBy(
            "forecourt_id", times.day(col(_TIME_COLUMN))
        ).agg(
            F.min(_TIME_COLUMN).alias("first_report"),
            F.max(_TIME_COLUMN).alias("last_report"),
            count("*").alias("messages"),
        )
        existing = self.result.read_matching(new_messages)
        sessions = self._joined(existing.union(daily_intervals.select(*self.SCHEMA)))
        self.result.apply(compute_changes(existing, sessions, self.result.key), batch)

    def _joined(self, intervals: DataFrame) -> DataFrame:
        station_window = Window.partitionBy("forecourt_id").orderBy("first_report")
        previous_end = F.max("last_report").over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_silence", col("first_report") - previous_end > self._max_gap
            )
            .withColumn("spell", count_if("after_silence").over(station_window))
            .groupBy("forecourt_id", "spell")
            .agg(
                F.min("first_report").alias("first_report"),
                F.max("last_report").alias("last_report"),
                F.sum("messages").alias("messages"),
            )
            .drop("spell")
        )


class PricesAfterClosure(StreamJob):
    """Finds prices that took effect within 24 hours after a closure notice for their station.

    Notices and reports may arrive out of order. Events for the stations and days affected by a
    batch are merged into one timeline, where a notice is active from its timestamp until expiry.
    """

    _NOTICE = {"forecourt_id": "bigint", "notice_at": TIMESTAMP}
    _WINDOW = timedelta(hours=24)
    SCHEMA = _REPORT_SCHEMA | {"notices": "bigint", "notice_at": TIMESTAMP}

    def __init__(self, spark: SparkSession, base_path: str):
        self.notices = _create_weekly_table(
            spark, f"{base_path}/closure_notices", self._NOTICE, "notice_at"
        )
        self.reports = _create_weekly_table(
            spark, f"{base_path}/priced_reports", _REPORT_SCHEMA
        )
        self.result = KeyedTable(
            spark, f"{base_path}/matched_reports", self.SCHEMA, list(_REPORT_SCHEMA)
        )

    @staticmethod
    def events(updates: DataFrame, reports: DataFrame) -> DataFrame:
        """Union the two streams into this job's input, with one row per notice or report."""
        notices = updates.where(is_closed()).select(
            "forecourt_id", col("entry_timestamp").alias("notice_at")
        )
        priced_reports = reports.where(col("price").isNotNull()).select(*_REPORT_SCHEMA)
        return priced_reports.unionByName(notices, allowMissingColumns=True)

    def handle(self, batch_df: DataFrame, batch: int) -> None:
        def store_new_events(table: PeriodTable, time_col: str) -> None:
            events = batch_df.where(col(time_col).isNotNull()).select(*table.schema)
            append_new_events(table, events, batch)

        run_concurrently(
            batch_df.sparkSession,
            lambda: store_new_events(self.notices, "notice_at"),
            lambda: store_new_events(self.reports, _TIME_COLUMN),
        )
        new_events = self.reports.read_batch(batch).select("forecourt_id", _TIME_COLUMN)
        new_events = new_events.union(
            self._bounds(self.notices.read_batch(batch)).select(*new_events.columns)
        )
        lookback_times = array(col(_TIME_COLUMN), col(_TIME_COLUMN) - self._WINDOW)

        notices = self.notices.read_like(
            new_events.select(explode(lookback_times).alias("notice_at"))
        )
        bounds = self._bounds(notices)
        affected_days = self._station_days(bounds).intersect(
            self._station_days(new_events)
        )
        reports = self.reports.read_like(new_events)
        candidates = join_on(
            reports.withColumn("date", times.day(col(_TIME_COLUMN))),
            affected_days,
            affected_days.columns,
        )
        self.result.apply(self._matched(candidates.drop("date"), bounds), batch)

    def _bounds(self, notices: DataFrame) -> DataFrame:
        """Return two rows per notice, marking the start and end of its active window."""
        notice_at = col("notice_at")
        start = {_TIME_COLUMN: notice_at, "notices": lit(1), "notice_at": notice_at}
        stop = {
            _TIME_COLUMN: notice_at + self._WINDOW,
            "notices": lit(-1),
            "notice_at": lit(None),
        }
        return unpivot_groups(
            notices, ["forecourt_id"], "bound", {"start": start, "stop": stop}
        )

    @staticmethod
    def _station_days(events: DataFrame) -> DataFrame:
        return events.select(
            "forecourt_id", times.day(col(_TIME_COLUMN)).alias("date")
        ).distinct()

    @staticmethod
    def _matched(reports: DataFrame, bounds: DataFrame) -> DataFrame:
        """Return reports within a notice window. On ties, a report's null ``bound`` sorts first."""
        timeline = reports.unionByName(bounds, allowMissingColumns=True)
        running_counts = with_running_values(
            timeline,
            ["forecourt_id"],
            _TIME_COLUMN,
            then_by=["bound"],
            add_up=["notices"],
            carry=["notice_at"],
        )
        return running_counts.where(col("bound").isNull() & (col("notices") > 0))
