"""Reference-counted price ledger that decouples the station history from the price history.

Each station version references six prices. A new version increments their counts, and a version
superseded in a tie-break decrements them. The station history can therefore always advance, while
the price history catches up from its own offset whenever no invalid price has a nonzero count.
Replacements for retracted prices are looked up by price timestamp, without scanning the station
history.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from pumpledger import schemas
from pumpledger.functions.prices import is_unrepairable
from pumpledger.operators.history import History, Retraction
from pumpledger.operators.joins import join_on
from pumpledger.operators.sieve import KeyBitmapFilter
from pumpledger.plans.silver import NO_OUTRAGEOUS_PRICES
from pumpledger.sources.periods import PeriodTable, get_period_label, collect_periods

VERSIONS_COLUMN = "versions"

_PERIOD_DAYS = 16
_REJECTED_PARTITION = "refused"


class PriceLedger(PeriodTable):
    """Long-format prices, with each batch's net change in station ``versions`` referencing them."""

    def __init__(self, spark: SparkSession, path: str):
        schema = schemas.LONG_PRICES | {VERSIONS_COLUMN: "bigint"}
        super().__init__(spark, path, schema, _get_partition_period, gather=False)

    def post(self, added: DataFrame, removed: DataFrame, batch: int) -> None:
        """Record the long-format prices of the versions that a batch added and removed.

        A fuel with no price and no timestamp is not sold and is skipped. Only undated or invalid
        entries identify their source version, so duplicates of a valid price share one entry.
        """
        deltas = added.withColumn(VERSIONS_COLUMN, lit(1)).union(
            removed.withColumn(VERSIONS_COLUMN, lit(-1))
        )
        sold_fuels = deltas.dropna("all", subset=["original_price", "price_timestamp"])
        is_undated_or_invalid = (
            isnull("price_timestamp") | ~NO_OUTRAGEOUS_PRICES.holds()
        )
        entries = sold_fuels.withColumn(
            "entry_timestamp", when(is_undated_or_invalid, col("entry_timestamp"))
        )
        self.append(_compute_net_versions(entries), batch)

    def since(self, batch: int) -> DataFrame:
        """Return the net changes from all batches after the given one."""
        parts = [part for part in self.recent_appends() if part.batch > batch]
        entries = self.read_parts(parts)
        return _compute_net_versions(entries) if len(parts) > 1 else entries

    def violations(self) -> DataFrame:
        """Return the invalid prices that are still referenced, with a row per station version."""
        return _compute_net_versions(self.read_periods([_REJECTED_PARTITION]))

    def count_unrepairable(self) -> int:
        """Count the prices across all station versions that the legacy repair cannot fix."""
        unrepairable = self.read().where(is_unrepairable(col("original_price")))
        return unrepairable.agg(F.sum(VERSIONS_COLUMN)).first()[0] or 0

    def withdrawal(self, removed: DataFrame, history: History) -> Retraction | None:
        """Build a retraction from removed prices' keys and times, and the entries left at each."""
        event_keys = removed.select(*history.keys, history.time).dropna(
            subset=[history.time]
        )
        periods = collect_periods(event_keys, _dated_period())
        if not periods:
            return None
        candidates = KeyBitmapFilter(event_keys, event_keys.columns).candidates(
            self.read_periods(periods)
        )
        entries = join_on(candidates, event_keys, event_keys.columns, "left_semi")
        return Retraction(event_keys, _compute_net_versions(entries))


def _dated_period() -> Column:
    return get_period_label(col("price_timestamp"), _PERIOD_DAYS)


def _get_partition_period() -> Column:
    return when(NO_OUTRAGEOUS_PRICES.holds(), _dated_period()).otherwise(
        _REJECTED_PARTITION
    )


def _compute_net_versions(entries: DataFrame) -> DataFrame:
    totals = entries.groupBy(*schemas.LONG_PRICES).agg(
        F.sum(VERSIONS_COLUMN).alias(VERSIONS_COLUMN)
    )
    return totals.where(col(VERSIONS_COLUMN) != 0)
