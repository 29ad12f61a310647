"""Validate and atomically publish each delivery, so that an invalid one does not block others."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from pumpledger.folders import materialize
from pumpledger.operators.joins import join_on
from pumpledger.plans.silver import NO_OUTRAGEOUS_PRICES
from pumpledger.schemas import TIMESTAMP, PRICE, PRICE_REPORTS, TEXT
from pumpledger.sources.tables import Table

_DELIVERY_KEY = ["landed_at"]


class DeliveryValidator:
    """Publishes a delivery of price reports only if every row passes ``no_outrageous_prices``.

    ``verdicts`` has one row per submitted delivery; ``refused_by`` names the violated rule.
    """

    VERDICT = {
        "landed_at": TIMESTAMP,
        "row_count": "bigint",
        "violations": "bigint",
        "lowest_bad": PRICE,
        "highest_bad": PRICE,
        "accepted": "boolean",
        "refused_by": TEXT,
    }

    def __init__(self, spark: SparkSession, base_path: str):
        self.published = Table(spark, f"{base_path}/published_reports", PRICE_REPORTS)
        self.verdicts = Table(spark, f"{base_path}/delivery_verdicts", self.VERDICT)

    def offer(self, reports: DataFrame) -> None:
        """Validate complete deliveries and publish the valid ones in a single commit.

        Already published deliveries are skipped. Rejected ones can be corrected and resubmitted.
        """
        published_keys = materialize(
            self.published.read().select(*_DELIVERY_KEY).distinct(), "deliveries"
        )
        pending = join_on(reports, published_keys, _DELIVERY_KEY, "left_anti")
        new_results = self._judged(pending)
        previous_results = join_on(
            self.verdicts.read(), new_results, _DELIVERY_KEY, "left_anti"
        )
        self.verdicts.replace(previous_results.unionByName(new_results))
        accepted_keys = self.verdicts.read().where("accepted").select(*_DELIVERY_KEY)
        self.published.append(
            join_on(pending, accepted_keys, _DELIVERY_KEY, "left_semi")
        )

    def report(self) -> DataFrame:
        """Return the validation result and published row count for each delivery."""
        published_counts = (
            self.published.read()
            .groupBy(*_DELIVERY_KEY)
            .agg(count("*").alias("published_rows"))
        )
        return (
            self.verdicts.read()
            .join(published_counts, _DELIVERY_KEY, "left")
            .fillna(0, ["published_rows"])
        )

    @staticmethod
    def _judged(reports: DataFrame) -> DataFrame:
        invalid_price = when(~NO_OUTRAGEOUS_PRICES.holds(), col("price"))
        is_accepted = count(invalid_price) == 0
        return reports.groupBy(*_DELIVERY_KEY).agg(
            count("*").alias("row_count"),
            count(invalid_price).alias("violations"),
            F.min(invalid_price).alias("lowest_bad"),
            F.max(invalid_price).alias("highest_bad"),
            is_accepted.alias("accepted"),
            when(~is_accepted, NO_OUTRAGEOUS_PRICES.name).alias("refused_by"),
        )
