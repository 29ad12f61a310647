"""Data quality audits of the raw feed and its cleaning rules. None of them raises on bad data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from pumpledger import schemas
from pumpledger.folders import materialize
from pumpledger.functions.parsing import blank_to_null
from pumpledger.functions.postcodes import literal_postcode, normalise_postcode
from pumpledger.functions.prices import (
    is_believable,
    literal_repair_price,
    repair_price,
    infer_reported_unit,
)
from pumpledger.operators.joins import join_on
from pumpledger.operators.medians import WEIGHT, tally, weighted_count, weighted_mean
from pumpledger.operators.ordered import with_lag_lead
from pumpledger.operators.reshape import unpivot_groups
from pumpledger.plans.bronze import TYPED_FIELDS, typed_value
from pumpledger.plans.identity import FEED_STATION_KEYS, with_station

_PRICE_FIELDS = dict(
    zip(schemas.FUELS, (field for field in TYPED_FIELDS if field.kind == schemas.PRICE))
)


def delivery_price_totals(feed: DataFrame) -> DataFrame:
    """Compute control totals per delivery and fuel: row count, parsed price count and price sum."""
    prices = {
        fuel: {"price": typed_value(field)} for fuel, field in _PRICE_FIELDS.items()
    }
    return (
        unpivot_groups(feed, ["landed_at"], "fuel_type_code", prices)
        .groupBy("landed_at", "fuel_type_code")
        .agg(
            count("*").alias("row_count"),
            count("price").alias("priced"),
            F.sum("price").alias("price_sum"),
        )
    )


def intake_totals(feed: DataFrame, malformed_lines: DataFrame) -> DataFrame:
    """Count loaded rows and malformed lines per delivery, with control totals for loaded rows."""
    loaded = feed.select(
        "landed_at",
        lit(True).alias("is_sound"),
        zeroifnull(length("trading_name")).alias("characters"),
        sum(zeroifnull(typed_value(field)) for field in _PRICE_FIELDS.values()).alias(
            "prices"
        ),
    )
    lines = loaded.union(
        malformed_lines.select("landed_at", lit(False), lit(0), lit(0))
    )
    return lines.groupBy("landed_at").agg(
        count_if("is_sound").alias("loaded"),
        count_if(~col("is_sound")).alias("set_aside"),
        F.sum("characters").alias("name_characters"),
        F.sum("prices").cast("decimal(24,4)").alias("price_sum"),
    )


def typing_rejects(feed: DataFrame) -> DataFrame:
    """Count missing, unparseable and accepted values per delivery and typed column."""

    def get_parse_error(field: schemas.FeedField) -> Column:
        """Return an empty string if missing, the raw text if unparseable, or null if valid."""
        return when(typed_value(field).isNull(), coalesce(field.raw_column, lit("")))

    # Most rows share the same error pattern, so aggregate by pattern before unpivoting.
    errors = {field.raw_column: get_parse_error(field) for field in TYPED_FIELDS}
    pattern_counts = tally(feed.withColumns(errors), "landed_at", *errors)
    column_groups = {name: {"flaw": col(name)} for name in errors}
    error = col("flaw")
    return (
        unpivot_groups(
            pattern_counts, ["landed_at", WEIGHT], "column_name", column_groups
        )
        .groupBy("landed_at", "column_name")
        .agg(
            weighted_count(error == "").alias("missing"),
            weighted_count(error != "").alias("rejected"),
            weighted_count(error.isNull()).alias("accepted"),
            F.min(blank_to_null(error)).alias("rejected_example"),
        )
    )


def price_repair_audit(bronze_prices: DataFrame) -> DataFrame:
    """Summarise raw prices per fuel and unit, counting those each repair rule leaves invalid.

    An invalid repaired price would fail a refresh.
    """
    raw = col("sent")
    prices = {fuel: {"sent": col(schemas.price_column(fuel))} for fuel in schemas.FUELS}
    unpivoted = unpivot_groups(bronze_prices, [], "fuel_type_code", prices).where(
        raw.isNotNull()
    )
    repair_results = tally(unpivoted, "fuel_type_code", "sent").withColumns(
        {
            "branch": infer_reported_unit(raw),
            "repaired": repair_price(raw).cast(schemas.EXACT_PENCE),
            "literal": literal_repair_price(raw),
        }
    )
    return repair_results.groupBy("fuel_type_code", "branch").agg(
        weighted_count().alias("prices"),
        F.min(raw).alias("min_original"),
        F.max(raw).alias("max_original"),
        weighted_mean(col("repaired")).alias("mean_repaired"),
        weighted_count(~is_believable(col("repaired"))).alias("gate_failures"),
        weighted_count(~is_believable(col("literal"))).alias("literal_failures"),
    )


def postcode_spacing_audit(feed: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Apply both cleaning rules to each raw postcode and flag matches in the postcode dimension."""
    raw = col("raw_postcode")
    raw_postcodes = feed.select(col("postcode").alias("raw_postcode")).where(raw != "")
    audit = raw_postcodes.groupBy(raw).agg(count("*").alias("row_count"))
    audit = audit.withColumns(
        {"repaired": normalise_postcode(raw), "literal": literal_postcode(raw)}
    )
    lookup = postcodes.select("postcode", lit(True))
    for rule in ("repaired", "literal"):
        audit = join_on(audit, lookup.toDF(rule, f"{rule}_known"), [rule], "left")
    return audit.fillna(False, ["repaired_known", "literal_known"])


def with_position_counts(postcodes: DataFrame) -> DataFrame:
    """Add ``positions``, each postcode's row count and thus its fan-out when joined to prices."""
    counts = postcodes.groupBy("postcode").agg(count("*").alias("positions"))
    return join_on(postcodes, counts, ["postcode"])


def delivery_diff(feed: DataFrame) -> DataFrame:
    """Count stations added, returned, dropped and updated between consecutive deliveries.

    A station is updated if its set of raw update timestamp strings differs. Each row is emitted
    for its own delivery and the next, so the sets are compared by grouping and never collected.
    """
    timestamp_col = "forecourt_update_timestamp"
    station_rows = with_station(feed, "landed_at", timestamp_col)
    deliveries = with_lag_lead(
        feed.select("landed_at").distinct(),
        [],
        "landed_at",
        {"next_landed": ("landed_at", 1)},
    )

    def build_entry(delivery_col: str, is_current: bool) -> Column:
        return struct(
            col(delivery_col).alias("landed_at"), lit(is_current).alias("now")
        )

    entries = (
        join_on(station_rows, materialize(deliveries, "deliveries"), ["landed_at"])
        .select(
            *FEED_STATION_KEYS,
            timestamp_col,
            inline(
                array(build_entry("landed_at", True), build_entry("next_landed", False))
            ),
        )
        .where(col("landed_at").isNotNull())
    )
    in_current = col("now")
    in_previous = col("previously")
    timestamp_flags = entries.groupBy(
        "landed_at", *FEED_STATION_KEYS, timestamp_col
    ).agg(bool_or(in_current).alias("now"), bool_or(~in_current).alias("previously"))
    station_flags = timestamp_flags.groupBy("landed_at", *FEED_STATION_KEYS).agg(
        bool_or(in_current).alias("now"),
        bool_or(in_previous).alias("previously"),
        bool_or(in_current != in_previous).alias("differs"),
    )
    first_seen = station_rows.groupBy(*FEED_STATION_KEYS).agg(
        F.min("landed_at").alias("landed_at"), lit(True).alias("debut")
    )
    return (
        station_flags.unionByName(first_seen, allowMissingColumns=True)
        .groupBy("landed_at")
        .agg(
            count_if(in_current).alias("stations"),
            count("debut").alias("added"),
            (count_if(in_current & ~in_previous) - count("debut")).alias("returned"),
            count_if(in_previous & ~in_current).alias("dropped"),
            count_if(in_current & in_previous & col("differs")).alias("updated"),
        )
    )
