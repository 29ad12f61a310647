"""A metric view over a star schema, queried by named dimensions and measures."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from pumpledger.operators.joins import join_on
from pumpledger.operators.medians import WEIGHT, tally

# Maps each filtered dimension to a value, a list of values, or a predicate on its column.
Filters = Mapping[str, object]


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is left-joined to the fact table on ``keys``.

    A ``unique`` lookup cannot change the row count, so it is joined only when needed.
    """

    rows: DataFrame
    keys: Sequence[str]
    unique: bool = True


@dataclass(frozen=True)
class Dimension:
    """A column of the joined rows to group or filter by, optionally cast to another type."""

    column: str
    display_name: str
    cast: str | None = None

    def value(self) -> Column:
        return col(self.column).cast(self.cast) if self.cast else col(self.column)


@dataclass(frozen=True)
class Measure:
    """An aggregate over a frequency table of the ``inputs``, such as ``weighted_median``."""

    aggregate: Callable[..., Column]
    display_name: str
    inputs: Sequence[str] = ()


@dataclass(frozen=True)
class MetricView:
    """Computes measures grouped by dimensions.

    Every query reads the fact table, because medians cannot be rolled up from a finer grain.
    Result columns carry their ``display_name`` as metadata.
    """

    facts: DataFrame
    lookups: Sequence[Lookup]
    dimensions: Mapping[str, Dimension]
    measures: Mapping[str, Measure]

    def star(self, columns: Collection[str] | None = None) -> DataFrame:
        """Join the fact table to all lookups, or only to those required for ``columns``."""
        df = self.facts
        for lookup in self.lookups:
            added_cols = set(lookup.rows.columns) - set(lookup.keys)
            if (
                columns is None
                or not lookup.unique
                or not added_cols.isdisjoint(columns)
            ):
                df = join_on(df, lookup.rows, lookup.keys, "left")
        return df

    def rows(self, *extra_cols: Column | str) -> DataFrame:
        """Return every fact row with all dimensions aliased by name, plus any extra columns."""
        dimension_cols = (
            dimension.value().alias(name) for name, dimension in self.dimensions.items()
        )
        return self.star().select(*dimension_cols, *extra_cols)

    def query(
        self,
        by: Sequence[str] = (),
        measures: Sequence[str] | None = None,
        where: Filters | None = None,
    ) -> DataFrame:
        """Compute the measures (all by default) for each group.

        Nulls form their own group. An empty ``by`` returns a single row.
        """
        measures = _validate_names(measures or self.measures, self.measures, "measure")
        by = _validate_names(by, self.dimensions, "dimension")
        df = self._rows(by, measures, where or {})
        return self._measured(tally(df, *df.columns), by, measures)

    def query_grains(
        self,
        grains: Mapping[str, Sequence[str]],
        measures: Sequence[str] | None = None,
        where: Filters | None = None,
        label: str = "grain",
    ) -> DataFrame:
        """Compute the measures at several grains in one pass, like ``GROUPING SETS``.

        The ``label`` column holds each row's grain. Dimensions outside that grain are null.
        """
        measures = _validate_names(measures or self.measures, self.measures, "measure")
        used_dimensions = _validate_names(
            (name for by in grains.values() for name in by),
            self.dimensions,
            "dimension",
        )
        columns = [name for name in self.dimensions if name in used_dimensions]
        df = self._rows(columns, measures, where or {})

        exploded_df = df.withColumn(label, explode(lit(list(grains))))
        masked_df = exploded_df.withColumns(
            {
                name: when(
                    col(label).isin(
                        [grain for grain, by in grains.items() if name in by]
                    ),
                    col(name),
                )
                for name in columns
            }
        )
        counts_df = tally(masked_df, *masked_df.columns)

        # Add zero-weight rows so that grand totals are returned even for empty input.
        total_grains = [grain for grain, by in grains.items() if not by]
        if total_grains:
            zero_weight_df = self.facts.sparkSession.range(1, numPartitions=1).select(
                explode(lit(total_grains)).alias(label), lit(0).alias(WEIGHT)
            )
            counts_df = counts_df.unionByName(zero_weight_df, allowMissingColumns=True)
        return self._measured(counts_df, [label, *columns], measures)

    def _rows(
        self, by: Sequence[str], measures: Sequence[str], where: Filters
    ) -> DataFrame:
        """Filter the fact rows and select the grouping dimensions and measure inputs."""
        filter_dimensions = _validate_names(where, self.dimensions, "dimension")
        input_cols = sorted(
            {column for name in measures for column in self.measures[name].inputs}
        )
        df = self.star(
            [
                *(self.dimensions[name].column for name in (*by, *filter_dimensions)),
                *input_cols,
            ]
        )
        for name, criterion in where.items():
            df = df.where(_matches(self.dimensions[name].value(), criterion))
        return df.select(
            *(self.dimensions[name].value().alias(name) for name in by),
            *(col(column).alias(f"_input_{column}") for column in input_cols),
        )

    def _measured(
        self, counts_df: DataFrame, by: Sequence[str], measures: Sequence[str]
    ) -> DataFrame:
        def aggregate(measure: Measure) -> Column:
            return measure.aggregate(
                *(col(f"_input_{column}") for column in measure.inputs)
            )

        def with_display_name(name: str) -> Column:
            field = self.measures.get(name) or self.dimensions.get(name)
            metadata = {"display_name": field.display_name} if field else None
            return col(name).alias(name, metadata=metadata)

        agg_exprs = (aggregate(self.measures[name]).alias(name) for name in measures)
        return (
            counts_df.groupBy(*by)
            .agg(*agg_exprs)
            .select(*map(with_display_name, (*by, *measures)))
        )


def _validate_names(
    names: Iterable[str], valid_names: Collection[str], kind: str
) -> list[str]:
    """Return the deduplicated names, raising ``ValueError`` if any is unknown."""
    names = list(dict.fromkeys(names))
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
            )
    return names


def _matches(value: Column, criterion: object) -> Column:
    if callable(criterion):
        return criterion(value)
    choices = (
        list(criterion)
        if isinstance(criterion, (list, tuple, set, frozenset))
        else [criterion]
    )
    is_match = value.isin([choice for choice in choices if choice is not None])
    return is_match | value.isNull() if None in choices else is_match
