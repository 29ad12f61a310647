"""Line-level validation and parsing of CSV records.

A quote opens a value only at the start of a field; elsewhere, as in ``5" pipe``, it is literal.
Lines are merged only if together they form one well-formed record with the expected field count.
An unclosed quote therefore invalidates only its own line.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

UNCLOSED_QUOTE = "unclosed_quote"
MALFORMED_FIELD = "malformed_field"
WRONG_FIELD_COUNT = "wrong_field_count"

_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'{_OPEN_QUOTE_PATTERN}"|(?!")[^,\r]*+'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ltrim(line, lit(" \t\r")) == ""


def strip_valid_fields(record: Column | str) -> Column:
    """Strip leading well-formed fields, leaving their delimiters and any unparsable remainder."""
    return regexp_replace(record, rf"\G(?:{_FIELD_PATTERN})(?:(,)|\r?\z)", "$1")


def is_well_formed(stripped: Column) -> Column:
    """Check whether a record parsed completely, given its ``strip_valid_fields`` output."""
    return ~stripped.contains('"') & ~stripped.contains("\r")


def has_unclosed_quote(stripped: Column) -> Column:
    """Check whether a record ends inside a quoted value, given its ``strip_valid_fields`` output."""
    return stripped.rlike(rf"^,*+{_OPEN_QUOTE_PATTERN}\z")


def get_rejection_reason(record: Column, num_fields: int) -> Column:
    """Return the rejection reason, or null for a well-formed record with ``num_fields`` fields."""
    stripped = strip_valid_fields(record)
    return (
        when(stripped == "," * (num_fields - 1), lit(None))
        .when(is_well_formed(stripped), WRONG_FIELD_COUNT)
        .when(has_unclosed_quote(stripped), UNCLOSED_QUOTE)
        .otherwise(MALFORMED_FIELD)
    )


def split_raw_fields(record: Column) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    return regexp_extract_all(record, lit(rf"\G({_FIELD_PATTERN})(?:,|\r?\z)"))


def unquoted(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unescaped).otherwise(field)
    )


def merge_multiline_records(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Merge the lines of multiline records. Expects ``file``, ``landed_at``, ``place`` and ``record``.

    Each file is sorted in a single task, so use this only for files that have an open quote.
    """
    line_number, span = col("number"), col("span")
    numbered_df = lines_df.withColumn("number", row_number().over(_file_window()))
    spans_df = _with_resolved_span(_with_candidate_span(numbered_df, num_fields))
    first_line = (
        when(span["last"] >= line_number, span["first"])
        .otherwise(line_number)
        .alias("first")
    )
    sorted_lines = sort_array(collect_list(struct(line_number, "record")))["record"]
    record_groups = spans_df.groupBy("file", "landed_at", first_line)
    return record_groups.agg(array_join(sorted_lines, "\n").alias("record")).drop(
        "first"
    )


def _file_window(up_to: int | None = None) -> WindowSpec:
    window = Window.partitionBy("file").orderBy("place")
    return (
        window
        if up_to is None
        else window.rowsBetween(Window.unboundedPreceding, up_to)
    )


def _count_leading_commas(stripped: Column) -> Column:
    return length(stripped) - length(ltrim(stripped, lit(",")))


def _with_candidate_span(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Add ``span``, the line range of a valid record that could start at a line with an open quote.

    Each line is parsed twice: as the start of a record, and as the continuation of a quoted value.
    """
    as_start = col("alone")
    as_continuation = col("inside")
    stripped_columns = {
        "alone": strip_valid_fields("record"),
        "inside": strip_valid_fields(concat(lit('"'), "record")),
    }
    end_marker = struct(
        "number", "passed", is_well_formed(as_continuation).alias("closes")
    )
    field_count_matches = (
        _count_leading_commas(as_start) + col("stop.passed") - col("passed")
        == num_fields - 1
    )
    span = struct(col("number").alias("first"), col("stop.number").alias("last"))
    return (
        lines_df.withColumns(stripped_columns)
        .withColumn(
            "passed",
            F.sum(_count_leading_commas(as_continuation)).over(_file_window(up_to=0)),
        )
        .withColumn("stop", when(~has_unclosed_quote(as_continuation), end_marker))
        .withColumn("stop", expr("lead(stop) IGNORE NULLS").over(_file_window()))
        .withColumn(
            "span",
            when(
                has_unclosed_quote(as_start) & col("stop.closes") & field_count_matches,
                span,
            ),
        )
    )


def _with_resolved_span(lines_df: DataFrame) -> DataFrame:
    """Set ``span`` to the last accepted span that starts at or before each line.

    A line that closes one record may look like the start of another; the earlier record takes
    precedence. Overlapping spans form a chain, nearly always of length one, and each chain is
    resolved independently.
    """

    def accept_if_disjoint(acc: Column, candidate: Column) -> Column:
        is_eligible = candidate["first"].between(acc["last"] + 1, col("number"))
        return when(is_eligible, candidate).otherwise(acc)

    max_previous_end = zeroifnull(F.max("span.last").over(_file_window(up_to=-1)))
    empty_span = struct(lit(0).alias("first"), lit(0).alias("last"))
    return (
        lines_df.withColumn("is_clear", col("span.first") > max_previous_end)
        .withColumn("chain", count_if("is_clear").over(_file_window(up_to=0)))
        .withColumn(
            "rivals", collect_list("span").over(Window.partitionBy("file", "chain"))
        )
        .withColumn(
            "span", aggregate(sort_array("rivals"), empty_span, accept_if_disjoint)
        )
    )
