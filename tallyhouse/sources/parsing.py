"""Parse raw feed lines into typed table columns and validation errors.

Each file's header is joined to its lines, so a single query plan handles any number of files with different
layouts, and large files are parsed in parallel. All functions expect numbered lines with empty lines removed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.functions.delimited import (
    has_unclosed_quote,
    split_fields,
    parse_value,
    unquote,
)
from tallyhouse.operators.lookup import lookup, materialize_if_large
from tallyhouse.schemas import Field
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.lines import LINE_ORDER

_FILE_KEY = ["file_id", "delivery", "feed"]


def read_headers(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return each file's header line number and lowercase column ``names``, with any byte-order mark stripped."""
    fields = _case_by_feed_sql(
        {feed: split_fields("header", feed.separator) for feed in feeds}
    )
    names = f"transform({fields}, name -> lower(coalesce({unquote('name')}, '')))"
    # Selecting the header text inside the aggregation would make Spark sort all lines.
    first_line_numbers = materialize_if_large(
        lines.groupBy(*_FILE_KEY).agg(F.min("line_no").alias("line_no"))
    )
    header = r"regexp_replace(make_valid_utf8(line), r'^\x{FEFF}', '') AS header"
    return (
        lookup(
            lines,
            first_line_numbers,
            [*_FILE_KEY, "line_no"],
            how="left_semi",
            skewed=False,
        )
        .selectExpr(*_FILE_KEY, "line_no AS header_line_no", header)
        .selectExpr(*_FILE_KEY, "header_line_no", f"{names} AS names")
    )


def describe_files(
    lines: DataFrame, headers: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Summarize each file: its header, extra and missing columns, and how many lines have the wrong field count."""
    file_layouts = headers.selectExpr(
        *_FILE_KEY, "header_line_no", "size(names) AS field_count"
    )
    fields = _case_by_feed_sql(
        {feed: split_fields("line", feed.separator) for feed in feeds}
    )
    line_counts = (
        lookup(lines, file_layouts, _FILE_KEY, how="inner")
        .groupBy(*_FILE_KEY)
        .agg(
            expr("count_if(line_no > header_line_no) AS data_lines"),
            expr(
                f"count_if(line_no > header_line_no AND size({fields}) <> field_count) AS ragged_lines"
            ),
        )
    )
    columns = _case_by_feed_sql(
        {feed: _string_array_literal(feed.table.columns) for feed in feeds}
    )
    return line_counts.join(headers, _FILE_KEY).selectExpr(
        "feed",
        "delivery",
        "file_id",
        "array_join(names, ',') AS header_columns",
        f"array_join({_unbound_names_sql(columns)}, ',') AS extra_columns",
        f"array_join(array_except({columns}, names), ',') AS missing_columns",
        "data_lines",
        "ragged_lines",
    )


def parse_lines(lines: DataFrame, headers: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed's lines into the table's typed columns, plus an ``is_header`` flag.

    ``faults`` lists the line's validation errors and is null if there are none; ``header_faults`` lists the
    errors in the file's header. Each error has a ``column_name``, the violated ``rule`` and the ``field_text``.
    The raw ``line`` is retained only for rows with a line or header error.
    """
    fields = feed.table.fields
    names = feed.table.columns
    feed_filter = col("feed") == feed.name
    return (
        lookup(
            lines.filter(feed_filter),
            _bind_headers(headers.filter(feed_filter), feed),
            _FILE_KEY,
            how="inner",
        )
        .selectExpr(
            "*",
            "line_no = header_line_no AS is_header",
            f"{split_fields('line', feed.separator)} AS fields",
        )
        .selectExpr(
            "*", *(f"get(fields, index_{name}) AS field_{name}" for name in names)
        )
        .selectExpr(
            "*", *(f"{unquote(f'field_{name}')} AS text_{name}" for name in names)
        )
        .selectExpr(
            "*",
            *(f"{_typed_value_sql(field, feed)} AS {field.name}" for field in fields),
        )
        .selectExpr(
            "*",
            *(f"{_violated_rule_sql(field)} AS rule_{field.name}" for field in fields),
        )
        .selectExpr(
            *LINE_ORDER,
            "line",
            "is_header",
            *names,
            f"{_line_errors_sql(names)} AS faults",
            "header_faults",
        )
        .withColumn(
            "line",
            expr(
                "IF(faults IS NULL AND size(header_faults) = 0, NULL, make_valid_utf8(line))"
            ),
        )
    )


def _bind_headers(headers: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's header errors and the field index of every table column (-1 if missing)."""
    columns = feed.table.columns
    missing = f"array_except({_string_array_literal(columns if feed.must_name is None else feed.must_name)}, names)"
    unknown = (
        _unbound_names_sql(_string_array_literal(columns))
        if feed.only_known_names
        else _string_array_literal([])
    )
    errors = (
        f"transform({missing}, name -> {_error_struct_sql('name', _string_literal('missing_column'))})"
        f" || transform({unknown}, name -> {_error_struct_sql('name', _string_literal('unknown_column'))})"
    )
    return headers.selectExpr(
        *_FILE_KEY,
        "header_line_no",
        "size(names) AS field_count",
        f"{errors} AS header_faults",
        *(
            f"CAST(array_position(names, '{name}') - 1 AS int) AS index_{name}"
            for name in columns
        ),
    )


def _typed_value_sql(field: Field, feed: Feed) -> str:
    if field.name in feed.cut_to_width:
        return f"substr(text_{field.name}, 1, {field.width})"
    return parse_value(f"text_{field.name}", field, feed.dates)


def _violated_rule_sql(field: Field) -> str:
    if field.type == "string":
        rule = "too_long"
        is_invalid = f"length({field.name}) > {field.width or 'NULL'}"
    else:
        rule = "bad_date" if field.type == "date" else "bad_number"
        is_invalid = f"{field.name} IS NULL"
    when_empty = (
        f"IF(index_{field.name} < 0, NULL, 'required')" if field.required else "NULL"
    )
    return f"CASE WHEN text_{field.name} IS NULL THEN {when_empty} WHEN {is_invalid} THEN '{rule}' END"


def _line_errors_sql(columns: Sequence[str]) -> str:
    """Build SQL for a line's errors. Unparseable lines are reported as ``malformed`` and skip field validation."""
    is_malformed = f"size(fields) <> field_count OR {has_unclosed_quote('line')} OR NOT is_valid_utf8(line)"
    rules = ", ".join(f"rule_{name}" for name in columns)
    field_errors = " || ".join(
        f"IF(rule_{name} IS NULL, array(), array({_error_struct_sql(_string_literal(name), f'rule_{name}', f'text_{name}')}))"
        for name in columns
    )
    return f"""CASE
        WHEN is_header THEN IF(size(header_faults) > 0, header_faults, NULL)
        WHEN {is_malformed} THEN array({_error_struct_sql(_string_literal(""), _string_literal("malformed"))})
        WHEN coalesce({rules}) IS NOT NULL THEN {field_errors}
    END"""


def _unbound_names_sql(columns: str) -> str:
    """Build SQL for the header names that are not in ``columns`` or that duplicate an earlier name."""
    return f"filter(names, (name, at) -> NOT array_contains({columns}, name) OR array_position(names, name) <= at)"


def _case_by_feed_sql(expressions: Mapping[Feed, str]) -> str:
    cases = " ".join(
        f"WHEN '{feed.name}' THEN {expression}"
        for feed, expression in expressions.items()
    )
    return f"CASE feed {cases} END"


def _error_struct_sql(
    column: str, rule: str, text: str = "CAST(NULL AS string)"
) -> str:
    return f"struct({column} AS column_name, {rule} AS rule, {text} AS field_text)"


def _string_literal(value: str) -> str:
    return f"'{value}'"


def _string_array_literal(values: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(_string_literal, values))}) AS array<string>)"
