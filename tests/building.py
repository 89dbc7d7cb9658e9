"""Building small tables and files."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error, rand

from tallyhouse.schemas import TableSpec

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(14,8)": pa.decimal128(14, 8),
    "decimal(23,8)": pa.decimal128(23, 8),
    "decimal(38,8)": pa.decimal128(38, 8),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(columns: TableSpec | str, rows: Sequence[tuple]) -> pa.Table:
    """A typed table. Each value is read from its text, so ``"2018-01-31"`` is a date and ``5`` an amount."""
    ddl = columns if isinstance(columns, str) else columns.ddl
    arrays = {}
    for index, (name, kind) in enumerate(column.split() for column in ddl.split(", ")):
        values = [
            row[index] if isinstance(row[index], bytes | None) else str(row[index])
            for row in rows
        ]
        arrays[name] = pa.array(values).cast(_ARROW_TYPES[kind])
    return pa.table(arrays)


def write_table(
    folder: Path, name: str, columns: TableSpec | str, rows: Sequence[tuple]
) -> None:
    pq.write_table(
        arrow_table(columns, rows), folder / f"{name}.parquet", row_group_size=400
    )


def write_file(
    path: Path, *lines: str, encoding: str = "utf-8", line_end: str = "\n"
) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode(encoding))
    return path


def with_runtime_error(rows: DataFrame) -> DataFrame:
    """The rows, with an error that strikes only once tasks compute them."""
    return rows.repartition(2).filter(raise_error("task lost").isNull() & (rand() < 2))


def stop(*_: object) -> None:
    """Stands in for a step at which a job is stopped."""
    raise InterruptedError
