"""Table storage: a writable warehouse and read-only warehouse extracts."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.parallel import run_in_parallel
from tallyhouse.schemas import DETAIL_TABLES, MART_TABLES, RUN_LOG, TableSpec
from tallyhouse.scratch import new_scratch_folder
from tallyhouse.sources.run_log import RunLog
from tallyhouse.sources.tables import Table


class Extract:
    """A read-only folder that stores each table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location)

    def path(self, spec: TableSpec) -> str:
        return f"{self.location}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec))

    def working_copy(self, *specs: TableSpec) -> Warehouse:
        """Create a warehouse in a scratch folder, initialized with the given tables from this extract."""
        warehouse = Warehouse(self.spark, new_scratch_folder(self.spark, "warehouse"))
        run_in_parallel(
            self.spark,
            *(partial(warehouse.table(spec).attach, self.path(spec)) for spec in specs),
        )
        return warehouse


class Warehouse:
    """A folder that stores each table under ``<layer>/<name>``, along with the run log."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location)
        self._tables: dict[TableSpec, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            self._tables[spec] = Table(
                self.spark, spec, f"{self.location}/{spec.layer}/{spec.name}"
            )
        return self._tables[spec]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    @cached_property
    def log(self) -> RunLog:
        return RunLog(self.table(RUN_LOG))

    def create_tables(self) -> None:
        """Create any missing detail, mart and log tables. Existing tables are left unchanged."""
        for spec in (*DETAIL_TABLES, *MART_TABLES, RUN_LOG):
            self.table(spec).create()

    def register_views(self) -> None:
        """Register the current snapshot of each detail, mart and log table as a temp view of the same name."""
        for spec in (*DETAIL_TABLES, *MART_TABLES):
            self.read(spec).createOrReplaceTempView(spec.name)
        self.log.read().createOrReplaceTempView(RUN_LOG.name)
