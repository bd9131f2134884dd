"""Date-partitioned exports outside the warehouse, and external tables that read them in place."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventmart.sources import ddl
from eventmart.sources.files import Location
from eventmart.sources.tables import write_settings


def export_by_day(df: DataFrame, output_dir: Location, file_format: str) -> None:
    """Append rows to a directory outside any table, partitioned by `dt`."""
    writer = df.hint("rebalance", "dt").write.option("compression", "snappy")
    with write_settings(df.sparkSession):
        writer.save(output_dir.path, file_format, mode="append", partitionBy="dt")


@dataclass(frozen=True)
class ExternalTable:
    """A catalog table over externally managed files, which this class never modifies."""

    name: str
    schema: StructType
    folder: Location
    format: str
    partition_by: str | None = "dt"
    options: Mapping[str, str] = field(default_factory=dict)

    def register(self) -> None:
        """Register the table in the catalog if it does not exist. No files are copied."""
        create_sql = ddl.create_table_sql(
            self.name, self.schema, self.format, self.options, self.partition_by
        )
        self.folder.spark.sql(
            f"{create_sql} LOCATION {ddl.quote_literal(self.folder.qualified().path)}"
        )

    def discover(self) -> list[str]:
        """Register partitions that are missing from the catalog and return their values."""
        spark = self.folder.spark
        registered = set(ddl.list_partitions(spark, self.name))
        spark.catalog.recoverPartitions(self.name)
        return [
            value
            for value in ddl.list_partitions(spark, self.name)
            if value not in registered
        ]

    def read(self) -> DataFrame:
        self.folder.spark.catalog.refreshTable(self.name)
        return self.folder.spark.table(self.name)

    def unregister(self) -> None:
        """Drop the table from the catalog without deleting its data files."""
        spark = self.folder.spark
        if spark.catalog.tableExists(self.name):
            if spark.catalog.getTable(self.name).tableType != "EXTERNAL":
                raise ValueError(f"{self.name} is not an external table")
            spark.sql(f"DROP TABLE {self.name}")
