"""Daily tables that a stream appends to, queried by name while it runs.

Each micro-batch writes a folder of its own, partitioned by ``log_date``, so a batch that
is delivered again replaces what it wrote before. Its folders are then registered as
partitions of a catalog table, the file list, and the name that users query is a view of
that list. Merging rewrites the small files of each day into few, registers them in a new
file list, and points the view there in one step: a query sees all rows once, before,
during and after. The view also records the last batch that merged files hold. Such a
batch, delivered again, is skipped.

Files that merging has replaced stay until they are cleared away, as running queries may
still read them; ``current_parts`` names the folders in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from borelog.workspace import fresh_name, list_names

#: Partitions registered by one statement.
AT_ONCE = 500
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


class StreamedTable:
    """The table ``name`` (``namespace.table``) with its files under ``location``.

    One stream writes it. ``merge`` runs between its batches: in the stream's own
    ``foreachBatch`` function, or while the stream is stopped."""

    def __init__(self, name: str, location: str, schema: StructType):
        self.name, self.location, self.schema = name, location.rstrip("/"), schema

    def create(self, spark: SparkSession) -> None:
        """Create the namespace and the table, unless they exist."""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name.rpartition('.')[0]}")
        if not spark.catalog.tableExists(self.name):
            self._show(spark, self._file_list(spark), -1)

    def _file_list(self, spark: SparkSession) -> str:
        files = fresh_name(f"{self.name}_files")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        spark.sql(f"CREATE TABLE {files} ({columns}, part string) USING parquet PARTITIONED BY (log_date, part) LOCATION '{self.location}'")
        return files

    def _show(self, spark: SparkSession, files: str, merged: int) -> None:
        columns = ", ".join(f"`{c}`" for c in self.schema.fieldNames())
        spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('files' = '{files}', 'merged' = '{merged}') AS SELECT {columns} FROM {files}")

    def _state(self, spark: SparkSession) -> tuple[str, int]:
        """The file list in use, and the last batch that merged files hold (-1: none)."""
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        return properties["files"], int(properties["merged"])

    def _register(self, spark: SparkSession, files: str, parts: list[tuple[str, str]]) -> None:
        for at in range(0, len(parts), AT_ONCE):
            specs = [f"PARTITION (log_date = {'null' if day == NO_DAY else repr(day)}, part = '{part}') LOCATION '{self.location}/{part}/log_date={day}'"
                     for day, part in parts[at:at + AT_ONCE]]
            spark.sql(f"ALTER TABLE {files} ADD IF NOT EXISTS {' '.join(specs)}")
        spark.sql(f"REFRESH TABLE {files}")

    def _write(self, rows: DataFrame, part: str) -> list[tuple[str, str]]:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").partitionBy("log_date").parquet(f"{self.location}/{part}")
        days = [n.removeprefix("log_date=") for n in list_names(rows.sparkSession, f"{self.location}/{part}") if n.startswith("log_date=")]
        return [(day, part) for day in sorted(days)]

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch; afterwards its rows are visible by name. Writing a batch
        again changes nothing."""
        spark = rows.sparkSession
        files, merged = self._state(spark)
        if batch_id > merged:
            self._register(spark, files, self._write(rows, f"batch-{int(batch_id)}"))

    def current_parts(self, spark: SparkSession) -> list[tuple[str, str]]:
        """``(day, folder)`` of all files in use."""
        rows = spark.sql(f"SHOW PARTITIONS {self._state(spark)[0]}").collect()
        return [tuple(field.partition("=")[2] for field in r["partition"].split("/")) for r in rows]

    def merge(self, spark: SparkSession, least: int = 2) -> None:
        """Merge the files of every day that has at least ``least`` folders. Rows stay as they
        are. Spark sets the number of files by their size, splitting a large day."""
        files, merged = self._state(spark)
        parts = self.current_parts(spark)
        folders: dict[str, int] = {}
        for day, _ in parts:
            folders[day] = folders.get(day, 0) + 1
        full = {day for day, n in folders.items() if n >= least}
        if not full:
            return
        last = max([merged, *(int(part.removeprefix("batch-")) for _, part in parts if part.startswith("batch-"))])
        # a day with a single folder of a batch that counts as merged keeps that folder
        chosen = F.coalesce(F.col("log_date").cast("string"), F.lit(NO_DAY)).isin(sorted(full))
        new = self._write(spark.table(files).where(chosen).hint("rebalance", "log_date"), fresh_name(f"merged-{last}"))
        following = self._file_list(spark)
        self._register(spark, following, [p for p in parts if p[0] not in full] + new)
        self._show(spark, following, last)
        spark.sql(f"DROP TABLE {files}")  # the list alone: its files lie outside the catalog's own folder
