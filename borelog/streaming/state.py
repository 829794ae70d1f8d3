"""Per-key state tables versioned by micro-batch.

Version ``v=N`` holds the state after micro-batch ``N``. A batch reads the
newest version older than itself and writes its own, so a replayed batch sees
the same state as its first attempt and simply rewrites its version. Once
version ``N`` is written, batch ``N`` can no longer be replayed against an
older one, so versions below ``N - 1`` that this object wrote are removed.
"""

from pyspark.sql import DataFrame, SparkSession

from borelog.workspace import delete_path, list_names


class VersionedState:
    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema
        self._written = []

    def _versions(self, spark: SparkSession):
        out = []
        for name in list_names(spark, self.path):
            if name.startswith("v=") and name[2:].isdigit():
                out.append(int(name[2:]))
        return sorted(out)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        older = [v for v in self._versions(spark) if v < batch_id]
        if not older:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/v={older[-1]}")

    def latest(self, spark: SparkSession) -> DataFrame:
        return self.before(spark, 1 << 62)

    def write(self, state: DataFrame, batch_id: int) -> None:
        batch_id = int(batch_id)
        state.write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")
        if batch_id not in self._written:
            self._written.append(batch_id)
        spark = state.sparkSession
        for old in [v for v in self._written if v < batch_id - 1]:
            delete_path(spark, f"{self.path}/v={old}")
            self._written.remove(old)
