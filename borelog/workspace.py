"""Where jobs keep intermediate tables and stream state.

Everything lives under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system), never on a machine-local disk. Jobs that need scratch
space take a fresh, uniquely named folder under it.
"""

import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/borelog/{name}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A catalog name no earlier run used, for tables kept in a fresh folder."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str):
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet files with ``schema``; no rows where nothing was ever written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append_partitions(spark: SparkSession, staging: str, target: str) -> None:
    """Move the files in the partition folders of ``staging`` to the same folders of
    ``target``, one folder after the other in order of their names. The files' times follow
    that order, as streams take files by their times."""
    fs, to = _fs(spark, target)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(to)
    moved = 0
    for part in sorted(n for n in list_names(spark, staging) if "=" in n):
        fs.mkdirs(path(to, part))
        moved = max(moved + 1, int(time.time() * 1000))
        for file in fs.listStatus(path(path(staging), part)):
            fs.setTimes(file.getPath(), moved, -1)
            if not fs.rename(file.getPath(), path(path(to, part), file.getPath().getName())):
                raise OSError(f"could not move {file.getPath().toString()} to {target}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this process wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def publish_partitions(spark: SparkSession, staging: str, key: str, folder: str) -> None:
    """Move the single file of each ``key=<name>`` folder in ``staging`` to ``folder/<name>``.
    A file that is there already is an error."""
    fs, target = _fs(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(target)
    for part in list_names(spark, staging):
        if part.startswith(f"{key}="):
            source, = [s.getPath() for s in fs.listStatus(path(path(staging), part)) if not s.getPath().getName().startswith((".", "_"))]
            to = path(target, unquote(part[len(key) + 1:]))
            if fs.exists(to) or not fs.rename(source, to):
                raise FileExistsError(to.toString())
