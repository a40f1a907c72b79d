"""Writing the campaign's own tables.

Every write is idempotent per run: tables are partitioned by ``run_id`` (the
send log also by ``log_date``) and each run's folder is written whole, so a
retry replaces exactly its own rows, also when it has none, and never touches
another run's.  Nothing is ever written over a path that is being read; purges
produce new snapshots.

Job outputs go under the session's checkpoint folder, ``spark.checkpoint.dir``,
which a cluster points at shared storage.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.functions.time import utc_date


class NoWorkFolder(RuntimeError):
    """The session names no shared checkpoint folder for job outputs."""


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder.

    When the session names none, the checkpoint folder is set to a folder
    inside the session's warehouse, where managed tables live, so that
    outputs and checkpoints share one durable location.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise NoWorkFolder("set spark.checkpoint.dir to a shared folder for job outputs")
        sc.setCheckpointDir(warehouse.rstrip("/") + "/winback-checkpoints")
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared checkpoint folder, its lineage cut.

    Used where a small intermediate result is read several times (for
    example by the collision checks of new vouchers) and recomputing it would
    repeat a large aggregation.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the work root."""
    return f"{work_root(spark)}/winback/{kind}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system of that path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path`` (through Hadoop's file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).create(p, True).close()


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy the small files of folder ``source`` to the new folder ``target``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    a, b = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    jvm.org.apache.hadoop.fs.FileUtil.copy(a.getFileSystem(conf), a, b.getFileSystem(conf), b, False, conf)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` as a complete new table at ``path``."""
    df.write.mode("errorifexists").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when it was never written.

    With ``schema`` (partition columns included) a table written without rows
    reads as empty instead of failing schema inference.
    """
    if not path_exists(spark, path):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


# Every so many batches a streaming table is stored whole, so that readers open few folders.
WHOLE_EVERY = 100


def _holds_whole_table(batch_id: int) -> bool:
    return (batch_id + 1) % WHOLE_EVERY == 0


def read_batches(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """Rows of the streaming table at ``path``, to be merged by the reader.

    Takes the newest batch that holds the whole table and all batches after
    it; with ``before``, only batches with smaller numbers.  A batch without
    Spark's ``_SUCCESS`` marker was not finished and does not count.
    """
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in files.listStatus(table)] if files.exists(table) else []
    numbers = sorted((int(n.removeprefix("batch=")) for n in names if n.startswith("batch=")), reverse=True)
    folders = []
    for number in numbers:
        folder = f"{path}/batch={number}"
        if (before is None or number < before) and path_exists(spark, f"{folder}/_SUCCESS"):
            folders.append(folder)
            if _holds_whole_table(number):
                break
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def write_batch(rows: DataFrame, path: str, batch_id: int,
                merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add the rows of one micro-batch to the streaming table at ``path``.

    Each batch has a folder of its own and nothing that other batches wrote is
    changed, so a crash loses nothing and a repeated batch replaces itself.
    ``merge`` combines rows of several batches into one per key.
    """
    if _holds_whole_table(batch_id):
        rows = merge(read_batches(rows.sparkSession, path, rows.schema, batch_id).unionByName(rows))
    _write_folder(rows, f"{path}/batch={batch_id}")


LOG_COLUMNS = ("id_log_email", "id_email_type", "id_cart_rule", "id_customer", "id_cart",
               "date_add")


def log_partition_rows(rows: DataFrame, run_id: str) -> DataFrame:
    """Send-log rows with their partition columns ``log_date`` and ``run_id``."""
    return rows.select(*LOG_COLUMNS, utc_date("date_add").alias("log_date"),
                       F.lit(run_id).alias("run_id"))


def folder_name(run_id: str) -> str:
    """``run_id`` as Spark writes it in a partition folder's name."""
    return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", run_id)


def run_folder(path: str, run_id: str) -> str:
    """Folder of ``run_id`` in the table at ``path``."""
    return f"{path}/run_id={folder_name(run_id)}"


def _write_folder(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Replace everything in ``folder``, whatever overwrite mode the session prefers."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(folder))


def append_log(rows: DataFrame, path: str, run_id: str) -> None:
    """Store one run's send rows; a retry of ``run_id`` replaces only its own rows.

    The run's folder ``run_id=<id>`` is written whole, split by ``log_date``,
    so a retry whose rows fall on other dates leaves no stale date behind,
    and no other run's folder is touched.
    """
    _write_folder(log_partition_rows(rows, run_id).drop("run_id"), run_folder(path, run_id), "log_date")


def create_log_table(spark: SparkSession, path: str) -> None:
    """Create an empty send-log table at ``path`` unless one exists."""
    if path_exists(spark, path):
        return
    from winback.model import SCHEMAS
    empty = spark.createDataFrame([], SCHEMAS["reminder_log"])
    append_log(empty, path, "history")


def seed_log(log: DataFrame, path: str, run_id: str = "history") -> None:
    """Initialise the send-log table from an existing log, under ``run_id``.

    The history is range-partitioned by date first, so each date folder gets
    one or two files and the writing tasks stay balanced.
    """
    rows = (log_partition_rows(log, run_id).drop("run_id")
            .repartitionByRange("log_date", "id_log_email"))
    _write_folder(rows, run_folder(path, run_id), "log_date")


def write_run_partition(df: DataFrame, path: str, run_id: str) -> None:
    """Store ``df`` as the ``run_id`` partition of the table at ``path``, replacing an earlier one."""
    _write_folder(df.drop("run_id"), run_folder(path, run_id))


def read_run(spark: SparkSession, path: str, run_id: str) -> DataFrame | None:
    """The ``run_id`` partition of the table at ``path``, or None if absent."""
    folder = run_folder(path, run_id)
    if not path_exists(spark, folder):
        return None
    return spark.read.parquet(folder).withColumn("run_id", F.lit(run_id))
