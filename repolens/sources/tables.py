"""Tables: loading input tables, reading and writing the repository and report tables.

A table is named either by a catalog name (``db.table``) or by a storage path (anything
containing ``/``). Paths keep working across sessions, which an in-memory catalog does not.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from repolens.schema import MESSAGE_SCHEMA


def _is_path(table: str) -> bool:
    return "/" in table


def load(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read the input table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Session setting: partitions to deal input tables to before costly per-row work.
INPUT_PARTITIONS = "repolens.inputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over as many partitions as the setting ``INPUT_PARTITIONS`` says.

    For inputs stored as a few large files, whose parsing would else run in few tasks. Without the
    setting nothing is shuffled.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing topic as stored messages, read with the declared message schema."""
    return spread(load(spark, data_dir, "repo_messages", MESSAGE_SCHEMA))


def table_exists(spark: SparkSession, table: str) -> bool:
    """True when the table (catalog name or path) exists."""
    if not _is_path(table):
        return spark.catalog.tableExists(table)
    try:
        spark.read.parquet(table).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, table: str, columns=None) -> DataFrame:
    """Scan a table, whole or only the given columns (pruned at the scan)."""
    df = spark.read.parquet(table) if _is_path(table) else spark.table(table)
    return df.select(*columns) if columns else df


def append_or_create(df: DataFrame, table: str, columns=None) -> None:
    """Append ``df`` to ``table`` by column name, creating the table on first write.

    The caller decides emptiness; this writes whatever it is given. Columns are put in
    the table's order by name, never by position. Spark sizes the files, so that many small
    appends don't fill the table with one file for each task.
    """
    spark = df.sparkSession
    if columns is None and table_exists(spark, table):
        columns = read_table(spark, table).columns
    if columns is not None:
        df = df.select(*columns)
    df = df.hint("rebalance")
    if _is_path(table):
        df.write.mode("append").parquet(table)
    else:
        df.write.mode("append").saveAsTable(table)


#: Partition column of a table that is kept in loads: the rows that one run or micro-batch appended.
LOAD = "load"


def kept_in_loads(spark: SparkSession, table: str) -> bool:
    """Whether a table is partitioned by load, or doesn't exist yet."""
    if _is_path(table) and partition_values(spark, table, LOAD):
        return True
    return not table_exists(spark, table) or LOAD in read_table(spark, table).columns


def append_load(df: DataFrame, table: str, load: str) -> None:
    """Append ``df`` to ``table`` as part of the load ``load``, creating the table on first write.

    The table is partitioned by load, so that readers can tell what was appended since they last
    looked, and a load that broke off can be completed. A table that exists without such partitions
    keeps its layout and just gets the rows.
    """
    if not kept_in_loads(df.sparkSession, table):
        append_or_create(df, table)
        return
    if not _is_path(table) and not table_exists(df.sparkSession, table):
        df.withColumn(LOAD, F.lit(load)).hint("rebalance").write.partitionBy(LOAD).saveAsTable(table)
    elif _is_path(table):
        df.withColumn(LOAD, F.lit(load)).hint("rebalance").write.mode("append").partitionBy(LOAD).parquet(table)
    else:
        columns = read_table(df.sparkSession, table).columns
        df.withColumn(LOAD, F.lit(load)).select(*columns).hint("rebalance").write.insertInto(table)


def loads_of(spark: SparkSession, table: str) -> set[str]:
    """Names of the loads of a table, from its partitions alone; none if it doesn't exist or isn't kept in loads."""
    if _is_path(table):
        return set(partition_values(spark, table, LOAD))
    if not table_exists(spark, table) or LOAD not in read_table(spark, table).columns:
        return set()
    return {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def read_loads(spark: SparkSession, table: str, loads: Iterable[str], columns=None) -> DataFrame:
    """The rows of some loads of a table; no other load is read."""
    if not _is_path(table):
        spark.catalog.refreshTable(table)
    df = read_table(spark, table).where(F.col(LOAD).isin(sorted(loads)))
    return df.select(*columns) if columns else df


def write_clustered(df: DataFrame, path: str, owner: str = "owner", key: str = "id", group_bytes: int = 16 << 20) -> None:
    """Write a table so that a look-up by owner or id skips most of it.

    Rows are sorted by owner and id over all files, so row groups cover few owners each; an owner with
    very many rows is spread over several files. Bloom filters tell which row groups lack an id.
    """
    (
        df.repartitionByRange(owner, key)
        .sortWithinPartitions(owner, key)
        .write.option("parquet.block.size", group_bytes)
        .option(f"parquet.bloom.filter.enabled#{key}", "true")
        .parquet(path)
    )


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace a table's content with ``df``."""
    if _is_path(table):
        df.write.mode("overwrite").parquet(table)
    else:
        df.write.mode("overwrite").saveAsTable(table)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, the folder the cluster shares.

    Only a local session without ``spark.checkpoint.dir`` gets a temporary folder of its
    own; on a cluster the setting must name shared storage.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="repolens-")
        try:
            spark.conf.set("spark.checkpoint.dir", base)
        except Exception:
            pass  # Some deployments reject runtime changes to core settings.
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


#: Session setting: whether the shuffle files of an action go when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_alone(df: DataFrame) -> DataFrame:
    """``df``, checkpointed, without the shuffle files it was made from.

    Otherwise they stay until the driver happens to collect its garbage, so that a job of many steps
    needs disk for all of them at once. ``df`` itself can be used as before.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for the tables and checkpoints of a job."""
    base = checkpoint_root(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path`` (Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` in the ``column=value`` sub-folders of ``path`` (listing only)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    prefix = f"{column}="
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory()]
    return [name[len(prefix):] for name in names if name.startswith(prefix)]


def register_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register an external Parquet table ``name`` over files at ``location``."""
    spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


def swap_table_location(spark: SparkSession, name: str, df: DataFrame, location: str, files: int | None = None) -> DataFrame:
    """Write ``df`` to a new ``location`` and point catalog table ``name`` at it.

    Readers see either the old files or the new ones: the switch is one catalog update.
    The old files stay where they were, for time travel or a later clean-up.
    """
    out = df.repartition(files) if files else df
    out.write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)
