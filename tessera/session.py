"""Session helpers: a local session for scripts and tests, and shared output folders for jobs.

Jobs never create their own session. They take the caller's session and write their durable
output (result tables, models, factor checkpoints) below the shared folder that the cluster names
in ``spark.checkpoint.dir``. Only a local session without that setting gets a fresh folder of its
own, so that tests and laptop runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.driver.memory": "16g",
}


def local_session(cores: int | str = "*", app_name: str = "tessera", extra: dict | None = None) -> SparkSession:
    """A local session with settings fit for one machine (few shuffle partitions, AQE, UTC)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in {**LOCAL_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from ``spark.checkpoint.dir`` when needed.

    On a cluster this must be a folder every executor can reach; a missing setting is an error
    there. A local session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_placed(df: DataFrame) -> DataFrame:
    """``df`` as a checkpoint whose partitioning later joins and groups know, so they leave its rows where they are.

    Adaptive execution hides the partitioning of the plans that it runs, so it is off while this one runs.
    """
    spark = df.sparkSession
    shared_dir(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def parts_for(table: DataFrame, rows: int = 250_000) -> int:
    """How many partitions hold about ``rows`` rows each of ``table``, so that the memory of a task doesn't grow with it.

    The rows are counted, which reads only the footers of a Parquet table.
    """
    return max(1, -(-table.count() // rows))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back from it.

    Reading back cuts the lineage: later stages start from durable files, which also survive the
    loss of the executors that computed them. ``partition_by`` gives the rows of each value their own folder.
    """
    if partition_by:
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)  # without rows there is no file to take a schema from
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_lines(df: DataFrame, path: str, single_file: bool = False, order_by: list[str] | None = None) -> DataFrame:
    """Write a one-string-column DataFrame as a text folder and return the lines read back.

    ``single_file`` gives exactly one part file, sorted by ``order_by`` when given; use it only for
    results known to be small.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    out.select(out.columns[0]).write.mode("errorifexists").text(path)
    return df.sparkSession.read.schema("line string").text(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder that a Spark write finished (it holds ``_SUCCESS``)."""
    jvm, p, fs = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def complete_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the finished sub-folders of ``path`` whose name starts with ``prefix``, sorted."""
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def write_once(df: DataFrame, base: str, name: str) -> DataFrame:
    """Write ``df`` to a new attempt folder ``base/name-<id>`` and return it read back.

    Attempts never overwrite one another: an interrupted attempt is left without ``_SUCCESS`` and
    ignored by ``latest_attempt``.
    """
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def latest_attempt(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """A finished attempt of ``base/name`` written by ``write_once``, or None."""
    done = complete_children(spark, base, f"{name}-")
    return spark.read.parquet(f"{base.rstrip('/')}/{done[-1]}") if done else None
