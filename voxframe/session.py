"""Session-level helpers: where jobs keep durable intermediate data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate tables and stream state.

    Uses ``spark.checkpoint.dir`` as the cluster names it. When that is unset, a
    local session falls back to a folder under its SQL warehouse directory. On a
    cluster that could be the driver's own disk, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_voxframe"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def versions(spark: SparkSession, path: str) -> list[str]:
    """The numbered folders that earlier runs left under ``path``, oldest first."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return [f"{path.rstrip('/')}/{n}" for n in sorted(names) if n[:1] == "v" and n[1:].isdigit()]


def new_version(spark: SparkSession, path: str) -> str:
    """The next numbered folder under ``path`` (``v000001``, ``v000002``, ...). A run that
    replaces a result writes here, so readers of the older one are not disturbed and
    nothing is deleted."""
    known = versions(spark, path)
    last = int(known[-1].rsplit("/v", 1)[1]) if known else 0
    return f"{path.rstrip('/')}/v{last + 1:06d}"


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def hadoop_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of change of every file at or under ``path``, in order
    of name; names beginning with ``_`` or ``.`` are left out. No such path: none."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        if f.getPath().getName()[0] not in "_.":
            found.append(f"{f.getPath().toUri().getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(found)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small new UTF-8 file through the Hadoop file system; fails if it exists."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read one small UTF-8 file through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def in_small_batches(df: DataFrame, rows: int = 1000) -> DataFrame:
    """The same table in a session of its own, which hands Python functions at most
    ``rows`` rows at a time. For tables with large rows: the default of 10,000 rows
    can take gigabytes. The caller's session keeps its settings."""
    key, spark = "spark.sql.execution.arrow.maxRecordsPerBatch", df.sparkSession
    if 0 < int(spark.conf.get(key, "10000")) <= rows:
        return df
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith("spark.sql.") and spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set(key, str(rows))
    view = f"voxframe_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return own.table(f"{own.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
