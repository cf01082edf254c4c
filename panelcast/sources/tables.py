"""Table I/O.

Raw inputs are Parquet tables in one folder, one file or folder per table name.
Stage outputs (panel, features, splits, scoreboard, models) live in a
:class:`TableStore` rooted in a shared folder, by default under the session's
``spark.checkpoint.dir`` so every executor of a cluster can read them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TABLES = (
    "quote_rows",
    "indicator_obs",
    "indicator_series",
    "panel_inputs",
    "instruments",
    "forecast_requests",
    "economies",
)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one delivered table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_series_csv(
    spark: SparkSession, path: str, date_col: str, value_col: str, key: str | None = None
) -> DataFrame:
    """Read a headered two-column observation CSV into ``(observation_date, value)``.

    Both columns are read as text with a declared schema (no inference); the value is
    then read as a double, a blank being null. ``key`` optionally names the series.
    """
    schema = T.StructType(
        [T.StructField(date_col, T.StringType()), T.StructField(value_col, T.StringType())]
    )
    from pyspark.sql import functions as F

    from panelcast.functions import clean_number

    df = spark.read.schema(schema).csv(path, header=True, enforceSchema=False)
    out = df.select(
        F.col(date_col).alias("observation_date"), clean_number(value_col).alias("value")
    )
    return out.withColumn("series", F.lit(key)) if key is not None else out


STORE_SETTING = "spark.panelcast.store.dir"

# Part of every store's name: raise it when stages compute something else than before.
STAGES_VERSION = 3


def _store_root(spark: SparkSession) -> str | None:
    """The shared folder for stage tables: our own setting, else the checkpoint folder.

    The session's setting comes before the context's folder, which Spark makes anew for
    every application.
    """
    return (
        spark.conf.get(STORE_SETTING, None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def input_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """A hash of the delivered files: their paths, sizes and modification times."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = []
    for name in RAW_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        found = fs.listFiles(path, True)
        while found.hasNext():
            file = found.next()
            files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join([str(STAGES_VERSION), *sorted(files)]).encode()).hexdigest()[:16]


class TableStore:
    """Stage tables and saved models under one shared root folder.

    ``write`` replaces a table of the store as a whole (Spark's overwrite of that
    table's own folder); nothing outside the root is touched.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self, df: DataFrame, name: str, partition_by: list[str] | None = None, fmt: str = "parquet"
    ) -> str:
        writer = df.write.mode("overwrite").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))
        return self.path(name)

    def read(self, spark: SparkSession, name: str, fmt: str = "parquet") -> DataFrame:
        return spark.read.format(fmt).load(self.path(name))

    def _version(self, spark: SparkSession, name: str) -> int:
        """Number of the latest complete version of ``name``; 0 if there is none."""
        number = 0
        while self.exists(spark, f"{name}/v{number + 1}"):
            number += 1
        return number

    def write_version(self, df: DataFrame, name: str) -> str:
        """Write the next version of ``name``. It counts once it is complete; older ones stay."""
        return self.write(df, f"{name}/v{self._version(df.sparkSession, name) + 1}")

    def read_version(self, spark: SparkSession, name: str) -> DataFrame:
        """The latest complete version of ``name``."""
        return self.read(spark, f"{name}/v{self._version(spark, name)}")

    def exists(self, spark: SparkSession, name: str) -> bool:
        """True when a completed write of ``name`` exists (its ``_SUCCESS`` marker)."""
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name) + "/_SUCCESS")
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))


def default_store(spark: SparkSession, source_dir: str) -> TableStore:
    """The store of the stages built from the files now in one input folder.

    It lives in the shared folder that ``spark.panelcast.store.dir`` names, else in
    ``spark.checkpoint.dir``, under the fingerprint of the input files. A later
    application finds the same store and resumes from it. When files are added or
    replaced, the fingerprint changes, and every stage is built anew.
    """
    base = _store_root(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a shared folder before running panel jobs"
        )
    return TableStore(f"{base.rstrip('/')}/panelcast/{input_fingerprint(spark, source_dir)}")
