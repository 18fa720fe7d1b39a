"""Tables that jobs store under a name, replace as a whole or add batches to.

Tables made from one source folder lie together in a home folder that any job can find again. A table is a folder of
parts, and a part counts only once Spark has marked it complete (``_SUCCESS``). A job that stops halfway therefore
leaves the table as it was. Replacing a table writes a new numbered version and leaves the older ones,
so queries that still read one aren't disturbed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from pricewise.session import CHECKPOINT_CONF, checkpoint_dir

HOME_CONF = "spark.pricewise.tables"
MARK = "_SUCCESS"


def table_home(spark: SparkSession, source: str) -> str:
    """The folder of the tables made from ``source``.

    It lies in the folder that ``spark.pricewise.tables`` names, or else in the shared checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get(HOME_CONF) or conf.get(CHECKPOINT_CONF) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/stored/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def complete_parts(spark: SparkSession, path: str) -> list[str]:
    """The complete parts of a table, oldest version first; none if there is no such table."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = store.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/{MARK}"))
    return sorted(f.getPath().getParent().toString() for f in found or [])


def read_stored(spark: SparkSession, source: str, name: str) -> DataFrame | None:
    """The newest version of a table that ``replace_stored`` wrote, if there is one."""
    parts = complete_parts(spark, f"{table_home(spark, source)}/{name}")
    return spark.read.parquet(parts[-1]) if parts else None


def replace_stored(df: DataFrame, source: str, name: str) -> DataFrame:
    """Replace a table with ``df`` and read it back; until all is written the old version stays the newest."""
    spark = df.sparkSession
    path = f"{table_home(spark, source)}/{name}"
    parts = complete_parts(spark, path)
    number = int(parts[-1].rsplit("/", 1)[1].split("-")[0]) + 1 if parts else 1
    version = f"{path}/{number:09d}-{uuid.uuid4().hex}"  # a stopped job may have left this number behind
    df.write.parquet(version)
    return spark.read.parquet(version)
