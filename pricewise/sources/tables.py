"""Reading and writing price tables: Parquet folders, catalog tables and JDBC.

Readers return lazy DataFrames, so column pruning and filters reach the Parquet scan.
Writers replace a table as a whole; they never add an index column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pricewise import PRICE_COLUMNS
from pricewise.functions.columns import clean_number

# The five columns of a price observation as the feed declares them.
PRICE_SCHEMA = StructType([
    StructField("month_yr", StringType()),
    StructField("spices", StringType()),
    StructField("location", StringType()),
    StructField("grade", StringType()),
    StructField("price", DoubleType()),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_prices(spark: SparkSession, folder: str, name: str = "spice_prices") -> DataFrame:
    """The raw price table, all columns as stored (NaN prices kept)."""
    return read_table(spark, folder, name)


def price_rows(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The five price columns (plus ``extra``) with NaN prices turned into NULL."""
    cols = [F.col(c) for c in PRICE_COLUMNS if c != "price"]
    return df.select(*cols, clean_number("price").alias("price"), *extra)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = PRICE_SCHEMA,
             header: bool = True) -> DataFrame:
    """Read CSV files with a header. Quoted fields may hold commas; doubled quotes escape.

    With ``schema=None`` the column types are inferred, which costs an extra pass.
    """
    reader = spark.read.option("header", header).option("escape", '"').option("quote", '"')
    reader = reader.option("mode", "PERMISSIVE")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def save_table(df: DataFrame, path: str, mode: str = "overwrite",
               partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_catalog_table(df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Store ``df`` as a managed catalog table and return it as a table scan."""
    df.write.mode(mode).saveAsTable(name)
    return df.sparkSession.table(name)


def create_table(spark: SparkSession, name: str, schema: StructType, database: str | None = None,
                 replace: bool = False) -> DataFrame:
    """Create an empty Parquet table with ``schema``, optionally in a new database."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        name = f"`{database}`.`{name}`"
    else:
        name = f"`{name}`"
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet")
    return spark.table(name)


def declared_table(stored: DataFrame, name: str, lengths: dict[str, int]) -> DataFrame:
    """Declare stored rows as the catalog table ``name``, in place of any old declaration.

    Text columns take at most as many characters as ``lengths`` says: Spark refuses inserts that are longer. Every column is
    declared as required, which Parquet tables don't enforce, so check rows for missing values before an insert. The files of an older
    declaration stay where they are.
    """
    spark = stored.sparkSession
    kinds = {f.name: f"VARCHAR({lengths[f.name]})" if f.name in lengths else f.dataType.simpleString() for f in stored.schema.fields}
    location = stored.inputFiles()[0].rsplit("/", 1)[0]
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.sql(f"CREATE TABLE `{name}` ({', '.join(f'`{c}` {kind} NOT NULL' for c, kind in kinds.items())}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite", num_partitions: int | None = None) -> None:
    """Replace a database table with the rows of ``df`` (no index column).

    ``num_partitions`` bounds the number of concurrent connections to the database.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a database table, in parallel ranges of ``column`` when bounds are given."""
    props = properties or {}
    if column is not None and lower is not None and upper is not None and num_partitions:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)
