"""Reading corpus tables and cutting lineage for the jobs of this package."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.session import checkpoint_dir

#: Bits in one of Spark's bitmaps.
BITMAP_BITS = 8 * 4096


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, which may be in any store that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` read back from the session's shared checkpoint folder, so that lost tasks restart from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def mark_likely(df: DataFrame, keys: DataFrame, column: str, out: str = "_likely") -> DataFrame:
    """Add ``out``: true for every row whose ``column`` is among ``keys``, and for about one in sixteen others.

    Rows marked false can be told apart from ``keys`` without a shuffle, which matters for rows with long texts.
    The keys, a column of the same name, travel as bitmaps of two bytes a key.
    """
    maps = max(1, -(-16 * keys.count() // BITMAP_BITS))
    place = F.pmod(F.xxhash64(column), F.lit(maps * BITMAP_BITS))
    bits = (keys.select(place.alias("_place")).groupBy(F.floor(F.col("_place") / BITMAP_BITS).alias("_map"))
            .agg(F.bitmap_construct_agg(F.col("_place") % BITMAP_BITS).alias("_bits")))
    rows = df.withColumn("_place", place).withColumn("_map", F.floor(F.col("_place") / BITMAP_BITS)).join(F.broadcast(bits), "_map", "left")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_place") % BITMAP_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.select(*df.columns, F.coalesce(F.getbit(byte, (F.col("_place") % 8).cast("int")) == 1, F.lit(False)).alias(out))


def packed(numbers: np.ndarray) -> bytes:
    """Non-negative whole numbers as compressed bytes, in the narrowest type that holds them.

    First come the lowest bytes of all numbers, then the next ones, which compress better apart.
    """
    slim = numbers.astype(np.min_scalar_type(int(numbers.max()) if len(numbers) else 0))
    planes = np.ascontiguousarray(slim.view(np.uint8).reshape(-1, slim.itemsize).T)
    return bytes([slim.itemsize]) + squeezed(planes.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    """The numbers in ``packed`` bytes, as 64-bit integers."""
    planes = np.frombuffer(unsqueezed(data[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(planes.T).view(f"u{data[0]}").ravel().astype(np.int64)


def squeezed(data: bytes) -> bytes:
    """Compressed bytes after their own length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unsqueezed(data: bytes) -> bytes:
    """What was ``squeezed``."""
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
