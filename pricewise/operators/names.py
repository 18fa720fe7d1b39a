"""One name for the spellings of a value that differ only in case, accents or white space."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_spelling(text: str) -> str:
    """Lower case, without accents and white space."""
    letters = unicodedata.normalize("NFD", text.lower())
    return "".join(c for c in letters if not c.isspace() and unicodedata.category(c) != "Mn")


def plain_column(column: str) -> Column:
    """``plain_spelling`` of a text column."""
    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(plain_spelling, na_action="ignore")

    return plain(column)


def spelling_names(df: DataFrame, column: str) -> DataFrame:
    """Every distinct spelling in ``column`` with its row count and name.

    The name is the variant with the most rows; ties go to the smallest string. Only distinct spellings
    pass through Python.
    """
    counted = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    keyed = counted.withColumn("_plain", plain_column("spelling"))
    names = keyed.groupBy("_plain").agg(F.min_by("spelling", F.struct(-F.col("rows"), "spelling")).alias("name"))
    return keyed.join(names, "_plain").select(F.lit(column).alias("column_name"), "spelling", "name", "rows")
