"""Shared pieces of the corpus operators: tables, word splitting and stored steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import shared_dir

#: ASCII white space, as a Java pattern and as the characters themselves.
SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def space_words(text: Column) -> Column:
    """Words between ASCII white space as an array; NULL and blank texts have none."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(trimmed != "", F.split(trimmed, SPACE)).otherwise(F.array().cast("array<string>"))


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no recomputation and
    values that several steps share cannot differ between them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
