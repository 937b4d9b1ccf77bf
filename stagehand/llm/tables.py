"""Intermediate tables of the corpus operators.

Tables are written to the shared folder the session names, so that a lost executor
costs a re-read and not a replay of everything before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir


_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def noted(paths: list[str]) -> Iterator[None]:
    """Note in ``paths`` the tables that :func:`stored` writes meanwhile, for :func:`drop_tables`."""
    token = _noted.set(paths)
    try:
        yield
    finally:
        _noted.reset(token)


def drop_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that :func:`stored` wrote and nothing reads any more; empties ``paths``."""
    while paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the written table."""
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    if _noted.get() is not None:
        _noted.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, purpose: str, text_col: str = "text",
             more: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``row, rec, text``: every input row with a number of its own.

    ``rec`` holds all input columns, so names of extra columns cannot clash with those
    an operator adds, and repeated or missing document ids stay separate rows. Numbers
    rise within a stored file. A missing text counts as empty. ``more`` can add columns
    before the table is stored; the text is stored once, in ``rec``.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("rec"))
    return with_text(stored(more(with_text(rows, text_col)).drop("text"), purpose), text_col)


def with_text(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``text`` from ``rec``; after a join, so that a text moves once."""
    return rows.withColumn("text", F.coalesce(F.col(f"rec.`{text_col}`").cast("string"), F.lit("")))


def text_of(docs: DataFrame, text_col: str = "text") -> Column:
    """The text column, with a missing text as the empty text."""
    return F.coalesce(docs[text_col].cast("string"), F.lit(""))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
