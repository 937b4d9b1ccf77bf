"""Prepare the documents table for language-model training, stage by stage.

Toxic documents go, repeated passages are deleted, one document of each group of near
duplicates stays, personal data is removed, and what is left is packed into sequences.

A stage's result must be written before the next stage is called: each stage first deletes
the intermediate tables of the one before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from stagehand.llm.jaccard import keep_one_of_each
from stagehand.llm.packing import assembled, pack_documents
from stagehand.llm.privacy import sanitise
from stagehand.llm.repeats import remove_repeats
from stagehand.llm.subwords import default_path
from stagehand.llm.tables import documents, drop_tables, noted, stored
from stagehand.llm.toxicity import remove_toxic


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_intermediate: list[str] = []


def stage(function: Stage) -> Stage:
    """Delete what the stage before has left, and note what this one writes on its way."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        drop_tables(spark, _intermediate)
        with noted(_intermediate):
            return function(spark, docs, folder)
    return run_stage


@stage
def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, by a classifier learned from the folder's labels."""
    return remove_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


@stage
def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of passages of 50 words or more."""
    return remove_repeats(docs)


@stage
def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


@stage
def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data generalised and revealing terms removed."""
    return sanitise(docs)


@stage
def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of up to 1024 subword ids, with the places of the documents in them."""
    return assembled(pack_documents(docs, default_path("byte_bpe_50k.json")))


STAGES = [("toxicity", toxicity), ("line_dedup", line_dedup), ("near_duplicates", near_duplicates),
          ("personal_data", personal_data), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to the written result of the one before."""
    docs, before = documents(spark, folder), []
    for name, apply in STAGES:
        result = []
        df = apply(spark, docs, folder)
        with noted(result):
            docs = stored(df, f"corpus-{name}")
        drop_tables(spark, before)
        before = result
    drop_tables(spark, _intermediate)
    return docs
