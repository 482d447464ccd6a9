"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), with ``docs`` as the stage before left
them, and returns a DataFrame that is written before the next one starts. All
stages but the last return documents with the columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import decontaminate, jobs, neardup, repeats
from skyledger.session import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model finds harmless, as likely as not or more so."""
    scored = jobs.toxicity_model(spark, docs, data_dir).score(docs, keep=docs.columns)
    return scored.where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = neardup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; what is left empty goes."""
    cut = repeats.remove_repeats(docs)
    left = (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    return cut.where(left).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    return decontaminate.drop_contaminated(docs, jobs.read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the remaining documents in training sequences, with their token ids."""
    return jobs.training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a folder of tables through all stages."""
    docs = jobs.read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
