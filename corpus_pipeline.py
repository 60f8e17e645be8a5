"""From raw documents to a training mix: four filters and a mixing step, each over all that the last one kept.

    from corpus_pipeline import run
    mix = run(spark, "/data/tables")

Every stage's result is written as Parquet to the shared work folder and read again by the next,
so a lost executor never costs more than one stage. All stages but the last return the columns of
``documents``; the last adds ``copies``, how often the mix takes a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorline.llm.decontamination import drop_contaminated
from floorline.llm.language import drop_unidentified
from floorline.llm.mixing import with_copies
from floorline.llm.simhash import drop_near_duplicates
from floorline.llm.texts import table
from floorline.llm.toxicity import drop_toxic
from floorline.session import run_folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a model of the labelled ones finds toxic."""
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language of the corpus."""
    return drop_unidentified(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark questions."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents so that the sources' words meet their target weights."""
    return with_copies(docs)


STAGES = [
    ("toxicity", toxicity),
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages in order to the ``documents`` under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
