"""Cleans and packs a document corpus for training, stage by stage.

Each stage takes the documents that the stages before it kept, with all their
columns, and its result is written to the shared scratch folder for the next.
The last one places every remaining document in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultscope.llm import jaccard_join, line_dedup, packing, quality, surrogates
from faultscope.llm.corpus import documents
from faultscope.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the current quality policy."""
    return quality.keep_good(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that nearly repeat earlier ones, and documents of such lines only."""
    return line_dedup.without_repeats(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near duplicates,
    and every document without an id."""
    groups = jaccard_join.similar_documents(docs)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by surrogates."""
    return surrogates.replace_entities(docs, surrogates.surrogate_key())


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", unrepeated_lines),
    ("near duplicates", near_duplicates),
    ("personal data", private_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
