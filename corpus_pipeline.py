"""Preparation of a training corpus: raw documents in, token ids out.

Each stage takes the table that its predecessor wrote and decides on all of
it. ``STAGES`` lists them in order; ``run`` applies them to the ``documents``
table, with every stage's result stored in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracewise.llm.decontamination import remove_phrases
from tracewise.llm.personal_data import mask_personal_data
from tracewise.llm.pieces import default_model, encode_texts
from tracewise.llm.quality_rules import reject_low_quality
from tracewise.llm.simhash import drop_near_duplicates
from tracewise.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the base rules or the learned decision list reject."""
    return reject_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return remove_phrases(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs)


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts as piece ids."""
    return encode_texts(docs, default_model())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus made from ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
