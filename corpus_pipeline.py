"""Prepares a document corpus for training: five stages, each written before the next reads it.

Low-quality documents go, one document of each group of near duplicates stays,
personal data is replaced, sources are mixed to flatter weights, and the texts
become token ids.

A null text counts as an empty one and stays null until it is encoded.  Columns
that ``documents`` has beyond the usual ones are carried along, whatever their
names, except that the last stage replaces one named ``token_ids``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import bpe, cotraining, mixing, near_dup, personal_data
from lakeshore.llm.storage import new_folder
from lakeshore.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    labels = read_table(spark, sf_dir, "labels").withColumnRenamed("quality", "good")
    scores = cotraining.score_quality(docs, labels, cotraining.CoTraining())
    return docs.join(scores.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    groups = near_dup.near_duplicates(docs, near_dup.Likeness())
    return docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in mixed blocks; small sources come up more often, and every document at least once."""
    return mixing.mix_sources(docs, mixing.Mix(), with_places=False)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with token ids in place of their text."""
    return bpe.encode_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing each stage's result to a shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
