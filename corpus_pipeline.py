"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes the session, the documents that the one before it kept and the folder
of the stored tables. ``run`` writes every stage's result to the shared folder named by
``spark.checkpoint.dir`` and reads it back for the next, so that a failed stage starts
again from a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplylens.llm.exact_dedup import drop_copies
from supplylens.llm.frames import read_table
from supplylens.llm.jobs import MIX_LEVELS, MIX_WEIGHTS, with_domain
from supplylens.llm.mixing import mix_sources
from supplylens.llm.near_dedup import keep_one_of_each_class
from supplylens.llm.token_ids import encode_documents
from supplylens.llm.toxicity import drop_toxic
from supplylens.session import new_run_dir

MIX_SHARE = 0.8


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from the labels of the stored documents."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_of_each_class(docs)


def to_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen to the target weights, each at most once."""
    chosen = mix_sources(with_domain(docs), MIX_LEVELS, MIX_WEIGHTS, budget_share=MIX_SHARE, max_epochs=1.0)
    return chosen.select(*docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with digests of the ids and of the decoded text."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", to_target_mix),
    ("token_ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
