"""The corpus jobs over the stored tables: one function of the session and the tables' folder for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.llm import (
    chat_views,
    exact_dedup,
    line_dedup,
    main_text,
    mixing,
    near_dedup,
    personal_data,
    piece_ids,
    token_ids,
    top_matches,
    toxicity,
)
from supplylens.llm.frames import read_table

QUERY_SPACING = 50
#: The tree of the training mix: a crawl and curated sources, their languages, and the sources themselves.
CRAWL_SOURCES = ("src0",)
MIX_LEVELS = ("_domain", "lang", "source")
MIX_WEIGHTS = {"_domain": {"crawl": 0.4, "curated": 0.6}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every 50th one."""
    vectors = read_table(spark, folder, "embeddings")
    return top_matches.top_matches(vectors, vectors.filter(F.col("vec_id") % QUERY_SPACING == 0))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, for every document."""
    return token_ids.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text")).drop("token_ids")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The same for a vocabulary of merged pieces, each text with an end id."""
    return piece_ids.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text")).drop("piece_ids")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines and long passages that stand in an earlier one, and where those were."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.copy_report(read_table(spark, folder, "documents"))


def with_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_domain``, the top level of the mix."""
    return docs.withColumn("_domain", F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").otherwise("curated"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the corpus's words, chosen to the target weights; small sources may repeat once."""
    docs = with_domain(read_table(spark, folder, "documents"))
    return mixing.mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, budget_share=0.5, max_epochs=2.0).drop("_domain")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.page_texts(read_table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_dedup.near_duplicate_classes(read_table(spark, folder, "documents"))


def speaker_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text for each of its speakers."""
    return chat_views.speaker_views(read_table(spark, folder, "conversations"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.span_report(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the labelled ones."""
    return toxicity.toxicity_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
