"""Exact de-duplication of texts in two passes with a Bloom filter.

The first pass finds which text digests may occur more than once. In the second, only
rows with such a digest are shuffled and grouped; all others pass straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.frames import saved, with_plain_names
from supplylens.llm.key_filter import filter_bits, repeated_keys_filter, with_probe


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of ASCII white space count as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


def _with_groups(rows: DataFrame, digests: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with ``_keep`` and ``_size``: the smallest id of the row's group of copies, and their number.

    Both frames have a column ``_digest``; ``digests`` has one row for each row. A hot
    digest is counted in each task before the shuffle, and the join that hands out the
    groups can be split by adaptive execution.
    """
    bits = filter_bits(digests.count())
    repeated = saved(repeated_keys_filter(digests, "_digest", bits))
    probed = with_probe(rows, "_digest", repeated, bits, "_maybe")
    groups = (with_probe(digests, "_digest", repeated, bits, "_maybe").filter("_maybe")
              .groupBy("_digest").agg(F.min(id_col).alias("_keep"), F.count("*").alias("_size")))
    alone = probed.filter(~F.col("_maybe")).select(
        *rows.columns, F.col(id_col).alias("_keep"), F.lit(1).cast("long").alias("_size"))
    grouped = probed.filter("_maybe").join(groups, "_digest").select(*rows.columns, "_keep", "_size")
    return alone.unionByName(grouped)


def copy_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The verdict on every document, dropped ones too, without the texts.

    Columns: the id, ``keep_id`` (the smallest id among equal texts, which stays),
    ``group_size``, ``kept`` and ``text_sha256``. Rows repeated under one id share its
    verdict and count separately in ``group_size``; a null id loses to any other. An
    empty table gives an empty result.
    """
    digests = saved(docs.select(id_col, text_digest(F.col(text_col)).alias("_digest")))
    return _with_groups(digests, digests, id_col).select(
        id_col, F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
        F.col(id_col).eqNullSafe(F.col("_keep")).alias("kept"), F.col("_digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with the columns of ``docs``; only possible copies are shuffled with their texts."""
    plain, names = with_plain_names(docs)
    rows = plain.select("*", text_digest(F.col(names[text_col])).alias("_digest"))
    digests = saved(rows.select(names[id_col], "_digest"))
    kept = _with_groups(rows, digests, names[id_col]).filter(F.col(names[id_col]).eqNullSafe(F.col("_keep")))
    return kept.select(*plain.columns).toDF(*docs.columns)
