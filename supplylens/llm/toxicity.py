"""Toxicity scores for whole texts, learnt from labelled documents of the same corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.frames import with_small_batches
from supplylens.llm.window_network import WindowNetwork, train

FOLDS = 5
CLEAN_SAMPLE, TOXIC_SAMPLE = 2000, 1000
SHORT_CHARS, LONGEST_CHARS = 2000, 50_000


@dataclass
class ToxicityModel:
    """A trained network, or only the share of toxic labels where one label or both are missing."""

    network: WindowNetwork | None
    toxic_share: float = 0.0

    def score(self, text: Column | str) -> Column:
        """The probability that a text is toxic: that of its worst window, over all windows of the whole text.

        Null counts as empty. An empty text has one empty window, which the network
        scores like any other.
        """
        network, share = self.network, self.toxic_share

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            if network is None:
                return pa.array(np.full(len(texts), share))
            return pa.array(1 / (1 + np.exp(-network.text_logits(texts).astype(np.float64))))

        return scores(text)


def held_out(doc_id: Column | str, folds: int = FOLDS) -> Column:
    """Whether a document is kept from training: one in ``folds``, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, samples: tuple[int, int] = (CLEAN_SAMPLE, TOXIC_SAMPLE),
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on a bounded sample of the labelled documents that are not held out.

    At most ``samples`` clean and toxic documents reach the driver, picked by a hash of
    their ids. Texts up to ``SHORT_CHARS`` are preferred, as they show best
    what makes them toxic, and those above ``LONGEST_CHARS`` are left out of training.
    Repeated labels of one id count as toxic if one of them does; null labels don't count.
    """
    known = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
             .groupBy(id_col).agg(F.max(label_col).cast("int").alias("_label")))
    picked = [known.filter(F.col("_label") == label).orderBy(F.xxhash64(id_col), id_col).limit(4 * most)
              for label, most in enumerate(samples)]
    rows = (docs.select(id_col, F.col(text_col).alias("_text")).filter(F.length("_text") <= LONGEST_CHARS)
            .join(F.broadcast(picked[0].unionByName(picked[1])), id_col))
    order = [F.length("_text") > SHORT_CHARS, F.xxhash64(id_col), F.col(id_col), F.col("_text")]
    sample = [rows.filter(F.col("_label") == label).orderBy(*order).limit(most)
              .select("_text").toArrow().column(0).combine_chunks() for label, most in enumerate(samples)]
    clean, toxic = (len(part) for part in sample)
    if not clean or not toxic:
        return ToxicityModel(None, float(toxic > 0))
    answers = np.concatenate([np.zeros(clean), np.ones(toxic)])
    return ToxicityModel(train(pa.concat_arrays(sample), answers))


def toxicity_report(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document its id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5)."""
    model = fit_toxicity(docs, labels, id_col=id_col, text_col=text_col)
    return (with_small_batches(docs).select(id_col, held_out(id_col).alias("held_out"), model.score(F.col(text_col)).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of ``docs`` that score below 0.5, with their columns."""
    model = fit_toxicity(docs, labels, id_col=id_col, text_col=text_col)
    return with_small_batches(docs).filter(model.score(F.col(text_col)) < 0.5)
