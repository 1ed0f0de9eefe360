"""Reading the corpus tables and cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplylens.session import shared_dir

ROWS_PER_BATCH = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, with the columns that it has."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    Spark removes the files after the last reference to the result is gone, where
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def with_plain_names(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns renamed so that they can't clash with others, and the new name of each."""
    names = {name: f"column{n}" for n, name in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def with_small_batches(df: DataFrame) -> DataFrame:
    """``df`` itself, after limiting the session's Arrow batches to ``ROWS_PER_BATCH`` rows.

    Rows here hold whole texts. With Spark's default of 10,000 rows, each Python worker
    and the JVM beside it would hold many megabytes more at once.
    """
    conf = df.sparkSession.conf
    if int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > ROWS_PER_BATCH:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return df
