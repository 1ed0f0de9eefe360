"""Tables that are replaced as a whole, version by version.

Replacing a table never touches what is there: the new version is written beside it,
and one new empty file makes it current. Paths may be on any Hadoop-compatible file
system, since all of them make an empty file whole or not at all.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its object."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def current_path(spark: SparkSession, path: str) -> str:
    """Where the newest finished version of the table at ``path`` lies: ``path`` itself until it is first replaced."""
    folder = f"{path.rstrip('/')}.versions"
    fs, pattern = file_system(spark, f"{folder}/*.done")
    finished = [status.getPath().getName().removesuffix(".done") for status in fs.globStatus(pattern) or []]
    return f"{folder}/{max(finished)}" if finished else path


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest finished version of the table at ``path``."""
    return spark.read.format(fmt).load(current_path(spark, path))


def publish_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the newest version of the table at ``path``, and return where it lies.

    The first version lies at ``path`` itself, others in ``<path>.versions``, where each
    counts from the moment when its file ``<version>.done`` is there. A run that stops
    before leaves the table as it was, whatever step it had reached, and ``df`` may read
    the table itself. Earlier versions stay, for readers at work and to go back to;
    removing them is the owner's decision. Of two writers at once, the later to start wins.
    """
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}.versions/{version}"
    df.write.format(fmt).save(target)
    fs, written = file_system(spark, target)
    if not path_exists(spark, path) and current_path(spark, path) == path:
        if not fs.rename(written, file_system(spark, path)[1]):
            raise OSError(f"could not rename {target} to {path}")
        return path
    fs.create(file_system(spark, f"{target}.done")[1], False).close()
    return target
