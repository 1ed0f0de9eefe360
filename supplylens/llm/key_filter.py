"""Bloom filters kept as rows of bitmaps, built and probed with Spark's own functions.

A filter is a DataFrame of (``bucket``, ``bitmap``): each row holds 32,768 consecutive
bits. Every key sets or tests two bits. A filter never misses a key that it was built
from; other keys pass now and then, so whatever passes needs an exact check.

The number of bits follows the number of keys up to ``MAX_BITS``, which bounds what
is broadcast at 256 MB. Beyond that more keys pass by accident and results stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_BITS = 1 << 20
MAX_BITS = 1 << 31
BITS_PER_KEY = 16


def filter_bits(keys: int) -> int:
    """The number of bits for a filter over so many keys: a power of two within the bounds."""
    return min(MAX_BITS, max(MIN_BITS, 1 << (keys * BITS_PER_KEY).bit_length()))


def _places(key: str, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(bits)) for salt in (1, 2)]


def _bitmaps(places: DataFrame) -> DataFrame:
    return places.groupBy(F.bitmap_bucket_number("_place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("bitmap"))


def keys_filter(keys: DataFrame, key: str, bits: int) -> DataFrame:
    """A filter that passes every key of ``keys``."""
    return _bitmaps(keys.select(F.explode(F.array(*_places(key, bits))).alias("_place")))


def repeated_keys_filter(keys: DataFrame, key: str, bits: int) -> DataFrame:
    """A filter that passes every key that occurs in more than one row of ``keys``.

    Only bit numbers with their counts are shuffled, added up in each task first, so
    a key that fills a third of the rows sends one row per task.
    """
    hits = keys.select(F.explode(F.array(*_places(key, bits))).alias("_place"))
    return _bitmaps(hits.groupBy("_place").count().filter("count > 1"))


def with_probe(rows: DataFrame, key: str, bitmaps: DataFrame, bits: int, flag: str) -> DataFrame:
    """``rows`` with a boolean column ``flag``: whether ``key`` passes the filter."""
    out = rows
    for n, place in enumerate(_places(key, bits)):
        side = F.broadcast(bitmaps.select(F.col("bucket").alias(f"_bucket{n}"), F.col("bitmap").alias(f"_bitmap{n}")))
        byte = F.substring(F.col(f"_bitmap{n}"), (F.bitmap_bit_position(place) / 8).cast("int") + 1, F.lit(1))
        value = F.conv(F.hex(byte), 16, 10).cast("int")
        bit = F.pow(F.lit(2), F.bitmap_bit_position(place) % 8).cast("int")
        hit = F.coalesce(value.bitwiseAND(bit) > 0, F.lit(False))
        out = (out.join(side, F.bitmap_bucket_number(place) == F.col(f"_bucket{n}"), "left")
               .withColumn(f"_hit{n}", hit).drop(f"_bucket{n}", f"_bitmap{n}"))
    return out.withColumn(flag, F.col("_hit0") & F.col("_hit1")).drop("_hit0", "_hit1")
