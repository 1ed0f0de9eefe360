"""Exact top matches by inner product, from a bit-sliced index.

Vectors become integers, one attribute for each component. The index keeps blocks of
rows with a bitmap for each bit of each attribute, the lowest bits left out. For a
query, bitmap arithmetic adds up its products with all rows of a block at once. The
sums' bitmaps, read from the most significant downward, give the k-th best sum; rows
that the omitted bits could still lift to it are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.frames import saved

BLOCK_ROWS, CHUNK_QUERIES, CHUNKS_PER_TASK = 32_768, 256, 8
OMITTED_BITS = 2


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector is null or holds null or non-finite components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(F.coalesce(sound, F.lit(False)),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


class BitSlices:
    """The bit-sliced index of one block: ``values`` (rows by attributes) and their bitmaps above the omitted bits."""

    def __init__(self, values: np.ndarray, omitted: int = OMITTED_BITS):
        self.values, self.omitted, self.rows = values.astype(np.int64), omitted, len(values)
        self.low = self.values.min(axis=0)
        high = (self.values - self.low) >> omitted
        self.words = -(-self.rows // 64)
        self.slices = []
        for column in high.T:
            bits = int(column.max()).bit_length()
            self.slices.append([self._packed((column >> b) & 1) for b in range(bits)])
        self.all = self._packed(np.ones(self.rows, np.int64))

    def _packed(self, bits: np.ndarray) -> np.ndarray:
        out = np.zeros(self.words * 8, np.uint8)
        packed = np.packbits(bits.astype(np.uint8), bitorder="little")
        out[: len(packed)] = packed
        return out.view(np.uint64)

    def _sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of query times index, plus a constant that is the same for every row, lowest first."""
        columns: list[list[np.ndarray]] = []

        def put(bitmap: np.ndarray, place: int) -> None:
            while len(columns) <= place:
                columns.append([])
            columns[place].append(bitmap)

        for factor, slices in zip(query.tolist(), self.slices):
            # Signed digits: at most half of them differ from zero.
            place = 0
            while factor:
                if factor & 1:
                    digit = 2 - (factor & 3)
                    factor -= digit
                    for b, bitmap in enumerate(slices):
                        # -x is the complement of x, but for a constant.
                        put(bitmap if digit > 0 else ~bitmap, place + b)
                factor >>= 1
                place += 1
        sums, place = [], 0
        while place < len(columns):
            column = columns[place]
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                odd = a ^ b
                put((a & b) | (odd & c), place + 1)
                column.insert(0, odd ^ c)
            if len(column) == 2:
                a, b = column
                put(a & b, place + 1)
                column[:] = [a ^ b]
            sums.append(column[0] if column else np.zeros(self.words, np.uint64))
            place += 1
        return sums

    def _kth(self, sums: list[np.ndarray], among: np.ndarray, k: int) -> int:
        """The k-th largest sum, found from the most significant bitmap downward."""
        value, missing, equal = 0, k, among
        for place in range(len(sums) - 1, -1, -1):
            ones = equal & sums[place]
            count = int(np.bitwise_count(ones).sum())
            value <<= 1
            if count >= missing:
                equal, value = ones, value | 1
            else:
                missing -= count
                equal = equal & ~sums[place]
        return value

    @staticmethod
    def _at_least(sums: list[np.ndarray], among: np.ndarray, bound: int) -> np.ndarray:
        """The rows whose sum is ``bound`` or more."""
        if bound <= 0:
            return among
        above, equal = np.zeros_like(among), among
        for place in range(max(len(sums), bound.bit_length()) - 1, -1, -1):
            ones = sums[place] if place < len(sums) else np.zeros_like(among)
            if bound >> place & 1:
                equal = equal & ones
            else:
                above = above | (equal & ones)
                equal = equal & ~ones
        return above | equal

    def top(self, query: np.ndarray, k: int, ids: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, score) of the k best rows other than ``own``, ties to the smaller id."""
        among = self.all
        self_row = np.searchsorted(ids, own)
        if self_row < len(ids) and ids[self_row] == own:
            among = among.copy()
            among[self_row >> 6] &= ~np.uint64(1 << (int(self_row) & 63))
        left = int(np.bitwise_count(among).sum())
        if left > k:
            sums = self._sums(query)
            # The omitted bits add up to 2**omitted - 1 times each factor, up or down.
            slack = -(-int(np.abs(query).sum()) * ((1 << self.omitted) - 1) >> self.omitted) + 1
            among = self._at_least(sums, among, self._kth(sums, among, k) - slack)
        rows = np.flatnonzero(np.unpackbits(among.view(np.uint8), bitorder="little")[: self.rows])
        scores = self.values[rows] @ query
        best = np.lexsort((ids[rows], -scores))[:k]
        return rows[best], scores[best]


def _packed_group(group: str):
    """Packs the sorted rows of a group into one row of two binaries."""
    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        flat = table.column("vector").combine_chunks()
        values = flat.flatten().to_numpy().reshape(len(ids), -1).astype("<i4")
        return pa.table({group: table.column(group)[:1], "ids": [ids[order].astype("<i8").tobytes()],
                         "values": [values[order].tobytes()]},
                        pa.schema([(group, pa.int64()), ("ids", pa.binary()), ("values", pa.binary())]))
    return pack


def _matches(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, index, ids = None, None, None
        for batch in batches:
            for number, row_ids, rows, query_ids, queries in zip(*(c.to_pylist() for c in batch.columns)):
                if number != block:
                    ids = np.frombuffer(row_ids, "<i8")
                    block, index = number, BitSlices(np.frombuffer(rows, "<i4").reshape(len(ids), -1))
                found = []
                asked = np.frombuffer(query_ids, "<i8")
                for own, query in zip(asked.tolist(), np.frombuffer(queries, "<i4").reshape(len(asked), -1).astype(np.int64)):
                    best, scores = index.top(query, k, ids, own)
                    found.append((np.full(len(best), own), ids[best], scores))
                yield pa.record_batch([pa.array(np.concatenate(part)) for part in zip(*found)],
                                      names=["query_id", "vec_id", "score"])
    return search


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                vector_col: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k best rows of ``vectors`` for each row of ``queries``: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    The score is the integer inner product of ``quantised`` vectors; ties go to the
    smaller id, and a query never finds rows of its own id. Vectors that are null,
    empty or hold null or non-finite components take no part, nor do null ids. Of rows
    that repeat an id one stays. Vectors take no part either if their number of components
    differs from the most frequent one in ``vectors``.

    Every block of rows meets every chunk of queries in one join row, so the number of
    tasks grows with both and the memory of each stays the same. A block gives at most
    k rows for a query, and only these are shuffled for the final ranking.
    """
    def clean(rows: DataFrame) -> DataFrame:
        ready = rows.select(F.col(id_col).cast("bigint").alias("id"), quantised(F.col(vector_col)).alias("vector"))
        return ready.filter("id IS NOT NULL AND size(vector) > 0").groupBy("id").agg(F.min("vector").alias("vector"))

    rows, asked = saved(clean(vectors)), saved(clean(queries))
    width = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    rows, asked = (frame.filter(F.size("vector") == width) for frame in (rows, asked))
    n_blocks = max(1, math.ceil(rows.count() / block_rows))
    n_chunks = max(1, math.ceil(asked.count() / CHUNK_QUERIES))
    n_parts = math.ceil(n_chunks / CHUNKS_PER_TASK)
    packed = []
    for frame, name, number in ((rows, "block", n_blocks), (asked, "chunk", n_chunks)):
        numbered = frame.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(number)))
        packed.append(numbered.groupBy(name).applyInArrow(_packed_group(name), f"{name} bigint, ids binary, values binary"))
    tasks = n_blocks * n_parts
    blocks = (packed[0].withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
              .withColumn("cell", F.col("block") * n_parts + F.col("part")).drop("part"))
    chunks = (packed[1].select(F.col("ids").alias("query_ids"), F.col("values").alias("query_values"), "chunk")
              .withColumn("of", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
              .withColumn("cell", F.col("of") * n_parts + F.col("chunk") % n_parts).drop("of", "chunk"))
    pairs = blocks.repartition(tasks, "cell").join(chunks.repartition(tasks, "cell"), "cell")
    found = pairs.select("block", "ids", "values", "query_ids", "query_values").mapInArrow(
        _matches(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
