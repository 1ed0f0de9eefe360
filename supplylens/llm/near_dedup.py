"""Near-duplicate documents by weighted MinHash over word shingles.

Signatures follow BagMinHash: each shingle owns a random process of points in time, in
levels that double in weight. A document takes the points up to the number of times
that it has the shingle, and keeps the first point in each place of its signature. Two
places agree with a probability equal to the weighted Jaccard similarity. Points later
than a horizon, chosen by the document's size, are never made.

Documents with an equal band of their signatures are compared in full, and links
between texts that are similar enough make the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.components import connected_components
from supplylens.llm.frames import saved, with_plain_names, with_small_batches
from supplylens.llm.key_filter import filter_bits, keys_filter, with_probe
from supplylens.llm.word_arrays import Words, mixed, row_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_PLACES = 25, 5
PLACES = BANDS * BAND_PLACES
ALL_PAIRS_UP_TO = 16
HEADS = 3
#: About so many texts, and shingles in them, are compared with as many others at once.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 20
COLUMNS = 2048
ROW_BITS = np.uint64(52)


def shingle_counts(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, count) of at most 4,096 texts, in order and whatever their case; a text of fewer words has one shingle of all of them."""
    words = Words(pc.utf8_lower(texts))
    sizes = np.diff(words.bounds)
    total = np.zeros(len(words.hash), np.uint64)
    for n in range(width):
        later = np.zeros_like(total)
        later[: len(total) - n] = words.hash[n:]
        inside = np.arange(len(total)) + n < words.bounds[words.row + 1]
        total = mixed(total + np.where(inside, later, np.uint64(n + 1)), n)
    place = np.arange(len(total)) - words.bounds[words.row]
    whole = (place <= sizes[words.row] - width) | (place == 0)
    keys = np.sort((words.row[whole].astype(np.uint64) << ROW_BITS) | (total[whole] >> np.uint64(12)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.concatenate([first, [len(keys)]]))
    keys = keys[first]
    return (keys >> ROW_BITS).astype(np.int64), keys & np.uint64((1 << 52) - 1), counts


def _unit(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from random bits."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def bag_signatures(rows: np.ndarray, shingles: np.ndarray, counts: np.ndarray, texts: int,
                   places: int = PLACES) -> np.ndarray:
    """The time of the first point in each place of each text's signature; infinite for texts without shingles."""
    best = np.full(texts * places, np.inf)
    weight = np.bincount(rows, counts, texts)
    horizon = np.zeros(texts)
    np.divide(places * (np.log(places) + 4.0), weight, out=horizon, where=weight > 0)
    todo = weight > 0
    while todo.any():
        mine = todo[rows]
        row, seed, count, level = rows[mine], shingles[mine], counts[mine], 0
        while len(row):
            # Level 0 holds the weight up to 1, level k that from 2**(k-1) to 2**k.
            low, high = (0, 1) if level == 0 else (1 << (level - 1), 1 << level)
            _level_points(best, row, mixed(seed, 100 + level), count, low, high, horizon, places)
            more = count > high
            row, seed, count, level = row[more], seed[more], count[more], level + 1
        todo &= np.isinf(best.reshape(texts, places)).any(axis=1)
        horizon[todo] *= 2
    return best.reshape(texts, places)


def _level_points(best, row, state, count, low, high, horizon, places) -> None:
    time = np.zeros(len(row))
    while len(row):
        time = time - np.log(_unit(state)) / (high - low)
        soon = time < horizon[row]
        row, state, count, time = row[soon], state[soon], count[soon], time[soon]
        where = mixed(state, 1)
        taken = low + (high - low) * _unit(mixed(state, 2)) <= count
        place = (where >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)
        np.minimum.at(best, row[taken] * places + place[taken].astype(np.int64), time[taken])
        state = mixed(state, 3)


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in row_slices(batch.column(1)):
            texts = batch.column(1).slice(first, last - first)
            rows, shingles, counts = shingle_counts(texts)
            times = bag_signatures(rows, shingles, counts, len(texts)).view(np.uint64)
            bands = np.zeros((len(texts), BANDS), np.uint64)
            for n in range(BAND_PLACES):
                bands = mixed(bands + times[:, n * BANDS: (n + 1) * BANDS], n)
            bands = mixed(bands + np.arange(BANDS, dtype=np.uint64))
            prints = []
            for salt in (11, 12):
                sums = np.zeros(len(texts), np.uint64)
                np.add.at(sums, rows, mixed(shingles + mixed(counts.astype(np.uint64), salt), salt))
                prints.append(pa.array(sums.view(np.int64)))
            n_shingles = np.bincount(rows, counts, len(texts)).astype(np.int64)
            yield pa.record_batch([
                batch.column(0).slice(first, last - first), pa.array(n_shingles), *prints,
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32),
                                         pa.array(bands.reshape(-1).view(np.int64)))],
                names=["id", "n_shingles", "print1", "print2", "bands"])


def weighted_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The weighted Jaccard similarity of the word shingles of each pair of texts."""
    sides = [shingle_counts(texts) for texts in (left, right)]
    keys = [(rows.astype(np.uint64) << ROW_BITS) | shingles for rows, shingles, _ in sides]
    _, a, b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    shared = np.bincount(sides[0][0][a], np.minimum(sides[0][2][a], sides[1][2][b]), len(left))
    total = sum(np.bincount(rows, counts, len(left)) for rows, _, counts in sides) - shared
    return np.divide(shared, total, out=np.zeros(len(left)), where=total > 0)


def _similar_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in row_slices(batch.column(2)):
            part = batch.slice(first, last - first)
            keep = weighted_similarity(part.column(2), part.column(3)) >= SIMILARITY
            yield pa.record_batch(part.columns[:2], names=["a", "b"]).filter(pa.array(keep))


def shared_weights(rows: np.ndarray, shingles: np.ndarray, counts: np.ndarray, texts: int,
                   pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """For each (left, right) of ``pairs``, the weight that every left text shares with every other text on the right.

    A shingle has a column for each count that occurs, which weighs as much as the step
    from the count before. A text stands in the columns up to its own count, so that
    products of these tables add up the smaller counts.
    """
    order = np.lexsort((counts, shingles))
    rows, shingles, counts = rows[order], shingles[order], counts[order]
    shared = [np.zeros((len(left), len(right))) for left, right in pairs]
    if not len(rows):
        return shared
    begins = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    fresh = begins | np.concatenate([[True], counts[1:] != counts[:-1]])
    column = np.cumsum(fresh) - 1
    first = column[begins][np.cumsum(begins) - 1]
    step = counts[fresh] - np.where(begins[fresh], 0, np.concatenate([[0], counts[fresh][:-1]]))
    deep = column - first + 1
    row = np.repeat(rows, deep)
    column = np.repeat(first, deep) + np.arange(len(row)) - np.repeat(np.cumsum(deep) - deep, deep)
    common = np.bincount(column) > 1
    row, column, step = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]], step[common]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    kind = np.float32 if np.bincount(rows, counts).max() < 1 << 24 else np.float64
    for a in range(0, len(step), COLUMNS):
        part = slice(*np.searchsorted(column, [a, a + COLUMNS]))
        table = np.zeros((texts, min(COLUMNS, len(step) - a)), kind)
        table[row[part], column[part] - a] = 1
        for sums, (left, right) in zip(shared, pairs):
            sums += (table[left] * step[a: a + COLUMNS].astype(kind)) @ table[right].T
    return shared


def _class_links(block: pa.Table) -> pa.Table:
    """The pairs (a, b) of classes with similar texts, among the texts of one or two parts of a bucket.

    Texts of the bucket's largest class aren't compared with each other, nor are those of the same part if there are two.
    """
    texts, at = block["text"].combine_chunks(), []
    for a, b in row_slices(texts):
        rows, shingles, counts = shingle_counts(texts.slice(a, b - a))
        at.append((rows + a, shingles, counts))
    rows, shingles, counts = (np.concatenate(x) for x in zip(*at))
    classes, part, outside = (block[name].to_numpy() for name in ("class", "part", "outside"))
    here = part == part.min()
    if here.all():
        sides = [(outside, here)]
    else:
        sides = [(here & outside, ~here), (here & ~outside, ~here & outside)]
    pairs = [(np.flatnonzero(left), np.flatnonzero(right)) for left, right in sides]
    weight = np.bincount(rows, counts, len(texts))
    found = [np.zeros((0, 2), np.int64)]
    for shared, (left, right) in zip(shared_weights(rows, shingles, counts, len(texts), pairs), pairs):
        near = shared / np.maximum(weight[left][:, None] + weight[right] - shared, 1) >= SIMILARITY
        x, y = np.nonzero(near & (classes[left][:, None] != classes[right]))
        found.append(np.stack([classes[left[x]], classes[right[y]]], axis=1))
    links = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
    return pa.table({"a": links[:, 1], "b": links[:, 0]})


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_similar_batches, "a bigint, b bigint")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``class_id``, ``class_size`` and ``kept``.

    A class holds the documents that links of a weighted Jaccard similarity of 0.8 or
    more over five-word shingles join, directly or through others; ``class_id`` is its
    smallest id. Case, punctuation and white space between words don't count. A text of
    fewer than five words is near only to texts of the same words. Texts without words
    and null texts are each alone. Rows that repeat an id belong to one class.

    Texts with equal shingles are one node. In a small bucket of equal bands all pairs
    are compared. In a large one every text is compared with a few others first, and then
    those that stay outside the bucket's largest class with all others of the bucket.
    """
    marks = saved(with_small_batches(docs).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
                  .filter("id IS NOT NULL")
                  .mapInArrow(_signature_batches, "id bigint, n_shingles bigint, print1 bigint, print2 bigint, bands array<bigint>"))
    nodes = saved(marks.filter("n_shingles > 0").groupBy("print1", "print2").agg(F.min("id").alias("node")))
    members = _bucket_members(marks, nodes)
    texts = _texts_of(docs, members.select("id").distinct(), id_col, text_col)
    links = saved(_links(_first_pairs(members), texts))
    classes = saved(connected_components(links))
    known = classes.select(F.col("id").alias("a"), F.col("class").alias("b"))
    classes = saved(connected_components(known.unionByName(_links_across(members, classes, texts))))
    grouped = nodes.join(classes.withColumnRenamed("id", "node"), "node", "left").select(
        "print1", "print2", F.coalesce("class", "node").alias("class_id"))
    rows = marks.filter("n_shingles > 0").join(grouped, ["print1", "print2"]).select("id", "class_id")
    rows = rows.unionByName(marks.filter("n_shingles = 0").select("id", F.col("id").alias("class_id")))
    sizes = rows.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return rows.join(sizes, "class_id").select(
        F.col("id").alias(id_col), "class_id", "class_size", (F.col("id") == F.col("class_id")).alias("kept"))


def _bucket_members(marks: DataFrame, nodes: DataFrame) -> DataFrame:
    """(band, id, heads, n, weight) for the nodes of all buckets with two or more.

    ``heads`` are some nodes to compare with, ``n`` and ``weight`` the numbers of all nodes and of their shingles.
    """
    bands = (marks.join(nodes.select(F.col("node").alias("id")), "id", "left_semi")
             .select("id", "n_shingles", F.explode("bands").alias("band")))
    heads = [F.min(F.struct(F.xxhash64("id", "band", F.lit(n)), "id"))["id"] for n in range(HEADS)]
    buckets = bands.groupBy("band").agg(F.array(*heads).alias("heads"), F.count("*").alias("n"),
                                         F.sum("n_shingles").alias("weight")).filter("n > 1")
    return saved(bands.drop("n_shingles").join(buckets, "band"))


def _first_pairs(members: DataFrame) -> DataFrame:
    """Pairs to compare first: all within small buckets, and with each of the heads in larger ones."""
    small = members.filter(F.col("n") <= ALL_PAIRS_UP_TO).select("band", "id")
    lists = small.groupBy("band").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    pairs = lists.select(F.explode(F.expr(
        "flatten(transform(ids, (x, i) -> transform(slice(ids, 1, i), y -> struct(x AS a, y AS b))))")).alias("p"))
    star = (members.filter(F.col("n") > ALL_PAIRS_UP_TO).select("id", F.explode("heads").alias("head")).filter("id != head")
            .select(F.greatest("id", "head").alias("a"), F.least("id", "head").alias("b")))
    return pairs.select("p.*").unionByName(star).distinct()


def _links_across(members: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between the classes of each large bucket, from all pairs of its texts that aren't both in its largest class.

    A bucket is dealt into parts of about ``BLOCK_TEXTS`` texts, and each pair of parts is
    compared in one task, whatever the bucket's size.
    """
    parts = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("weight") / BLOCK_SHINGLES))
    large = members.filter(F.col("n") > ALL_PAIRS_UP_TO).select("band", "id", parts.alias("parts"))
    known = large.join(classes, "id", "left").select("band", "id", "parts", F.coalesce("class", "id").alias("class"))
    main = (known.groupBy("band", "class").agg(F.count("*").alias("in"))
            .groupBy("band").agg(F.max_by("class", F.struct("in", "class")).alias("main"), F.count("*").alias("classes"))
            .filter("classes > 1").select("band", "main"))
    split = known.join(main, "band").select(
        "band", "id", "class", "parts", (F.col("class") != F.col("main")).alias("outside"),
        F.pmod(F.xxhash64("id", "band"), "parts").alias("part"))
    each = split.join(texts, "id").withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    each = each.select("band", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
                       "class", "part", "outside", "text")
    return each.groupBy("band", "one", "two").applyInArrow(_class_links, "a bigint, b bigint")


def _texts_of(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text) of the documents to compare, one row for each id; a Bloom filter keeps other texts from the shuffle."""
    ids = saved(ids)
    bits = filter_bits(ids.count())
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    maybe = with_probe(rows, "id", saved(keys_filter(ids, "id", bits)), bits, "_maybe").filter("_maybe").drop("_maybe")
    return saved(maybe.join(ids, "id", "left_semi").dropDuplicates(["id"]))


def keep_one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of ``docs`` without those that have a near duplicate with a smaller id; null ids stay."""
    plain, names = with_plain_names(docs)
    key = names[id_col]
    gone = saved(near_duplicate_classes(plain, key, names[text_col]).filter("NOT kept").select(key).distinct())
    bits = filter_bits(gone.count())
    probed = with_probe(plain, key, saved(keys_filter(gone, key, bits)), bits, "_maybe")
    suspects = probed.filter("_maybe").join(gone, key, "left_anti").select(*plain.columns)
    return probed.filter("NOT _maybe").select(*plain.columns).unionByName(suspects).toDF(*docs.columns)
