"""Groups of spelling variants: words one edit apart, and the common form that each rare one stands for.

Words are walked through a trie that lies in a distributed table of edges. A state says
which word is walked, how far, to which node and with how many edits; every round joins
all states with the edges, one level further. A state that reaches the end of another
word after one edit has found a neighbour.

One edit leaves the first or the second half of a word as it is. So one trie holds the
words as written and one reversed, and walks begin in the middle, at the word's own node.
The steps of a level are half of what remains of the word, and at least two letters.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from supplylens.llm.frames import saved

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LENGTH, MIN_COUNT = 7, 2
#: A near word must be so many times as frequent to count as the right form.
FORM_RATIO = 10
#: Longer words have too many places for an edit to carry the word along with each.
LONG_WORD = 200


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_length: int = MIN_LENGTH) -> DataFrame:
    """(id, word) for every run of at least ``min_length`` letters, with A to Z in lower case; null texts have none."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"([{LETTERS}]{{{min_length},}})"), F.lit(1))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("run")).select(
        "id", F.translate("run", CAPITALS, CAPITALS.lower()).alias("word"))


def without_letter(word: Column, at: Column) -> Column:
    """``word`` without the letter at a place, counted from 0."""
    return F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.char_length(word)))


def word_counts(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    return (words.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_count))


def _step(left: Column) -> Column:
    """How many letters a walk takes at once when so many are left."""
    return F.when(left <= 2, left).otherwise(F.greatest(F.lit(2), F.floor(left / 2).cast("int")))


def _edge_key(node: Column, text: Column, at: Column) -> Column:
    """What an edge from ``node`` must hold to follow ``text`` from ``at`` on: the next letters, and the number left."""
    left = F.char_length(text) - at
    return F.xxhash64(node, F.substring(text, at + 1, _step(left)), left)


def _walkers(words: DataFrame) -> DataFrame:
    """Every word as written and reversed: (back, text, n, start), where ``start`` is its middle."""
    half = F.floor(F.char_length("word") / 2).cast("int")
    ahead = words.select(F.lit(False).alias("back"), F.col("word").alias("text"), "n", half.alias("start"))
    return ahead.unionByName(words.select(F.lit(True).alias("back"), F.reverse("word").alias("text"), "n",
                                          (F.char_length("word") - half).alias("start")))


def _node(at: Column) -> Column:
    return F.xxhash64("back", F.substring(F.col("text"), F.lit(1), at))


def _edges(walkers: DataFrame, over: bool) -> DataFrame:
    """Edges of the tries: (key, child, other, other_n), and ``other_letter`` if ``over``.

    An edge takes the next letters of a word to the node ``child``, or to the end of the
    word ``other``. Those ``over`` a letter pass that first. Edges in both senses are for
    the first level; all others begin at least two letters after the middle of the word.
    """
    size = F.char_length("text")
    first, last = (F.col("start"), size) if over else (F.col("start") + 2, size - 1)
    places = walkers.filter(first <= last).withColumn("at", F.explode(F.sequence(first, last)))
    passed = F.lit(0)
    if over:
        places = places.withColumn("over", F.explode(F.when(F.col("at") < size, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
        passed = F.col("over")
    begin = F.col("at") + passed
    left = size - begin
    ends = left <= 2
    letter = [F.when(F.col("over") == 1, F.substring(F.col("text"), F.col("at") + 1, F.lit(1))).alias("other_letter")] if over else []
    return places.select(
        _edge_key(_node(F.col("at")), F.col("text"), begin).alias("key"), *letter,
        F.when(~ends, _node(begin + _step(left))).alias("child"),
        F.when(ends, F.col("text")).alias("other"), F.when(ends, F.col("n")).alias("other_n"))


def _first_states(walkers: DataFrame) -> DataFrame:
    """States after the first edit, which drops or replaces ``letter``: (back, text, n, letter, at, key)."""
    inside = walkers.filter(F.col("start") < F.char_length("text"))
    places = inside.withColumn("at", F.explode(F.sequence(F.col("start"), F.char_length("text") - 1)))
    return places.select("back", "text", "n", F.substring(F.col("text"), F.col("at") + 1, F.lit(1)).alias("letter"),
                         (F.col("at") + 1).alias("at"), _edge_key(_node(F.col("at")), F.col("text"), F.col("at") + 1).alias("key"))


def _short_neighbours(words: DataFrame) -> DataFrame:
    """(word, near, near_n): the neighbours with as many letters or one letter less, by walks through the tries."""
    walkers = _walkers(words)
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    over, plain = (_edges(walkers, first).repartition(parts, "key").distinct() for first in (True, False))
    # Of a double letter the last is dropped, so that every neighbour is met once.
    follows = F.substring(F.col("text"), F.col("at") + 1, F.lit(1))
    allowed = F.when(F.col("other_letter").isNull(), F.col("letter") != follows).otherwise(F.col("letter") != F.col("other_letter"))
    states = saved(_first_states(walkers).join(over, "key").filter(allowed).drop("other_letter", "letter", "key"))
    found = []
    while True:
        found.append(states.filter("other IS NOT NULL").select("back", "text", "n", "other", "other_n"))
        going = states.filter("child IS NOT NULL")
        if going.isEmpty():
            break
        # The letters that the last step took are those that were left then, less the ones left now.
        here = F.col("at") + _step(F.char_length("text") - F.col("at"))
        going = going.select("back", "text", "n", here.alias("at"), _edge_key(F.col("child"), F.col("text"), here).alias("key"))
        states = saved(going.join(plain, "key").drop("key"))
    pairs = reduce(DataFrame.unionByName, found)
    forward = [F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("text", "other")]
    half = F.floor(F.char_length("text") / 2).cast("int")
    same_half = F.substring(F.col("text"), F.lit(1), half) == F.substring(F.col("other"), F.lit(1), half)
    return (pairs.select("back", *forward, "n", "other_n").filter(~F.col("back") | ~same_half)
            .select(F.col("text").alias("word"), "n", F.col("other").alias("near"), F.col("other_n").alias("near_n")))


@F.arrow_udf(ArrayType(LongType()))
def _shortened(words: pa.Array) -> pa.Array:
    """Hashes of each word and of the word without each of its letters, in time linear in its length."""
    out = []
    for word in words:
        codes = np.frombuffer(word.as_py().encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        powers = np.cumprod(np.concatenate([[1], np.full(len(codes), 0x9E3779B97F4A7C15, np.uint64)]).astype(np.uint64))
        ahead = np.concatenate([[0], np.cumsum(codes * powers[:-1])]).astype(np.uint64)
        behind = np.concatenate([np.cumsum((codes[1:] * powers[:-2])[::-1])[::-1], [0]]).astype(np.uint64)
        out.append(np.unique(np.concatenate([ahead[-1:], ahead[:-1] + behind]).view(np.int64)))
    return pa.array(out, pa.list_(pa.int64()))


def _long_neighbours(words: DataFrame) -> DataFrame:
    """The same for words too long to carry along: neighbours are equal once one letter is gone from either or both."""
    keys = saved(words.select(F.xxhash64("word").alias("id"), F.explode(_shortened("word")).alias("key")))
    pairs = keys.join(keys.withColumnRenamed("id", "other"), "key").filter("id != other").select("id", "other").distinct()
    left = words.select(F.xxhash64("word").alias("id"), "word", "n")
    right = words.select(F.xxhash64("word").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (pairs.join(left, "id").join(right, "other").select("word", "n", "near", "near_n")
            .filter(F.char_length("near") <= F.char_length("word")))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter."""
    size = F.char_length("word")
    found = _short_neighbours(words.filter(size <= LONG_WORD + 1))
    long = saved(words.filter(size > LONG_WORD))
    if not long.isEmpty():
        found = found.filter(F.char_length("word") <= LONG_WORD + 1).unionByName(_long_neighbours(long)).distinct()
    found = found.filter(F.levenshtein("word", "near", 1) == 1)  # equal hashes alone prove nothing
    turned = found.filter(F.char_length("near") < F.char_length("word")).select(
        F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.select("word", "near", "near_n").unionByName(turned)


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the last word on the way from form to form; each round doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``words``, a table of distinct words and their numbers ``n``.

    ``form`` is the most frequent near word, of equals the first in code-point order, where
    it is at least ``ratio`` times as frequent; else null. ``root`` follows the forms to the
    last one; a word without a form is its own root. Rows with a null word are left out.
    """
    words = saved(words.select("word", "n").filter("word IS NOT NULL"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    rows = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n")))
    roots = _roots(rows.filter("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
