"""Piece ids, spelling variants and the manifest against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import sentencepiece
from pyspark.sql import functions as F

from supplylens.llm import manifest, piece_ids
from supplylens.llm.spelling_variants import document_words, spelling_variants, word_counts


def test_piece_ids_are_those_of_the_sentencepiece_library(spark):
    rng = random.Random(3)
    texts = ["", " ", "▁ a", "<s></s><0x0A>", "a\r\n\tb\0", "日本語の文章 ไทย 😀", "x" * 20_000, "ha " * 5000, " " * 100 + "the   end "]
    texts += ["".join(rng.choice("  aeinrst.\né漢") for _ in range(rng.randint(1, 80))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (9999, None)], "doc_id int, text string").withColumn("row", F.lit(1))
    known = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = piece_ids.encode_documents(docs).collect()
    assert len(rows) == len(texts) + 1 and rows[0].row == 1
    for row in rows:
        ids = known.encode(texts[row.doc_id] if row.doc_id < 9999 else "", add_eos=True)
        assert row.piece_ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(known.decode(ids).encode()).hexdigest()
    assert piece_ids.encode_documents(docs.limit(0)).count() == 0


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:n] + long[n + 1:] == short for n in range(len(long)))


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(0, 9))) for _ in range(500)}
    long = "ab" * 110
    words |= {long, long[1:], long[:70] + "c" + long[71:], long[:200], long[:201], long[:202], "x" * 3000, "x" * 3001}
    counts = {word: rng.choice([2, 3, 30, 500, 5000]) for word in words}
    near = {a: [b for b in words if one_edit_apart(a, b)] for a in words}
    best = {a: min(near[a], key=lambda b: (-counts[b], b), default=None) for a in words}
    form = {a: b if b is not None and counts[b] >= 10 * counts[a] else None for a, b in best.items()}

    def root(word):
        while form[word] is not None:
            word = form[word]
        return word

    frame = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n bigint")
    got = {tuple(r) for r in spelling_variants(frame).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert got == {(a, form[a], root(a), counts[a], len(near[a]), counts.get(form[a])) for a in words}
    assert spelling_variants(frame.limit(0)).count() == 0


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "HARBOURS Éclairs×harbours, short"), (2, "harbours12Éclairs×harbours"), (3, None), (4, "")],
                                 "doc_id int, text string")
    assert {tuple(r) for r in word_counts(document_words(docs)).collect()} == {("harbours", 2), ("Éclairs×harbours", 2)}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_manifest(rows: list[tuple]) -> dict[int, tuple[str, str, str, str]]:
    """(leaf, subroot, root, digest of the siblings) of each (doc_id, source, text)."""
    siblings = defaultdict(str)

    def top(nodes):
        while len(nodes) > 1:
            above = []
            for start in range(0, len(nodes), 16):
                run = nodes[start: start + 16]
                for n, (_, members) in enumerate(run):
                    for member in members:
                        siblings[member] += "".join(d for d, _ in run[:n] + run[n + 1:])
                above.append((digest("".join(d for d, _ in run)), [m for _, members in run for m in members]))
            nodes = above
        return nodes[0]

    leaves, groups = {}, defaultdict(list)
    for row in sorted(rows):
        leaves[row[0]] = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        groups[row[1]].append((leaves[row[0]], [row[0]]))
    subroots = [top(groups[name]) for name in sorted(groups, key=lambda name: (name is not None, (name or "").encode()))]
    root = top(subroots)[0]
    return {member: (leaves[member], subroot, root, digest(siblings[member])) for subroot, members in subroots for member in members}


def test_the_manifest_matches_a_tree_built_step_by_step(spark):
    sizes = {None: 1, "": 16, "a": 17, "é": 255, "z": 256, "b": 257, "hot": 4200} | {f"s{n}": 2 for n in range(12)}
    rows, ids = [], iter(random.Random(7).sample(range(100_000), 10_000))
    for source, size in sizes.items():
        rows += [(next(ids), source, None if n % 7 == 3 else f"text é {n}") for n in range(size)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string").withColumn("tree", F.lit("x"))
    leaves = docs.withColumn("leaf", manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    told = manifest.proofs(leaves, "leaf", "source", ["doc_id"])
    changed = manifest.record_digest(F.col("doc_id"), F.col("source"), F.lit("changed"))
    got = told.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")),
                      manifest.root_from(F.col("leaf"), F.col("proof")), manifest.root_from(changed, F.col("proof")), "tree").collect()
    want = plain_manifest(rows)
    assert {r.doc_id: tuple(r)[1:5] for r in got} == want
    assert all(r[5] == r.root != r[6] and r.tree == "x" for r in got)
    assert manifest.proofs(leaves.limit(0), "leaf", "source", ["doc_id"]).count() == 0
