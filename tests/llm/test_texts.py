"""Tokens, personal data, page texts, toxicity, dialogues, mixing and vector search on small made-up rows."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supplylens.llm.chat_views import speaker_views
from supplylens.llm.main_text import main_text
from supplylens.llm.mixing import count_words, mix_sources
from supplylens.llm.personal_data import span_report
from supplylens.llm.token_ids import encode_documents
from supplylens.llm.top_matches import top_matches
from supplylens.llm.toxicity import toxicity_report
from supplylens.llm.window_network import features


def test_token_ids_are_those_of_the_tokenizers_library(spark):
    shared = "A passage that many texts share, with 12 numbers and it's marks. " * 60
    texts = ["", "x", shared, "before " + shared, shared + "after<|endoftext|>\n\n  é　 日本", "a" * 30_000, " " * 3000,
             "word\n" * 5000]
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id int, text string")
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in encode_documents(docs).collect():
        text = texts[row.doc_id] if row.doc_id < 99 else ""
        ids = np.array(known.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert bytes(row.token_ids) == ids and row.n_tokens == len(ids) // 4
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_personal_data_spans(spark):
    # Invented addresses and numbers; the card and account numbers are public test values.
    text = ("é mail a.b@c-d.org or x@y.z@w.de, host 10.0.0.300 then 192.168.0.1.7, card 4111 1111-1111 1111, "
            "not 4111111111111112, call +1 (202) 555-0143 IBAN GB82 WEST 1234 5698 7654 32")
    docs = spark.createDataFrame([(1, text), (2, None), (3, "7" * 60_000), (4, "a" * 60_000 + "@b.c"), (5, "1.2.3.4 " * 3000)],
                                 "doc_id int, text string")
    rows = {r.doc_id: r for r in span_report(docs).collect()}
    found = [(k, text[int(a): int(b)]) for k, a, b in (s.split(":") for s in rows[1].spans.split(","))]
    assert found == [("email", "a.b@c-d.org"), ("email", "x@y.z"), ("ip", "192.168.0.1"), ("card", "4111 1111-1111 1111"),
                     ("phone", "+1 (202) 555-0143"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert rows[2].spans == rows[3].spans == "" and rows[4].spans == "email:0:60004"
    assert rows[5].n_ip == 3000 and rows[5].spans.endswith("ip:23992:23999")


def test_main_text_leaves_out_the_surroundings():
    # Made-up pages.
    page = ("<html><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1>"
            "<p>First<br>  line <b>bold</b><p>Second<aside>more</aside><div class=ad>buy</div></article>"
            "<div id=comments><p>Nice!</p></div><footer>&copy;</footer>")
    assert main_text(page) == "A & B\nFirst line bold\nSecond"
    assert main_text("") == "" and main_text("<script>var a='<p>x</p>'</script>") == ""
    body = "".join(f"<p>{'Words of the story go on. ' * 12}</p>" for _ in range(4))
    found = main_text(f"<div><a>one</a><a>two</a><a>three</a></div><div>{body}</div>")
    assert found.count("\n") == 3 and "one" not in found
    teaser = "<article><a href=/next>Read this next</a></article>"
    assert main_text(f"<div>{body}</div>{teaser}").count("Words of the story go on. " * 11) == 4


def test_toxicity_learns_from_labels_and_scores_odd_texts(spark):
    # Made-up words stand for toxic ones.
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("aeinorst"), 5)) for _ in range(300)]
    rows = []
    for i in range(700):
        text = [words[k] for k in rng.integers(0, 300, 40)]
        if i % 3 == 0:
            text[int(rng.integers(40))] = "zzurk"
            text[int(rng.integers(40))] = "zzurkly"
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame([*[(i, t) for i, t, _ in rows], (9000, None), (9001, ""), (9002, "a " * 50_000)],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5, None)], "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in toxicity_report(docs, labels).collect()}
    assert len(got) == 703 and all(0 <= r.score <= 1 for r in got.values())
    hidden = [(got[i].predicted, y) for i, _, y in rows if got[i].held_out]
    assert sum(a == b for a, b in hidden) >= 0.95 * len(hidden) > 50
    assert {r.score for r in toxicity_report(docs, labels.filter("toxic = 0")).collect()} == {0.0}


def test_every_phrase_of_half_a_window_is_whole_in_one():
    f = features(pa.array([" ".join(map(str, range(n))) for n in (1, 24, 25, 100)]))
    for text, n in enumerate((1, 24, 25, 100)):
        windows = [set(w) for w in f.windows[f.text == text] - (0, 1, 25, 50)[text]]
        assert all(any(set(range(k, min(n, k + 12))) <= w for w in windows) for k in range(max(1, n - 11)))


def test_each_speaker_becomes_the_assistant(spark):
    # Made-up dialogue.
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, "ann", None),
         (1, 2, "bob", "Hello"), (1, 300, None, "late")], "conv_id int, turn int, role string, text string")
    rows = {(r.part, r.speaker): r for r in speaker_views(turns).collect()}
    assert set(rows) == {(part, speaker) for part in (0, 1) for speaker in ("ann", "bob", "unknown")}
    assert rows[1, "unknown"].text == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nlate<|im_end|>\n"
    assert rows[1, "ann"].text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n") and not rows[1, "ann"].loss_spans
    bob = rows[0, "bob"]
    assert bob.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi <| im_end|><|im_end|>\n"
                        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=ann\n<|im_end|>\n")
    assert [bob.text[s.start: s.end] for s in bob.loss_spans] == ["Hello"]


def test_a_mix_shares_shortages_among_siblings_first(spark):
    rows = [(i, "w " * 10, "a" if i < 100 else "b", "s" if i < 10 else "l") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, top string, leaf string")
    mixed = mix_sources(docs, ["top", "leaf"], {"top": {"a": 1, "b": 1}}, budget=1000, id_col="doc_id")
    got = {(r.top, r.leaf): r.w for r in mixed.groupBy("top", "leaf").agg(F.sum(count_words(F.col("text"))).alias("w")).collect()}
    # The small leaf gives its 100 words, its sibling the rest of the 500 of their group.
    assert got == {("a", "s"): 100, ("a", "l"): 400, ("b", "l"): 500}
    again = mix_sources(docs, ["top", "leaf"], {"top": {"a": 1, "b": 0}}, budget=2500, max_epochs=3, id_col="doc_id")
    counts = {r.doc_id: r["count"] for r in again.groupBy("doc_id").count().collect()}
    assert sum(counts.values()) == 250 and set(counts.values()) == {2, 3}
    assert mix_sources(docs.filter("doc_id < 0"), ["top", "leaf"], {}).count() == 0


@pytest.mark.parametrize("block_rows", [64, 1000])
def test_top_matches_equal_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(400, 8)) / 4, 2)
    vectors[50:90] = vectors[7]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [1.0] * 7 + [None]), (1100, [float("nan")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = sorted(map(tuple, top_matches(table, table.filter("vec_id % 50 = 0"), k=5, block_rows=block_rows).collect()))
    whole, ids, want = np.floor(vectors * 256).astype(int), np.arange(400), []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert got == want
