"""Encoding and decoding with a SentencePiece vocabulary of merge type, without the library.

For every prefix of a text, the encoding of that prefix ends in one certain piece. An
automaton finds all pieces that end at a place, and the right one is the piece that the
merges would leave apart from the last piece of what comes before it. So one pass from
left to right fills a table of last pieces, in time linear in the text's length, and the
ids are read off backwards from its end.

Pieces hold a space only at their beginning, so each word is encoded by itself, and
workers remember the ids of recent words.
"""

from __future__ import annotations

import math
import os
import re
import struct
from collections import Counter
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.frames import with_small_batches

SPACE = "▁"
#: Words, each with the spaces before it.
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
REMEMBERED_LETTERS = 32
MEMORY_WORDS, MEMORY_PAIRS = 200_000, 500_000


def default_model() -> str:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Remembered(dict):
    """The values of a function for recent keys, twice ``most`` of them or fewer; those not asked for lately go first."""

    def __init__(self, function: Callable, most: int):
        super().__init__()
        self.function, self.most, self.older = function, most, {}

    def __missing__(self, key):
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        self[key] = value
        return value


class PieceCoder:
    """Encodes and decodes with one vocabulary and remembers the ids of recent words."""

    def __init__(self, model: bytes):
        # The library only reads the vocabulary file here.
        told = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(told.get_piece_size())
        plain = [n for n in ids if not (told.is_control(n) or told.is_unknown(n) or told.is_byte(n) or told.is_unused(n))]
        self.ids = {told.id_to_piece(n): n for n in plain}
        self.scores = {piece: told.get_score(n) for piece, n in self.ids.items()}
        self.end = told.eos_id()
        self.bytes = {int(told.id_to_piece(n)[3:5], 16): n for n in ids if told.is_byte(n)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids) or len(self.bytes) != 256:
            raise ValueError("only vocabularies with spaces before words and with all bytes are supported")
        self.texts = np.full(len(ids), b"", object)
        for piece, n in self.ids.items():
            self.texts[n] = piece.replace(SPACE, " ").encode()
        for byte, n in self.bytes.items():
            self.texts[n] = bytes([byte])
        # The parts that each piece is last merged from, where the order of all its merges follows from the scores.
        self.parts: dict[str, list[str]] = {}
        self.endings = ahocorasick.Automaton()
        shared = {score for score, n in Counter(self.scores.values()).items() if n > 1}
        for piece in self.ids:
            if len(piece) > 1:
                parts, whole = self.merged(piece)
                if whole == [piece]:
                    self.endings.add_word(piece, (len(piece), piece))
                    if self.scores[piece] not in shared and all(
                            len(part) == 1 or self.scores[part] > self.scores[piece] for part in parts):
                        self.parts[piece] = parts
        self.endings.make_automaton()
        self.apart = Remembered(lambda pair: self.stay_apart(*pair), MEMORY_PAIRS)
        self.words = Remembered(self.word_ids, MEMORY_WORDS)

    def merged(self, text: str) -> tuple[list[str], list[str]]:
        """The pieces of a short text before and after its last merge; the best scored neighbours always merge first."""
        before, parts = [], list(text)
        while True:
            pairs = [(-self.scores[a + b], n) for n, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return before, parts
            n = min(pairs)[1]
            before, parts = parts, parts[:n] + [parts[n] + parts[n + 1]] + parts[n + 2:]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two pieces remain as they are when their letters are merged together.

        Takes their merges back, the latest first. The pieces part if what touches then
        would have merged before the merge just taken back.
        """
        known = self.parts
        if (len(left) > 1 and left not in known) or (len(right) > 1 and right not in known):
            return self.merged(left + right)[1] == [left, right]
        scores, bound, over = self.scores, -math.inf, False
        while True:
            joint = scores.get(left + right)
            if joint is not None and (joint > bound or (over and joint == bound)):
                return False
            of_left = scores[left] if len(left) > 1 else math.inf
            of_right = scores[right] if len(right) > 1 else math.inf
            if of_left < of_right:
                bound, over, left = of_left, False, known[left][1]
            elif len(right) > 1:
                # Of equal merges the left one comes first, so this one came after the one at the border.
                bound, over, right = of_right, True, known[right][0]
            else:
                return True

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word of any length, from the table of last pieces."""
        last = list(word)  # where nothing longer fits, a prefix ends in its last letter
        apart, found = self.apart, -1
        for at, (size, piece) in self.endings.iter(word):
            if at != found and (at < size or apart[last[at - size], piece]):
                last[at] = piece
                found = at
        out, at = [], len(word) - 1
        while at >= 0:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def word_ids(self, word: str) -> bytes:
        """The packed ids of a word; letters that no piece has become bytes."""
        ids = []
        for piece in self.pieces(word):
            n = self.ids.get(piece)
            ids += [n] if n is not None else [self.bytes[b] for b in piece.encode()]
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers, with the end id."""
        words = WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []
        short = max(map(len, words), default=0) <= REMEMBERED_LETTERS
        coded = map(self.words.__getitem__, words) if short else (
            (self.words[w] if len(w) <= REMEMBERED_LETTERS else self.word_ids(w)) for w in words)
        return b"".join(coded) + struct.pack("<i", self.end)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(self.texts[ids].tolist()).removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=2)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def encode_and_decode(text: Column, model_file: str | None = None) -> Column:
    """A struct of ``ids``, those of a text with an end id, and ``text``, what they decode to; null counts as empty."""
    with open(model_file or default_model(), "rb") as f:
        model = f.read()

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        coder = _coder(model)
        ids = [np.frombuffer(coder.encode(text.as_py() or ""), "<i4") for text in texts]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.int32), *ids]))
        return pa.StructArray.from_arrays([lists, pa.array(map(coder.decode, ids), pa.string())], names=["ids", "text"])

    return both(text)


def encode_documents(docs: DataFrame, model_file: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` without the text and with ``piece_ids``, their number and digests of the ids and of the decoded text.

    ``ids_sha256`` is over the decimal ids joined by spaces. An empty or null text has only
    the end id. Columns of ``docs`` with the names of the new ones are replaced.
    """
    made = ("piece_ids", "n_tokens", "ids_sha256", "decoded_sha256")
    kept = [c for c in docs.columns if c != text_col and c not in made]
    coded = with_small_batches(docs).select(F.struct(*kept).alias("row"), encode_and_decode(F.col(text_col), model_file).alias("coded"))
    return coded.select(
        "row.*", F.col("coded.ids").alias("piece_ids"), F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"))
