"""Byte-pair encoding and decoding of whole texts, with chunks that texts share encoded once.

A rolling hash over the bytes cuts each text where its content says so, and so cuts a
passage alike wherever it stands. The inside of each chunk is looked up among those
that the worker has encoded. Around each cut the text is encoded anew, between the
nearest places on either side where the encodings of both parts must agree: after a
visible ASCII character and before a space or line break the vocabulary's split
pattern always divides a text, and merges never cross such a division.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.frames import with_small_batches
from supplylens.llm.word_arrays import row_slices, rolling_hashes, text_buffer

#: How byte-level vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
HASH_BYTES, CHUNK_BYTES = 32, 1024
MEMORY_BYTES = 16 << 20


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}


class ChunkCoder:
    """Encodes and decodes with one vocabulary and remembers the ids of recent chunks."""

    def __init__(self, vocabulary: str):
        told, letters = json.loads(vocabulary), _byte_letters()
        special = {t["content"]: t["id"] for t in told["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): n for token, n in told["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("chunks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.pieces = np.empty(max([*ranks.values(), *special.values()]) + 1, object)
        self.pieces[:] = b""
        for token, n in [*ranks.items(), *((t.encode(), n) for t, n in special.items())]:
            self.pieces[n] = token
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def _ids(self, part: bytes) -> bytes:
        return self.encoding.encode_to_numpy(part.decode(), allowed_special="all").astype("<u4").tobytes()

    def _chunk_ids(self, part: bytes) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            ids = self._ids(part)
            if self.held > MEMORY_BYTES:
                self.known.clear()
                self.held = 0
            self.known[part] = ids
            self.held += len(part) + len(ids)
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for a, b in row_slices(texts):
            data, bounds = text_buffer(texts.slice(a, b - a))
            data, bounds = data[bounds[0]: bounds[-1]], bounds - bounds[0]
            firm = np.flatnonzero((data[:-1] > 0x20) & (data[:-1] < 0x7F) & ((data[1:] == 0x20) | (data[1:] == 0x0A))) + 1
            cuts = np.flatnonzero(rolling_hashes(data, HASH_BYTES) < np.uint64((1 << 64) // CHUNK_BYTES)) + HASH_BYTES \
                if len(data) > HASH_BYTES else np.zeros(0, np.int64)
            whole = data.tobytes()
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                out.append(self._encode_one(whole, start, end, cuts, firm))
        return out

    def _encode_one(self, data: bytes, start: int, end: int, cuts: np.ndarray, firm: np.ndarray) -> bytes:
        own = cuts[np.searchsorted(cuts, start, "right"): np.searchsorted(cuts, end)]
        places = firm[np.searchsorted(firm, start, "right"): np.searchsorted(firm, end)]
        if not len(own) or not len(places):
            return self._chunk_ids(data[start:end])
        before = np.searchsorted(places, own, "right") - 1
        after = np.searchsorted(places, own)
        lefts = np.where(before >= 0, places[before], start).tolist()
        rights = np.where(after < len(places), places[np.minimum(after, len(places) - 1)], end).tolist()
        ids, done, joint = [], start, start
        # ``done``: encoded up to here; ``joint``: where the join at hand ends.
        for left, right in zip(lefts, rights):
            if left > joint:
                if joint > done:
                    ids.append(self._ids(data[done:joint]))
                ids.append(self._chunk_ids(data[joint:left]))
                done = left
            joint = max(joint, right)
        if joint > done:
            ids.append(self._ids(data[done:joint]))
        if end > joint:
            ids.append(self._chunk_ids(data[joint:end]))
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text of some ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(self.pieces[np.frombuffer(ids, "<u4")].tolist()).decode(errors="replace")


@lru_cache(maxsize=2)
def _coder(vocabulary: str) -> ChunkCoder:
    return ChunkCoder(vocabulary)


def encode_text(text: Column, vocabulary_file: str | None = None) -> Column:
    """The token ids of a text, as little-endian unsigned 32-bit integers in a binary; null counts as empty.

    The ids are those of the tokenizers library for the same vocabulary, without added
    special tokens; a special token written out in the text is encoded as such.
    """
    vocabulary = _read(vocabulary_file)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(_coder(vocabulary).encode(texts), pa.binary())

    return encode(text)


def decode_ids(ids: Column, vocabulary_file: str | None = None) -> Column:
    """The text of token ids as ``encode_text`` gives them, special tokens included."""
    vocabulary = _read(vocabulary_file)

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        coder = _coder(vocabulary)
        return pa.array([coder.decode(x.as_py() or b"") for x in packed], pa.string())

    return decode(ids)


def _read(vocabulary_file: str | None) -> str:
    with open(vocabulary_file or default_vocabulary(), encoding="utf-8") as f:
        return f.read()


def encode_and_decode(text: Column, vocabulary_file: str | None = None) -> Column:
    """A struct of ``ids`` and ``text``: the token ids of a text, and what these decode to."""
    vocabulary = _read(vocabulary_file)

    @F.arrow_udf("struct<ids: binary, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        coder = _coder(vocabulary)
        ids = coder.encode(texts)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())],
                                          names=["ids", "text"])

    return both(text)


def encode_documents(docs: DataFrame, vocabulary_file: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` without the text and with ``token_ids``, their number and digests of the ids and of the decoded text.

    ``ids_sha256`` is over the packed ids and ``decoded_sha256`` over the decoded text in
    UTF-8, so that a reader can check a copy. Columns of ``docs`` with these names are replaced.
    """
    made = ("token_ids", "n_tokens", "ids_sha256", "decoded_sha256")
    kept = [c for c in docs.columns if c != text_col and c not in made]
    coded = with_small_batches(docs).select(F.struct(*kept).alias("row"), encode_and_decode(F.col(text_col), vocabulary_file).alias("coded"))
    return coded.select(
        "row.*", F.col("coded.ids").alias("token_ids"), (F.octet_length("coded.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"))
