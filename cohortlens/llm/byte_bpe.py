"""Byte-level BPE encoding and decoding of whole texts.

Each pre-token is merged with a priority queue of merge ranks over a doubly
linked list of symbols; queue entries made stale by an earlier merge are
skipped when they surface. Decoding concatenates the vocabulary's byte strings.

The vocabulary comes from a ``tokenizers`` JSON file with a byte-level BPE
model. The file is read once where the job is planned and broadcast: its size
is that of a vocabulary, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of ASCII alone, which most are; finds them in a quarter of the time.
ASCII_PRE_TOKEN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
#: Bytes of pre-tokens and their ids that a worker remembers in each of two parts.
REMEMBERED = 48 << 20
#: Longer pre-tokens are not remembered: they hardly ever come again.
LONGEST = 64


def pre_tokens(text: str) -> list[str]:
    return (ASCII_PRE_TOKEN if text.isascii() else PRE_TOKEN).findall(text)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Memory(dict):
    """Ids of the latest pre-tokens, packed as 32-bit integers.

    When it is full, its content moves to ``older``, replacing what was there;
    what is asked for again comes back, so frequent pre-tokens stay.
    """

    def __init__(self, encode_bytes):
        super().__init__()
        self._encode_bytes, self._older, self._room = encode_bytes, {}, REMEMBERED

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = np.array(self._encode_bytes(piece.encode("utf-8")), np.int32).tobytes()
        if len(piece) <= LONGEST:
            if self._room <= 0:
                self._older, self._room = dict(self), REMEMBERED
                self.clear()
            self[piece] = ids
            self._room -= 200 + 4 * len(piece) + len(ids)  # with the objects' own size
        return ids


class ByteBpe:
    """Encoder and decoder for one vocabulary file's content."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        if (model["type"], splitter["type"]) != ("BPE", "ByteLevel") or spec["normalizer"] \
                or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        alphabet = byte_alphabet()
        ids = model["vocab"]
        self.strings: list[bytes] = [b""] * (1 + max([*ids.values(),
                                                      *(t["id"] for t in spec["added_tokens"])]))
        for symbol, i in ids.items():
            if all(c in alphabet for c in symbol):
                self.strings[i] = bytes(alphabet[c] for c in symbol)
            else:
                self.strings[i] = symbol.encode("utf-8")
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, i in self.added.items():
            self.strings[i] = content.encode("utf-8")
        self._pieces = pa.array(self.strings, pa.large_binary())
        self._added_split = regex.compile(
            "(" + "|".join(regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")"
        ) if self.added else None
        self._of_byte = [0] * 256
        for symbol, byte in alphabet.items():
            self._of_byte[byte] = ids[symbol]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self._merged_into = [ids[a + b] for a, b in pairs]
        self._memory = _Memory(self.encode_bytes)

    def encode_bytes(self, piece: bytes) -> list[int]:
        """Merge one pre-token: lowest rank first, leftmost first among equals."""
        symbol = [self._of_byte[b] for b in piece]
        n = len(symbol)
        if n < 2:
            return symbol
        ranks, merged_into = self._ranks, self._merged_into
        queue = []  # rank and place of a merge in one number
        for i in range(n - 1):
            rank = ranks.get(symbol[i] << 32 | symbol[i + 1])
            if rank is not None:
                queue.append(rank * n + i)
        heapq.heapify(queue)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            j = after[i]
            if symbol[i] < 0 or j >= n or ranks.get(symbol[i] << 32 | symbol[j]) != rank:
                continue  # one of the two symbols has been merged since
            symbol[i], symbol[j] = merged_into[rank], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                rank = ranks.get(symbol[i] << 32 | symbol[k])
                if rank is not None:
                    heapq.heappush(queue, rank * n + i)
            h = before[i]
            if h >= 0:
                rank = ranks.get(symbol[h] << 32 | symbol[i])
                if rank is not None:
                    heapq.heappush(queue, rank * n + h)
        return [s for s in symbol if s >= 0]

    def encode_packed(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers."""
        remembered = self._memory.__getitem__
        if self._added_split is None or not any(t in text for t in self.added):
            return b"".join(map(remembered, pre_tokens(text)))
        return b"".join(
            np.int32(self.added[part]).tobytes() if part in self.added
            else b"".join(map(remembered, pre_tokens(part)))
            for part in self._added_split.split(text))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def count_piece(self, piece: str) -> int:
        return len(self._memory[piece]) // 4

    def count(self, text: str) -> int:
        """Tokens of a text without special tokens, whose strings are ordinary text here."""
        return len(b"".join(map(self._memory.__getitem__, pre_tokens(text)))) // 4

    def decode(self, ids: list[int]) -> str:
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def decode_all(self, rows: pa.ListArray) -> pa.Array:
        """Texts of many rows of ids at once: their strings, looked up and laid end to end."""
        pieces = self._pieces.take(rows.flatten())
        sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        ends = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1)[np.cumsum(np.append(0, sizes))]
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(rows), [None, pa.py_buffer(ends.tobytes()), pieces.buffers()[2]])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:  # some row is not valid UTF-8
            return pa.array([t.as_py().decode("utf-8", "replace") for t in texts], pa.large_string())


@lru_cache(maxsize=2)
def loaded(vocabulary_json: str) -> ByteBpe:
    return ByteBpe(vocabulary_json)


class BpeColumns:
    """Column functions for one vocabulary: ``encode`` and ``decode``."""

    def __init__(self, spark: SparkSession, vocabulary_path: str | Path):
        shared = spark.sparkContext.broadcast(Path(vocabulary_path).read_text(encoding="utf-8"))

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = loaded(shared.value)
            for texts in batches:
                packed = [bpe.encode_packed(t.as_py() or "") for t in texts]
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                yield pa.ListArray.from_arrays(
                    pa.array(ends), pa.Array.from_buffers(
                        pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))]))

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = loaded(shared.value)
            for rows in batches:
                yield bpe.decode_all(rows).cast(pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text; NULL and empty texts have none (an empty array)."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Text of token ids; invalid UTF-8 becomes U+FFFD, NULL ids an empty text."""
        return self._decode(ids)
