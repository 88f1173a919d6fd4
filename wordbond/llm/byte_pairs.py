"""Byte-level BPE by dynamic programming over prefixes.

The encoding of a prefix ends in exactly one token.  That token is found from
the last tokens of shorter prefixes, so a table of last tokens holds the
encodings of all prefixes at once.  Text can be appended without looking back,
and after an edit the table is mended only until it agrees with itself again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.sources.tables import documents

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How texts are split before encoding, as the rank files' description states it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces, and pairs of tokens, that a worker remembers; beyond it, what was not used again since last time is forgotten.
REMEMBERED = 250_000
# Longer pieces are rarely repeated and not remembered.
SHORT = 40
# Rows that a worker has in hand at a time.
ROWS = 500
NEVER = float("inf")  # the rank of pairs that are no token


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ranks, which are their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def stand_ins(pattern: str) -> dict[int, str]:
    """Characters that the two regular-expression libraries class differently, and one of the right class for each.

    Their Unicode versions differ, so a letter to one may be unassigned to the other.
    """
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = {bytes([b]): b for b in range(256)}
    out = {}
    for group, example in ((r"\p{L}", "a"), (r"\p{N}", "0")):
        if group in pattern:
            ours = set(regex.findall(group, every))
            codec = tiktoken.Encoding("class", pat_str=group, mergeable_ranks=single, special_tokens={})
            theirs = set(codec.decode(codec.encode_ordinary(every)))
            out.update({c: "" for c in ours - theirs} | {c: example for c in theirs - ours})
    return out


class Memory(dict):
    """Remembers the results of a function of one argument, within a bound."""

    def __init__(self, function, worth=lambda key: True):
        super().__init__()
        self.function, self.worth, self.older = function, worth, {}

    def __missing__(self, key):
        value = self.older.pop(key, None)
        if value is None:
            value = self.function(key)
        if self.worth(key):
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class Codec:
    """Encodes and decodes with one vocabulary.  It travels as its ranks and pattern; workers build the rest."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.__setstate__((ranks, pattern, stand_ins(pattern)))

    def __getstate__(self) -> tuple:
        return self.ranks, self.pattern, self.swaps

    def __setstate__(self, state: tuple) -> None:
        self.ranks, self.pattern, self.swaps = state
        self.longest = max(map(len, self.ranks))
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.pieces = regex.compile(self.pattern)
        self.history = Memory(self._merges)
        self.apart = Memory(lambda pair: self.stay(*pair))
        self.known = Memory(self.encode_piece, lambda piece: len(piece) <= SHORT)

    def _merges(self, token: bytes) -> list[tuple[float, bytes, bytes]] | None:
        """How a token is put together: before each merge, its rank and the outer parts; none if merges don't make the token.

        This is the definition of the encoding: the adjacent pair of lowest rank is joined first, the first of equal ones.
        """
        parts, out = [token[i:i + 1] for i in range(len(token))], []
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return None
            out.append((rank, parts[0], parts[-1]))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [*out, (NEVER, token, token)]

    def stay(self, left: bytes, right: bytes) -> bool:
        """Whether two adjacent tokens stay apart: no merge across their border is ever the next one."""
        before, after = self.history[left], self.history[right]
        if before is None or after is None:
            return False
        i = j = 0
        while True:
            (own, _, tail), (other, head, _) = before[i], after[j]
            across = self.ranks.get(tail + head, NEVER)
            if across < own and across <= other and across != NEVER:
                return False
            if own == other == NEVER:
                return True
            if own <= other:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        return Prefixes(self, piece.encode()).ids()

    def split(self, text: str, start: int = 0) -> Iterator[tuple[int, str]]:
        """The pieces from ``start`` on, each with its place."""
        shown = text if text.isascii() else text.translate(self.swaps)
        for found in self.pieces.finditer(shown, start):
            yield found.start(), text[found.start():found.end()]

    def encode(self, text: str) -> list[int]:
        if text.isascii() or self.swaps.keys().isdisjoint(map(ord, text)):
            pieces = self.pieces.findall(text)
        else:
            pieces = [piece for _, piece in self.split(text)]
        return [token for ids in map(self.known.__getitem__, pieces) for token in ids]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Prefixes:
    """The last token of every prefix of one piece of text.

    A token may end a prefix if the rest of the prefix ends in a token that it
    can follow, which means that the two, put together, are encoded as these
    two.  Merges inside one token never depend on what lies beyond its
    neighbours, so pairs that stay as they are make a valid whole.
    """

    def __init__(self, codec: Codec, data: bytes = b""):
        self.codec, self.data, self.last = codec, b"", []
        self.append(data)

    def append(self, data: bytes) -> None:
        self.data += data
        self._extend(len(self.data))

    def _extend(self, stop: int) -> None:
        """Find the last tokens of the next prefixes, up to ``stop`` bytes."""
        data, last, ranks, apart, longest = self.data, self.last, self.codec.ranks, self.codec.apart, self.codec.longest
        for end in range(len(last) + 1, stop + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = data[start:end]
                if token in ranks and (apart[last[start - 1], token] if start else self.codec.history[token]):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token for byte {data[end - 1]}")

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of bytes ``start`` to ``end``; returns how many prefixes were encoded again."""
        after, edge = self.last[end:], start + len(data)
        self.data = self.data[:start] + data + self.data[end:]
        del self.last[start:]
        agreed = 0  # prefixes in a row that end as they did before the edit
        while len(self.last) < len(self.data) and agreed < self.codec.longest:
            self._extend(len(self.last) + 1)
            place = len(self.last) - 1 - edge
            agreed = agreed + 1 if place >= 0 and self.last[-1] == after[place] else 0
        again = len(self.last) - start
        self.last += after[len(self.last) - edge:]
        return again

    def ids(self) -> tuple[int, ...]:
        """The encoding of the whole piece.  A piece that is a token is that token, even if no merges lead to it."""
        if self.data in self.codec.ranks:
            return (self.codec.ranks[self.data],)
        out, end = [], len(self.data)
        while end:
            out.append(self.codec.ranks[self.last[end - 1]])
            end -= len(self.last[end - 1])
        return tuple(reversed(out))


class EncodedText:
    """A text with its encoding, which edits change only around the place of the edit."""

    def __init__(self, codec: Codec, text: str = ""):
        self.codec, self.text = codec, text
        self.parts = [(at, piece, codec.known[piece]) for at, piece in codec.split(text)]

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> int:
        """Put ``new`` in place of characters ``start`` to ``end``; returns how many pieces were encoded again."""
        # The pattern looks at most one character past the one that follows a piece.
        kept = len(self.parts)
        while kept and self.parts[kept - 1][0] + len(self.parts[kept - 1][1]) + 2 > start:
            kept -= 1
        shift = len(new) - (end - start)
        later = {at + shift: i for i, (at, _, _) in enumerate(self.parts[kept:], kept) if at >= end}
        self.text = self.text[:start] + new + self.text[end:]
        restart = self.parts[kept - 1][0] + len(self.parts[kept - 1][1]) if kept else 0
        again, rest = [], []
        for at, piece in self.codec.split(self.text, restart):
            if at in later:  # from here on the text is split as before
                rest = [(place + shift, old, ids) for place, old, ids in self.parts[later[at]:]]
                break
            again.append((at, piece, self.codec.known[piece]))
        self.parts = self.parts[:kept] + again + rest
        return len(again)

    def ids(self) -> list[int]:
        return [token for _, _, ids in self.parts for token in ids]


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """The token ids of every text: doc_id and ids.

    ``docs`` has doc_id and text; other columns are ignored.  A null or empty
    text has no ids.  Rows are encoded one by one, so repeated rows and rows
    without a doc_id are returned like any other.  The time that a text takes
    grows in proportion to its length, also without any white space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)  # bounded by the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            found = [np.array(shared.value.encode(text.as_py() or ""), dtype=np.int32) for text in batch["text"]]
            ends = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, codec: Codec) -> DataFrame:
    """The bytes that the ids of every row stand for: doc_id, ids and data.  Null ids stand for no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value.tokens, pa.binary())
        for batch in few_rows(batches):
            lists = batch["ids"]
            data = tokens.take(lists.flatten())
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            places = np.frombuffer(data.buffers()[1], np.int32, len(data) + 1, data.offset * 4) if len(data) else np.zeros(1, np.int32)
            texts = pa.Array.from_buffers(pa.binary(), len(batch), [
                None, pa.py_buffer(places[ends].astype(np.int32)), data.buffers()[2] or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, texts], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and digest of every document's encoding, and the digest of what it decodes to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    codec = Codec(read_ranks(os.path.join(folder, RANKS_FILE)))
    texts = decode(encode(documents(spark, tables_dir), codec), codec)
    return texts.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
