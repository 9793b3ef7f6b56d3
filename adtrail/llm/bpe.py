"""Byte-level BPE as a streaming transducer, and the decoder that reverses it.

The encoder reads text from left to right and emits a token as soon as no
later text can change it.  How much text must be seen beyond a token is a
property of the merge list (``BytePairModel.lookahead``), so the state kept
while a long run of characters passes is bounded, whatever its length.  The
decoder turns tokens into bytes and bytes into text, holding back only the
bytes of an unfinished character.

Vocabularies are read from ``tokenizers`` JSON files of byte-level BPE models.
"""

from __future__ import annotations

import codecs
import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The public split of byte-level BPE into words, with the space before a word as part of it.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Stretches of text that end before white space or with the text: no word reaches across their ends.
STRETCHES = regex.compile(r"(?s).{0,65536}\S+|\s+\S*")
#: Remembered words with their tokens, about 150 bytes each; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_000_000
#: Longest word, in characters, that is remembered.
REMEMBERED_LENGTH = 64


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairModel:
    """Merges and vocabulary of one byte-level BPE tokenizer."""

    def __init__(self, merges: list[tuple[bytes, bytes]], ids: dict[bytes, int], special: dict[str, int]):
        """``merges`` in order of rank, ``ids`` of all tokens, ``special`` tokens found anywhere in a text."""
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.bytes_of = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in special.items()}
        self.pieces = pa.array(map(self.bytes_of.get, range(max(self.bytes_of) + 1)), pa.binary())
        self.special = special
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.lookahead = sufficient_lookahead(merges)
        self.words = _Words(self)

    @classmethod
    def from_file(cls, path: str) -> BytePairModel:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()
        raw = lambda token: bytes(symbols[c] for c in token)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        return cls([(raw(a), raw(b)) for a, b in pairs],
                   {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special}, special)

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a sequence of tokens in place, lowest rank first, from left to right."""
        rank, merged, last = self.rank.get, self.merged, len(self.merged)
        ranks = list(map(rank, zip(ids, ids[1:]), repeat(last)))
        while ranks and (best := min(ranks)) != last:
            at = ranks.index(best)
            ids[at] = merged[best]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((ids[at - 1], ids[at]), last)
            if at < len(ranks):
                ranks[at] = rank((ids[at], ids[at + 1]), last)
        return ids

    def encode_word(self, word: bytes) -> Iterator[int]:
        """Tokens of one word, each emitted once the lookahead has passed it."""
        step = max(REMEMBERED_LENGTH * 4, self.lookahead)
        start, end = 0, 0
        while end < len(word):
            end = min(len(word), end + step)
            tokens = self.merge([self.byte_ids[b] for b in word[start:end]])
            stable = end if end == len(word) else end - self.lookahead
            for token in tokens:
                if start + len(self.bytes_of[token]) > stable:
                    break
                start += len(self.bytes_of[token])
                yield token

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """Tokens of a text, block by block.  Special tokens written out in it become their own ids."""
        start = 0
        for found in self.special_pattern.finditer(text) if self.special_pattern else ():
            yield from self._encode_plain(text[start:found.start()])
            yield np.array([self.special[found.group()]], np.int32)
            start = found.end()
        yield from self._encode_plain(text[start:])

    def _encode_plain(self, text: str) -> Iterator[np.ndarray]:
        for stretch in STRETCHES.finditer(text):
            yield np.frombuffer(b"".join(map(self.words.__getitem__, WORDS.findall(stretch.group()))), np.int32)

    def decode(self, ids: np.ndarray, block: int = 65536) -> Iterator[str]:
        """Text of a token sequence, piece by piece; bytes that form no character become U+FFFD."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), block):
            pieces = self.pieces.take(pa.array(ids[start:start + block]))
            if pieces.null_count:
                raise ValueError("a token id is not in the vocabulary")
            _, ends, joined = pieces.buffers()
            yield characters.decode(joined[:np.frombuffer(ends, np.int32)[len(pieces)]] if joined else b"")
        yield characters.decode(b"", final=True)


class _Words(dict[str, bytes]):
    """Tokens by word, as the bytes of an int32 array; short words are remembered, long ones are encoded each time."""

    def __init__(self, model: BytePairModel):
        self.model = model

    def __missing__(self, word: str) -> bytes:
        raw = word.encode("utf-8")
        if len(word) > REMEMBERED_LENGTH:
            return np.fromiter(self.model.encode_word(raw), np.int32).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self.model.merge(list(map(self.model.byte_ids.__getitem__, raw)))
        self[word] = tokens = struct.pack(f"{len(ids)}i", *ids)
        return tokens


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes beyond a token after which no further text can change it.

    Text that follows can only take part in a merge with the token ``u`` at the
    border of what is settled; the border then moves left by ``len(u)``.  The
    next such merge ranks later, and its right part starts with that ``u``.  So
    the longest chain of merges linked in this way, measured by their left
    parts, bounds how far the border ever moves.
    """
    made: set[bytes] = set()
    reach: dict[bytes, int] = {}
    longest = 0
    for left, right in merges:
        if any(len(part) > 1 and part not in made for part in (left, right)):
            raise ValueError(f"the merge of {left!r} and {right!r} uses a token that no earlier merge makes")
        made.add(left + right)
        before = max(reach.get(right[:n], 0) for n in range(1, len(right) + 1))
        reach[left] = max(reach.get(left, 0), before + len(left))
        longest = max(longest, reach[left])
    return longest


@lru_cache(maxsize=4)
def load_model(path: str) -> BytePairModel:
    """The model of a tokenizer file, read once in each Python process."""
    return BytePairModel.from_file(path)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids of a text column as array<int>; null and empty texts have none."""
    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        model = load_model(tokenizer_file)
        rows = [np.concatenate([np.empty(0, np.int32), *model.encode(t.as_py() or "")]) for t in texts]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *rows]))
    return tokens(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of a column of token ids, special tokens written out; null without ids to read."""
    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        model = load_model(tokenizer_file)
        return pa.array([None if not r.is_valid else "".join(model.decode(r.values.to_numpy(zero_copy_only=False)))
                         for r in rows], pa.string())
    return text(ids)
