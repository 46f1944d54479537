"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are cut into pieces: words with their leading space, numbers, punctuation, white space.  Pieces met
before are looked up by a 64-bit hash; the new ones of a batch are encoded together: the symbols of all of
them lie in one flat array, and each round merges the lowest-ranked pair of every piece at once.  Pairs are
found by binary search in a sorted array of pair keys.  No step handles texts or tokens one at a time.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from skyledger.llm import textbytes

#: Bytes of text encoded at once, and pieces that a worker remembers from task to task.
BLOCK_BYTES, REMEMBERED = 1 << 20, 1_000_000
#: English endings that stand as pieces of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_NONE = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: visible Latin-1 characters stand for
    themselves, the other bytes, in order, for the characters from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


@dataclass
class Vocabulary:
    """Tokens as bytes by id, ids of single bytes, and merges sorted by pair key (left id, right id)."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file of a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = dict(content["model"]["vocab"])
        special = {x["content"]: x["id"] for x in content["added_tokens"]}
        letters = _byte_letters()
        byte_of = {letter: bytes([b]) for b, letter in enumerate(letters)}
        tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
        for token, i in ids.items():
            tokens[i] = b"".join(byte_of[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        pairs = [x if isinstance(x, list) else x.split(" ") for x in content["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        return cls(tokens, np.array([ids[x] for x in letters], dtype=np.int64), keys[order], order.astype(np.int64),
                   merged[order], special)

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces, given as their bytes in a row and their lengths: all token ids in a row, and how many
        each piece has."""
        symbols = self.byte_ids[data]
        owner = np.repeat(np.arange(len(lengths)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols) > 1:
            pair = symbols[:-1] << 32 | symbols[1:]
            spot = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[spot] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.ranks[spot], _NONE), _NONE)
            heads = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(owner))))
            open_ = lowest < _NONE
            if not open_.all():
                done.append((owner[~open_], symbols[~open_]))
            at = np.flatnonzero((rank == lowest) & open_)
            if not len(at):
                symbols = symbols[:0]
                break
            # Of pairs that overlap, as in a run of one letter, every second merges.
            run = np.cumsum(np.concatenate(([True], np.diff(at) > 1)))
            first = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
            at = at[(np.arange(len(at)) - first[run - 1]) % 2 == 0]
            symbols = symbols.copy()
            symbols[at] = self.merged[spot[at]]
            open_[at + 1] = False
            symbols, owner = symbols[open_], owner[open_]
        if len(symbols):
            done.append((owner, symbols))
        owner, symbols = (np.concatenate(x) for x in zip(*done)) if done else (owner, symbols)
        order = np.argsort(owner, kind="stable")
        return symbols[order], np.bincount(owner, minlength=len(lengths))


def _classes() -> np.ndarray:
    """For each code point: 0 other, 1 letter, 2 number, 3 white space."""
    kinds = np.zeros(0x110000, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((1, r"\p{L}"), (2, r"\p{N}"), (3, r"\s")):
        kinds[np.frombuffer("".join(regex.findall(pattern, every)).encode("utf-32-le"), dtype=np.uint32)] = kind
    return kinds


class Encoder:
    """Encodes blocks of texts and remembers their pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._kinds = _classes()
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._starts = self._counts = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.int32)

    def cut(self, data: np.ndarray, bounds: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """First bytes of all pieces.  No piece crosses ``bounds``; the stretches that begin at ``whole`` stay in
        one piece."""
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        kind = self._kinds[points]
        edges = np.searchsorted(at, bounds)
        head = np.zeros(len(points) + 1, dtype=bool)
        head[edges] = True
        starts = head.copy()
        starts[1:-1] |= kind[1:] != kind[:-1]
        # The last of several white spaces before other text stands apart; a plain space joins what follows.
        last = np.flatnonzero((kind[:-1] == 3) & (kind[1:] != 3) & ~head[1:-1])
        starts[last] = True
        joined = last[points[last] == 0x20] + 1
        starts[joined] = False
        # An apostrophe that begins a piece takes an ending with it.
        marks = np.flatnonzero((points == 0x27) & starts[:-1])
        free = np.append(points, np.zeros(2, np.uint32))
        following = np.cumsum(head)
        for ending in ENDINGS:
            found = marks[np.all([free[marks + 1 + i] == ord(c) for i, c in enumerate(ending)], axis=0)]
            found = found[following[np.minimum(found + len(ending), len(points) - 1)] == following[found]]
            starts[found + 1] = False
            starts[found + 1 + len(ending)] = True
        if len(whole):
            for first, end in zip(np.searchsorted(at, whole), edges[np.searchsorted(bounds, whole, side="right")]):
                starts[first + 1:end] = False
        return at[np.flatnonzero(starts[:-1])]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a block of texts in a row, and where each text's begin and end among them."""
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(bounds), dtype=np.int64)
        edges, whole, raw = [bounds], [], None
        for name in self.vocabulary.special:
            raw = data.tobytes() if raw is None else raw
            spot = raw.find(token := name.encode())
            while spot >= 0:
                if spot + len(token) <= bounds[np.searchsorted(bounds, spot, side="right")]:
                    whole.append(spot)
                    edges.append(np.array([spot, spot + len(token)]))
                spot = raw.find(token, spot + len(token))
        starts = self.cut(data, np.unique(np.concatenate(edges)), np.sort(np.array(whole, dtype=np.int64)))
        ends = np.append(starts[1:], len(data))
        hashes = textbytes.Block(data, bounds, fold_case=False).hashes(starts, ends)
        own, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(data, own, starts[first], ends[first])
        spot = np.searchsorted(self._hashes, own)[back]
        counts = self._counts[spot]
        total = np.concatenate(([0], np.cumsum(counts)))
        ids = self._ids[np.repeat(self._starts[spot] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, bounds)]

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self._hashes) > REMEMBERED:
            self._forget()
        if len(self._hashes):
            spot = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
            new = self._hashes[spot] != hashes
            hashes, starts, ends = hashes[new], starts[new], ends[new]
        if not len(hashes):
            return
        lengths = ends - starts
        total = np.concatenate(([0], np.cumsum(lengths)))
        flat = data[np.repeat(starts - total[:-1], lengths) + np.arange(total[-1])]
        ids, counts = self.vocabulary.merge(flat, lengths)
        firsts = np.concatenate(([0], np.cumsum(counts)))[:-1] + len(self._ids)
        for name, i in self.vocabulary.special.items():
            token = name.encode()
            for k in np.flatnonzero(lengths == len(token)):
                if flat[total[k]:total[k + 1]].tobytes() == token:
                    ids[firsts[k] - len(self._ids)], counts[k] = i, 1
        self._ids = np.concatenate((self._ids, ids.astype(np.int32)))
        order = np.argsort(merged := np.concatenate((self._hashes, hashes)), kind="stable")
        self._hashes = merged[order]
        self._starts = np.concatenate((self._starts, firsts))[order]
        self._counts = np.concatenate((self._counts, counts))[order]


_encoders: dict[int, Encoder] = {}


def encoder(vocabulary: Vocabulary) -> Encoder:
    """This process's encoder for a vocabulary, with the pieces that earlier tasks have met."""
    key = hash((vocabulary.keys.tobytes(), vocabulary.merged.tobytes(), *vocabulary.special))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def encode(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text", into: str = "token_ids") -> DataFrame:
    """Replace each row's whole text by its token ids.  Null and empty texts have none; names of special tokens
    in a text become those tokens."""
    names = [x for x in docs.columns if x not in (text_column, into)]

    def run(batches):
        own = encoder(vocabulary)
        for batch in batches:
            texts = batch.column(text_column).fill_null("")
            for first, end, data, bounds in textbytes.blocks(texts, BLOCK_BYTES):
                ids, offsets = own.encode(data, bounds)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                rest = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*(rest.column(x) for x in names), lists], names=[*names, into])

    fields = [docs.schema[x] for x in names]
    return docs.select(*names, text_column).mapInArrow(
        run, T.StructType([*fields, T.StructField(into, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids", into: str = "text") -> DataFrame:
    """Add the text that each row's token ids stand for, special tokens by name; null ids give an empty text.
    Bytes that are no valid UTF-8 become replacement characters."""
    kept = encoded.drop(into)

    def run(batches):
        lengths = np.array([len(x) for x in vocabulary.tokens], dtype=np.int64)
        starts = np.concatenate(([0], np.cumsum(lengths)))[:-1]
        letters = np.frombuffer(b"".join(vocabulary.tokens), dtype=np.uint8)
        for batch in batches:
            lists = batch.column(ids_column)
            for first in range(0, max(1, batch.num_rows), 200):
                part = lists.slice(first, 200)
                ids = part.flatten().to_numpy(zero_copy_only=False)
                cuts = np.concatenate(([0], np.cumsum(part.value_lengths().fill_null(0).to_numpy()))).astype(np.int64)
                total = np.concatenate(([0], np.cumsum(lengths[ids])))
                flat = letters[np.repeat(starts[ids] - total[:-1], lengths[ids]) + np.arange(total[-1])].tobytes()
                cuts = total[cuts].tolist()
                texts = [flat[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]
                rest = batch.slice(first, 200)
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string())], names=[*rest.schema.names, into])

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(into, T.StringType())]))
