"""Byte-level BPE by replaying the merges over all distinct words at once.

The words of many documents are laid out as one chain of byte symbols. An inverted index lists,
for every merge, the positions where its pair stands. Merges are taken in rank order; each is
applied at all its positions, and only the pairs next to them are looked up again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaflow.llm.batches import map_batches, slices
from mediaflow.llm.words import WordCache, id_lists
from mediaflow.sources.tables import table_path

# The published split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


ID_BITS = 24
END, MERGED = -1, -2  # symbols that close a piece, and that went into the one before


class MergeReplay:
    """Encodes by one rank table: lines of a base64 token and its id."""

    def __init__(self, ranks: bytes):
        self.ranks = {token: rank for rank, token in token_bytes(ranks).items()}
        self.first = np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)
        pairs = sorted(
            (self.ranks[token[:i]] << ID_BITS | self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        )
        self.pairs, self.merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        # The earliest merge that an id takes part in. Only an id that comes after it can open a
        # merge that should have come first.
        self.earliest = np.full(max(self.ranks.values()) + 1, len(self.ranks) + 1, np.int64)
        for ids in (self.pairs >> ID_BITS, self.pairs & ((1 << ID_BITS) - 1)):
            np.minimum.at(self.earliest, ids, self.merged)
        self.split = regex.compile(PATTERN).findall
        self.words = WordCache(self._encode_words, remembered=100_000, group=6_000_000)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        parts = [self.split(word) for word in words]
        pieces = list({part for found in parts for part in found})
        encoded = dict(zip(pieces, self.replay([p.encode("utf-8", "surrogatepass") for p in pieces]), strict=True))
        return [b"".join([encoded[part] for part in found]) for found in parts]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each pair of symbols, -1 for none."""
        keys = left.astype(np.int64) << ID_BITS | right
        at = np.minimum(np.searchsorted(self.pairs, keys), self.pairs.size - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def replay(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as little-endian 32-bit integers; pieces never merge with another."""
        whole = [self.ranks.get(piece) for piece in pieces]
        parts = [piece for piece, rank in zip(pieces, whole, strict=True) if rank is None]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        starts = np.concatenate([[0], np.cumsum(sizes + 1)]) + 1  # one END before the first piece
        symbols = np.full(starts[-1], END, np.int32)
        data = np.frombuffer(b"".join(parts), np.uint8)
        symbols[np.arange(1, data.size + 1) + np.repeat(np.arange(len(parts)), sizes)] = self.first[data]
        self._merge(symbols, starts)
        kept = symbols >= 0
        ends = (np.cumsum(kept) * 4)[starts - 1].tolist()
        ids = symbols[kept].astype("<i4").tobytes()
        merged = iter(zip(ends, ends[1:]))
        return [
            ids[slice(*next(merged))] if rank is None else rank.to_bytes(4, "little") for rank in whole
        ]

    def _merge(self, symbols: np.ndarray, starts: np.ndarray) -> None:
        """Apply every merge to the chain of symbols, in place."""
        after, before = np.arange(1, symbols.size + 1), np.arange(-1, symbols.size - 1)
        pair = np.append(self._ranks_of(symbols[:-1], symbols[1:]), -1)  # merge of a symbol with the next
        index: dict[int, list[np.ndarray]] = {}  # merge to the positions of its pair
        queue: list[int] = []

        def note(places: np.ndarray) -> None:
            places = places[pair[places] >= 0]
            places = places[np.argsort(pair[places], kind="stable")]
            ranks = pair[places]
            cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), ranks.size]
            for begin, end in pairwise(cuts):
                if begin < end:
                    rank = int(ranks[begin])
                    if rank not in index:
                        index[rank] = []
                        heappush(queue, rank)
                    index[rank].append(places[begin:end])

        note(np.arange(symbols.size))
        while queue:
            rank = heappop(queue)
            places = np.sort(np.concatenate(index.pop(rank)))
            fresh = np.append(True, places[1:] != places[:-1])
            places = places[fresh & (pair[places] == rank)]  # others have lost a neighbour since
            if self.earliest[rank] < rank:  # may open an earlier merge: one place a piece at a time
                taken = np.unique(np.searchsorted(starts, places, "right"), return_index=True)[1]
                note(np.delete(places, taken))
                places = places[taken]
            elif places.size > 1:  # of places that overlap, like aaa, every second one merges
                number = np.arange(places.size)
                chain = np.append(True, after[places[:-1]] != places[1:])
                places = places[(number - np.maximum.accumulate(np.where(chain, number, 0))) % 2 == 0]
            gone = after[places]
            following = after[gone]
            symbols[places], symbols[gone], pair[gone] = rank, MERGED, -1
            after[places], before[following] = following, places
            previous = before[places]
            pair[places] = self._ranks_of(symbols[places], symbols[following])
            pair[previous] = self._ranks_of(symbols[previous], symbols[places])
            note(np.concatenate([places, previous]))


@lru_cache(maxsize=2)
def replayer(ranks: bytes) -> MergeReplay:
    """One encoder, with its cache of words, for all tasks of a worker."""
    return MergeReplay(ranks)


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> dict[int, bytes]:
    """The bytes of each id; all that decoding needs."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, ids)`` for each row of ``docs(doc_id, text)``, without special tokens.

    A null or empty text has no ids. Rows keep their partitions; other columns are ignored.
    """

    def start():
        words = replayer(ranks).words
        return lambda doc_ids, texts: (pa.array(doc_ids, pa.int64()), id_lists(words.ids(texts)))

    return map_batches(docs.select("doc_id", "text"), start, "doc_id long, ids array<int>")


def decoded_bytes(ids: pa.ListArray, tokens: dict[int, bytes]) -> pa.BinaryArray:
    """The bytes that each list of ids stands for; a null list gives none."""
    token = tokens.__getitem__
    return pa.array([b"".join(map(token, one.values.to_numpy().tolist() if one.is_valid else ())) for one in ids], pa.binary())


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, ids, decoded)``: the bytes that each row's ids stand for; null ids give none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            doc_ids, ids = batch.columns
            columns = [doc_ids, ids, decoded_bytes(ids, token_bytes(ranks))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """The rows of ``decode(encode(docs, ranks), ranks)``, with one Python worker a task, not two."""

    def start():
        words, tokens = replayer(ranks).words, token_bytes(ranks)

        def both(doc_ids, texts):
            ids = id_lists(words.ids(texts))
            return pa.array(doc_ids, pa.int64()), ids, decoded_bytes(ids, tokens)

        return both

    return map_batches(docs.select("doc_id", "text"), start, "doc_id long, ids array<int>, decoded binary")


def read_ranks(tokenizers: str | None = None) -> bytes:
    """The multilingual rank file of a tokenizer folder (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token count and digests of ids and decoded bytes of each document."""
    return encode_and_decode(docs, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give the digests of both."""
    return token_digests(spark.read.parquet(table_path(data_dir, "documents")), read_ranks())
