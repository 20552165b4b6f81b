"""Token ids in compressed binary files, in document order.

A file holds blocks of ``BLOCK`` ids. The 32-bit ids of a block are transposed into byte planes
(all lowest bytes, then all second bytes, and so on), and each plane is compressed by itself:
high bytes are nearly constant and shrink to almost nothing. After the blocks come a document
table (doc_ids and token counts), the block index (where each plane starts), and a footer.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mediaflow.llm.words import WordCache
from mediaflow.session import new_run_dir
from mediaflow.sources.tables import table_path

MAGIC = b"IDPLANE1"
BLOCK = 1 << 16  # ids in a block
WIDTH = 4  # bytes of an id, and planes of a block
END_ID = 2
RUN = 100  # words encoded as one text


class TokenFile(NamedTuple):
    path: str
    start: int  # ids in all files before this one


class PlaneWriter:
    """Writes ids of successive documents to one file."""

    def __init__(self, file: BinaryIO):
        self.file, self.at = file, 0
        self.waiting: list[bytes] = []  # ids that do not fill a block yet
        self.size = 0
        self.index: list[int] = []
        self.docs: list[tuple[int | None, int]] = []
        self._write(MAGIC)

    def _write(self, data: bytes) -> None:
        self.file.write(data)
        self.at += len(data)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append one document's ids, given as little-endian 32-bit integers."""
        self.docs.append((doc_id, len(ids) // WIDTH))
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= BLOCK * WIDTH:
            data = b"".join(self.waiting)
            whole = len(data) - len(data) % (BLOCK * WIDTH)
            for start in range(0, whole, BLOCK * WIDTH):
                self._block(data[start : start + BLOCK * WIDTH])
            self.waiting, self.size = [data[whole:]], len(data) - whole

    def _block(self, ids: bytes) -> None:
        planes = np.frombuffer(ids, np.uint8).reshape(-1, WIDTH).T
        for plane in planes:
            self.index.append(self.at)
            self._write(zstandard.compress(np.ascontiguousarray(plane), 3))

    def close(self) -> int:
        """Write what is left, the tables and the footer; gives the number of ids."""
        if self.size:
            self._block(b"".join(self.waiting))
        table = np.array([(doc is not None, doc or 0, n) for doc, n in self.docs], "<i8").reshape(-1, 3)
        tail = [zstandard.compress(table.tobytes()), np.array([*self.index, self.at], "<i8").tobytes()]
        for part in tail:
            self._write(part)
        self._write(np.array([len(part) for part in tail], "<i8").tobytes() + MAGIC)
        return int(table[:, 2].sum())


class PlaneReader:
    """Reads a file back; any block can be read without the others."""

    def __init__(self, file):
        self.file = file
        size = file.seek(0, 2)
        table, index = np.frombuffer(self._read(size - 24, 16), "<i8")
        if self._read(0, 8) != MAGIC or self._read(size - 8, 8) != MAGIC:
            raise ValueError("not a token file, or an unfinished one")
        self.index = np.frombuffer(self._read(size - 24 - index, index), "<i8")
        docs = zstandard.decompress(self._read(size - 24 - index - table, table))
        self.docs = np.frombuffer(docs, "<i8").reshape(-1, 3)

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(int(at))
        return self.file.read(int(size))

    def block(self, number: int) -> bytes:
        """The ids of one block, as little-endian 32-bit integers."""
        bounds = self.index[number * WIDTH : number * WIDTH + WIDTH + 1]
        data = self._read(bounds[0], bounds[-1] - bounds[0])
        planes = [zstandard.decompress(data[a:b]) for a, b in zip(bounds - bounds[0], bounds[1:] - bounds[0])]
        return np.array([np.frombuffer(plane, np.uint8) for plane in planes]).T.tobytes()

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """``(doc_id, ids before it in the file, ids)`` of each document, in file order."""
        data, number, start = b"", 0, 0
        for known, doc_id, count in self.docs.tolist():
            parts, missing = [data], count * WIDTH - len(data)
            while missing > 0:
                parts.append(self.block(number))
                missing -= len(parts[-1])
                number += 1
            data = b"".join(parts)
            yield doc_id if known else None, start, data[: count * WIDTH]
            data, start = data[count * WIDTH :], start + count


class LibraryEncoder:
    """Encodes distinct words with the tokenizers library."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.length = np.zeros(max(vocabulary.values()) + 1, np.int64)  # each character stands for a byte
        for token, number in vocabulary.items():
            self.length[number] = len(token)
        self.words = WordCache(self._encode)

    def _encode(self, words: list[str]) -> list[bytes]:
        """Words that start with a space are encoded in runs, as short texts, and the ids cut at their ends."""
        inner = [word for word in words if word[:1] == " " and not word[1:2].isspace() and len(word) > 1]
        runs = ["".join(inner[at : at + RUN]) for at in range(0, len(inner), RUN)]
        encoded = self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)  # fast: without offsets
        ids = np.array([number for run in encoded for number in run.ids], "<u4")
        ends = np.cumsum([len(word.encode("utf-8", "surrogatepass")) for word in inner])
        cuts = [0, *np.searchsorted(np.cumsum(self.length[ids]), ends, "right").tolist()]
        found = {word: ids[a:b].tobytes() for word, a, b in zip(inner, cuts, cuts[1:])}
        others = [word for word in words if word not in found]
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        found.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(others, encoded, strict=True))
        return [found[word] for word in words]


@lru_cache(maxsize=2)
def library_encoder(tokenizer: str) -> LibraryEncoder:
    """One tokenizer, with its cache of words, for all tasks of a worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return LibraryEncoder(tokenizer)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> list[TokenFile]:
    """Encode ``docs(doc_id, text)`` into files under ``folder``, ascending by doc_id.

    ``tokenizer`` is the JSON of a byte-level tokenizer; ``end_id`` closes every document. Null
    ids come first, equal ones are ordered by text, and a null text counts as empty. ``folder``
    is a URI that all executors reach. Every attempt of a task writes a file of its own name, and
    the list names the file of the attempt that succeeded, so retries leave no double rows.
    """
    pyarrow.fs.FileSystem.from_uri(folder)[0].create_dir(pyarrow.fs.FileSystem.from_uri(folder)[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, writer = library_encoder(tokenizer).words, None
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        name, end, file = f"{uuid.uuid4().hex}.ids", np.array([end_id], "<u4").tobytes(), None
        for batch in batches:
            if batch.num_rows and writer is None:
                part, file = batch.column("part")[0].as_py(), store.open_output_stream(f"{base}/{name}")
                writer = PlaneWriter(file)
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for doc_id, ids in zip(doc_ids, words.ids(texts), strict=True):
                writer.add(doc_id, ids + end)
        if writer:
            count = writer.close()
            file.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"], "ids": [count]})

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", "text", F.spark_partition_id().cast("long").alias("part"))
    )
    files, start = [], 0
    for _, path, count in sorted(ordered.mapInArrow(run, "part long, path string, ids long").collect()):
        files.append(TokenFile(path, start))
        start += count
    return files


def read_token_files(spark: SparkSession, files: list[TokenFile]) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the files, one task per file.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = pyarrow.fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    rows, size = [], 0
                    for doc_id, start, ids in PlaneReader(file).documents():
                        rows.append((doc_id, first + start, ids))
                        size += len(ids)
                        if size > 1 << 24:
                            yield _batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows)

    table = spark.createDataFrame(files, "path string, start long").repartition(max(len(files), 1), "path")
    return table.mapInArrow(run, "doc_id long, start long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.binary())
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files, read them back and describe each document."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    files = write_token_files(docs, tokenizer, new_run_dir(spark, "tokens"))
    return read_token_files(spark, files).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / WIDTH).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
