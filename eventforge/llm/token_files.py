"""Tokenized corpora as flat binary files that a trainer can memory-map.

The documents are range-partitioned and sorted by id, and each task writes one
shard of three flat little-endian files:

* ``.ids``: token ids of all its documents end to end, as 16-bit unsigned
  integers when the vocabulary fits and 32-bit ones when it doesn't;
* ``.off``: 64-bit offsets, one more than there are documents; document ``i``
  is ``ids[off[i]:off[i + 1]]``;
* ``.doc``: the documents' 64-bit ids.

A shard's files carry a name of their own for every attempt, and only the
manifest (one row per shard, returned by the tasks that succeeded) says which
files count, so a retried or speculative task never mixes its output with
another's.  A shard's position in the whole corpus is the prefix sum of the
manifest's token counts.

NULL texts are empty documents, which consist of the end id alone.  A NULL
document id is stored as the least 64-bit integer.  Rows that repeat an id are
written once each, side by side.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventforge.llm.common import partitions, ship, stored, worker_state
from eventforge.sources import storage

NO_ID = -(1 << 63)
MANIFEST = "shard int, docs long, tokens long, width int, path string"
#: Distinct pieces that a worker process keeps, about 200 bytes each.
CACHED_WORDS = 1_000_000
OUT_ROWS = 20_000


class WordEncoder:
    """Token ids of texts, with those of words seen before kept at hand.

    Tokenizers that drop white space and never merge across it give a text
    the ids of its space-separated pieces in turn, so each distinct piece
    needs encoding only once.  Others, told by a sample text, encode whole texts.
    """

    SAMPLE = "Two words,  3 gaps\nand\ta line's end. \n"

    def __init__(self, path: str):
        import os

        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.by_word = True
        self.by_word = self.encode(self.SAMPLE) == self._whole(self.SAMPLE)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._whole(text)
        pieces = text.replace("\n", " ").split(" ")
        new = list(set(pieces).difference(self.known))
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {}
            new = list(set(pieces))
        if new:
            for piece, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
                self.known[piece] = np.array(e.ids, self.dtype).tobytes()
        return b"".join(map(self.known.__getitem__, pieces))


def _open(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def _read(uri: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped where the folder is mounted,
    read through Arrow's file systems where it isn't."""
    from pyarrow import fs

    files, path = _open(uri)
    if isinstance(files, fs.LocalFileSystem):
        import os

        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.empty(0, dtype)
    with files.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)


def write(docs: DataFrame, tokenizer: str, folder: str, end_id: int, id_col: str = "doc_id",
          text_col: str = "text", shards: int | None = None) -> DataFrame:
    """Encode every document, append ``end_id`` to it and write the shards
    under ``folder`` in ascending id order.  Returns the stored manifest."""
    ship()
    spark = docs.sparkSession
    n = shards or partitions(spark)
    storage.mkdirs(spark, folder)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = worker_state(f"encoder_{zlib.crc32(tokenizer.encode())}", lambda: WordEncoder(tokenizer))
        end, width = np.array([end_id], encoder.dtype).tobytes(), encoder.dtype.itemsize
        number = TaskContext.get().partitionId()
        base = f"{folder}/{number:06d}-{uuid.uuid4().hex[:12]}"
        files, path = _open(base)
        ids, sizes, out = [], [0], None
        for batch in batches:
            out = out or files.open_output_stream(path + ".ids")
            ids.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8"))
            for text in batch.column(1):
                got = encoder.encode(text.as_py() or "") + end
                out.write(got)
                sizes.append(len(got) // width)
        if out:
            out.close()
            offsets = np.cumsum(sizes, dtype="<i8")
            for suffix, values in ((".off", offsets), (".doc", np.concatenate(ids))):
                with files.open_output_stream(path + suffix) as f:
                    f.write(values.tobytes())
            yield pa.RecordBatch.from_pylist(
                [{"shard": number, "docs": len(sizes) - 1, "tokens": int(offsets[-1]), "width": width, "path": base}],
                pa.schema([("shard", pa.int32()), ("docs", pa.int64()), ("tokens", pa.int64()),
                           ("width", pa.int32()), ("path", pa.string())]))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ranged = rows.repartitionByRange(n, "id").sortWithinPartitions("id", "text")
    return stored(ranged.mapInArrow(shard, MANIFEST), "token-manifest")


def with_bases(manifest: DataFrame) -> DataFrame:
    """Add ``base``: the tokens in all earlier shards.  One row per shard."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read(manifest: DataFrame) -> DataFrame:
    """Read the shards back: per document its id, where it starts in the
    corpus, its number of ids and their CRC-32 as 32-bit little-endian integers."""
    ship()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            ids = _read(row["path"] + ".ids", f"<u{row['width']}")
            off, doc = _read(row["path"] + ".off", "<i8"), _read(row["path"] + ".doc", "<i8")
            for i in range(0, len(doc), OUT_ROWS):
                at = off[i:i + OUT_ROWS + 1]
                crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(at[:-1], at[1:], strict=True)]
                names = doc[i:i + OUT_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, mask=names == NO_ID), pa.array(at[:-1] + row["base"]),
                     pa.array(np.diff(at)), pa.array(crc, pa.int64())], schema=schema)

    spark = manifest.sparkSession
    placed = with_bases(manifest).repartitionById(partitions(spark), F.col("shard"))
    return placed.mapInArrow(load, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_folder(spark: SparkSession) -> str:
    """A new folder for one run's shards, as a URI that every worker can open."""
    path = storage.run_folder(spark, "token-files")
    return path if "://" in path or path.startswith("file:") else f"file://{path}"
