"""Token ids on disk as directly addressable codes.

An id is split into 8-bit chunks.  Level 0 holds the lowest chunk of every id, level 1 the
next chunk of those ids that have one, and so on.  A bitmap per level marks the ids that
continue, and a rank directory counts the marks before every 512th, so the place of any
id's next chunk is known at once: one token, or a range, is read without decoding others.

File: ``DAC1``, the header's length (4 bytes), a JSON header, then the arrays it lists as
(name, type, length), each starting at a multiple of 8 bytes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.arrow import portable, record_batch
from shoplens.llm.files import create, new_file, one_task_each, open_stream, stored
from shoplens.llm.tokens import text_encoder
from shoplens.session import job_dir

MAGIC = b"DAC1"
RANK_STEP = 512


def split_levels(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The chunks, continuation bitmap and rank directory of every level."""
    arrays, level, rest = {}, 0, np.asarray(ids, "<u4")
    while level == 0 or len(rest):
        more = rest > 255
        padded = np.zeros(-(-len(rest) // RANK_STEP) * RANK_STEP, bool)
        padded[:len(rest)] = more
        ones = padded.reshape(-1, RANK_STEP).sum(1)
        arrays |= {f"chunks{level}": rest.astype("u1"),
                   f"marks{level}": np.packbits(padded, bitorder="little"),
                   f"ranks{level}": np.concatenate([[0], np.cumsum(ones)]).astype("<u8")}
        rest, level = rest[more] >> 8, level + 1
    return arrays


class TokenFile:
    """Documents and their ids in one file; ids are read by position."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token file")
        at = 8 + int.from_bytes(data[4:8], "little")
        header = json.loads(data[8:at])
        self.null_ids = header["null_ids"]      # documents without an id come first
        self.arrays = {}
        for name, kind, length in header["arrays"]:
            at += -at % 8
            self.arrays[name] = np.frombuffer(data, kind, length, at)
            at += self.arrays[name].nbytes
        self.doc_ids, self.starts = self.arrays["doc_ids"], self.arrays["starts"]

    @staticmethod
    def pack(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
        arrays = {"doc_ids": np.array([d or 0 for d in doc_ids], "<i8"),
                  "starts": np.concatenate([[0], np.cumsum(lengths)]).astype("<i8"),
                  **split_levels(ids)}
        header = json.dumps({"null_ids": doc_ids.count(None),
                             "arrays": [(n, a.dtype.str, len(a)) for n, a in arrays.items()]})
        out = bytearray(MAGIC + len(header).to_bytes(4, "little") + header.encode())
        for a in arrays.values():
            out += bytes(-len(out) % 8) + a.tobytes()
        return bytes(out)

    def __len__(self) -> int:
        return int(self.starts[-1])

    def _rank(self, level: int, position: int) -> int:
        """Ids before ``position`` that continue on the next level."""
        block = position // RANK_STEP
        marks = self.arrays[f"marks{level}"][block * RANK_STEP // 8:-(-position // 8)]
        bits = np.unpackbits(marks, bitorder="little", count=position - block * RANK_STEP)
        return int(self.arrays[f"ranks{level}"][block]) + int(bits.sum())

    def ids(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """The ids at positions ``start`` to ``stop``, without reading any others."""
        out = self.arrays[f"chunks{level}"][start:stop].astype("<u4")
        first, last = self._rank(level, start), self._rank(level, stop)
        if last > first:
            skip = start % 8
            marks = np.unpackbits(self.arrays[f"marks{level}"][start // 8:-(-stop // 8)],
                                  bitorder="little")[skip:skip + len(out)].astype(bool)
            out[marks] |= self.ids(first, last, level + 1) << 8
        return out

    def __getitem__(self, position: int) -> int:
        return int(self.ids(position, position + 1)[0])


FILES = T.StructType([T.StructField("path", T.StringType()), T.StructField("part", T.LongType()),
                      T.StructField("n_docs", T.LongType()), T.StructField("n_tokens", T.LongType())])
TOKENS = T.StructType([T.StructField(n, T.LongType()) for n in ("doc_id", "start", "n_tokens")]
                      + [T.StructField("token_bytes", T.BinaryType())])


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", file_tokens: int = 4_000_000) -> DataFrame:
    """Write all texts' ids in ascending id order; list the files with their first position.

    Null and empty texts hold ``end_id`` alone.  Documents without an id come first;
    repeated ids stay separate documents, in text order.  Files go to a new folder below
    the session's shared folder and hold about ``file_tokens`` ids each.  The list has
    one row per file: path, part, n_docs, n_tokens, first_token.
    """
    folder = job_dir(docs.sparkSession, "token_files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        keys, parts, part = [], [], 0

        def write():
            nonlocal keys, parts, part
            path = new_file(folder, ".dac")
            lengths = list(map(len, parts))
            with create(path) as out:
                out.write(TokenFile.pack(keys, lengths, np.concatenate(parts)))
            done = record_batch(FILES, [[path], [(first_part << 32) + part], [len(keys)],
                                        [sum(lengths)]])
            keys, parts, part = [], [], part + 1
            return done

        from pyspark import TaskContext
        first_part, waiting = TaskContext.get().partitionId(), 0
        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                keys.append(key)
                parts.append(encoder.encode(text, end_id))
                waiting += len(parts[-1])
                if waiting >= file_tokens:
                    yield write()
                    waiting = 0
        if keys:
            yield write()

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = stored(ordered.mapInArrow(portable(run), FILES), "token_file_lists")
    # One row per file: ordering them all in one place is cheap.
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: doc_id, start, n_tokens and token_bytes.

    ``start`` counts the ids of all documents before it; ``token_bytes`` are its ids as
    little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns)):
                with open_stream(path) as source:
                    file = TokenFile(source.read())
                for k in range(0, len(file.doc_ids), 1000):
                    bounds = file.starts[k:k + 1001]
                    ids = file.ids(int(bounds[0]), int(bounds[-1]))
                    cuts = (bounds - bounds[0]).tolist()
                    keys = [None if k + j < file.null_ids else d
                            for j, d in enumerate(file.doc_ids[k:k + 1000].tolist())]
                    yield record_batch(TOKENS, [keys, bounds[:-1] + first, np.diff(bounds),
                                                [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]])

    return one_task_each(files.select("path", "first_token")).mapInArrow(portable(run), TOKENS)
