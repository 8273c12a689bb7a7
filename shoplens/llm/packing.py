"""Packing tokenized examples into sequences under several limits at once.

A sequence holds at most so many tokens, so many segments and so many tokens that bear
loss.  This is vector bin packing: each piece and the room left in a sequence are vectors
of three shares, and the piece with the largest dot product with the room goes in next.
It fills the scarcest room first, so short prompts and long answers balance.

Each task packs its own documents in windows of bounded size; no row is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.llm.arrow import in_slices, portable, record_batch
from shoplens.llm.tokens import text_encoder


class Limits(NamedTuple):
    """What one sequence may hold."""
    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class Piece(NamedTuple):
    """Consecutive ids of one example; the first ``free`` ids bear no loss."""
    example: int          # the example's number within its task
    start: int
    ids: np.ndarray
    free: int

    def size(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) - self.free

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.example, self.start, self.ids[:at], min(at, self.free)),
                Piece(self.example, self.start + at, self.ids[at:], max(0, self.free - at)))


def longest_part(piece: Piece, room: np.ndarray) -> int:
    """How many of a piece's first ids fit into ``room``."""
    return int(min(room[0], piece.free + room[2])) if room[1] >= 1 else 0


def pack(pieces: list[Piece], limits: Limits, spare: int,
         last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences made of ``pieces``, and the pieces left for the next window.

    When no piece fits any more and more than ``spare`` tokens are free, the best piece
    is cut to fill them.  Only the window's last sequence can stay short; its pieces wait
    for the next window unless this is the ``last`` one.
    """
    full = np.array(limits, float)
    sizes = np.array([p.size() for p in pieces], float).reshape(-1, 3)
    waiting = np.ones(len(pieces), bool)
    pieces, sequences = list(pieces), []
    while waiting.any():
        room, sequence = full.copy(), []
        while waiting.any():
            match = np.where(waiting & (sizes <= room).all(1), sizes @ (room / full**2), -1.0)
            best = int(match.argmax())
            if match[best] >= 0:
                sequence.append(pieces[best])
                waiting[best] = False
                room -= sizes[best]
                continue
            best = int(np.where(waiting, sizes @ (room / full**2), -1.0).argmax())
            part = longest_part(pieces[best], room)
            if part > spare:
                head, pieces[best] = pieces[best].cut(part)
                sequence.append(head)
                sizes[best] = pieces[best].size()
            break
        sequences.append(sequence)
    if last or not sequences:
        return sequences, []
    return sequences[:-1], sequences[-1]


def pack_examples(examples: DataFrame, vocabulary: str, limits: Limits = Limits(),
                  id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None,
                  end_id: int = 0, spare: int = 8, window: int = 2048,
                  max_pieces: int = 1_500_000) -> DataFrame:
    """One row per piece: where it lies in its example and in its sequence, and its ids.

    An example's ids are those of its prompt (if a column is named; these bear no loss),
    its text and ``end_id``; null and empty texts have the end alone.  Every id lies in
    exactly one piece; examples longer than a sequence, and pieces that fill a gap of
    more than ``spare`` tokens, are cut.  Repeated rows are packed each on its own.
    Workers remember the ids of up to ``max_pieces`` words, at about 200 bytes each.

    Columns: the example's id; ``start`` and ``length`` of the piece in its example;
    ``doc_tokens`` of the whole example; ``sequence_id``; ``offset`` in the sequence;
    ``loss_tokens``; ``token_bytes``, the ids as little-endian unsigned 32-bit integers.
    Sequence ids are unique and the same when a task runs again, but not consecutive.
    """
    schema = T.StructType([
        T.StructField(id_col, examples.schema[id_col].dataType),
        *[T.StructField(n, T.LongType()) for n in
          ("start", "length", "doc_tokens", "sequence_id", "offset", "loss_tokens")],
        T.StructField("token_bytes", T.BinaryType())])
    columns = [id_col, text_col, *([prompt_col] if prompt_col else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary, max_pieces)
        next_sequence = TaskContext.get().partitionId() << 33
        examples_seen, about, pool = 0, {}, []

        def emit(sequences):
            nonlocal next_sequence
            rows = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    key, total = about[p.example]
                    rows.append((key, p.start, len(p.ids), total, next_sequence, offset,
                                 len(p.ids) - p.free, p.ids.tobytes()))
                    offset += len(p.ids)
                next_sequence += 1
            return record_batch(schema, list(zip(*rows)) or [[]] * len(schema))

        for batch in chain.from_iterable(map(in_slices, batches)):
            for key, text, *prompt in zip(*(c.to_pylist() for c in batch.columns)):
                free = encoder.encode(prompt[0]) if prompt else np.empty(0, "<u4")
                ids = np.concatenate([free, encoder.encode(text, end_id)])
                about[examples_seen] = key, len(ids)
                rest = Piece(examples_seen, 0, ids, len(free))
                examples_seen += 1
                whole = []
                while (part := longest_part(rest, np.array(limits))) < len(rest.ids):
                    piece, rest = rest.cut(part)
                    (whole if part == limits.tokens else pool).append(piece)
                pool.append(rest)
                if whole:
                    yield emit([[p] for p in whole])
                if len(pool) >= window:
                    sequences, pool = pack(pool, limits, spare, last=False)
                    yield emit(sequences)
                    about = {p.example: about[p.example] for p in pool}
        yield emit(pack(pool, limits, spare, last=True)[0])

    return examples.select(*columns).mapInArrow(portable(run), schema)
