"""Pack documents into training sequences using sum-of-squares bin packing.

See Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the Sum-of-Squares Algorithm for Bin
Packing" (JACM 2006). The algorithm is online, so each task packs documents as it tokenizes them
and tokens are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vintagelake.errors import ConfigError
from vintagelake.llm.arrays import slice_batches
from vintagelake.llm.bpe import ID_TYPE, Encoder
from vintagelake.llm.columns import select_id_and_text
from vintagelake.llm.vocabulary import Vocabulary

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SEGMENTS_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_NO_WINDOW = 1 << 30


class Segment(NamedTuple):
    """A contiguous slice of a document's token ids, stored as little-endian 32-bit integers."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, end: int) -> Segment:
        ids = self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        return self._replace(start=self.start + start, ids=ids)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    capacity: int = 4096,
    least_gap: int = 32,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and pack them into sequences of ``capacity`` tokens.

    Returns one row per segment: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (contiguous from 0) and ``ids`` (little-endian
    32-bit). A document that fits in a sequence is only split to fill the sequences still open when
    the partition ends or ``max_open`` is reached. Gaps smaller than ``least_gap`` are left as
    padding. Sequence ids are unique but not consecutive, and are deterministic for the same input
    partitions.

    A null or empty text produces only ``end_id``. A document longer than ``capacity`` fills whole
    sequences first. Every row is packed, including those with duplicate or null ids. Other columns
    are ignored, and empty input produces no segments.
    """
    if min(capacity, least_gap, max_open) < 1:
        raise ConfigError("capacity, least_gap and max_open must be positive")
    encoder = Encoder(documents.sparkSession, vocabulary)
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity, least_gap, max_open)
        next_id = None
        for batch in slice_batches(batches, "text"):
            if next_id is None:
                next_id = batch["partition"][0].as_py() << 32
            ids, offsets = encoder(batch["text"])
            sequences = []
            for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
                tokens = ids[offsets[row] : offsets[row + 1]]
                sequences += packer.add(
                    Segment(doc_id, len(tokens) + 1, 0, tokens.tobytes() + eos_bytes)
                )
            yield _to_record_batch(sequences, next_id)
            next_id += len(sequences)
        if next_id is not None:
            yield _to_record_batch(packer.close(), next_id)

    # Sort within partitions so that packing is deterministic across task retries.
    ordered = select_id_and_text(documents).sortWithinPartitions("doc_id", "text")
    with_partition_id = ordered.withColumn("partition", F.spark_partition_id())
    return with_partition_id.mapInArrow(
        pack_partition, from_arrow_schema(_SEGMENTS_SCHEMA)
    )


def assemble_sequences(
    segments: DataFrame, *, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, segment ``offsets`` and padded ``ids``."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        sorted_segments["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    return segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sorted_segments["offset"].alias("offsets"),
        F.rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
    )


class SumOfSquaresPacker:
    """Online bin packer that tracks open sequences by fill level.

    Each segment is placed to minimize the sum of squared sequence counts per level. Empty and full
    sequences are not counted. Ties go to the highest fill level.
    """

    def __init__(self, capacity: int, least_gap: int, max_open: int) -> None:
        self._capacity = capacity
        self._least_gap = least_gap
        self._max_open = max_open
        self._reset()

    def add(self, document: Segment) -> list[list[Segment]]:
        """Pack a document and return any sequences completed as a result."""
        capacity = self._capacity
        tail_start = document.length - document.length % capacity
        completed = [
            [document.part(i, i + capacity)] for i in range(0, tail_start, capacity)
        ]
        if tail_start < document.length:
            completed += self._place(document.part(tail_start, document.length))
        return completed + self.close() if self._open >= self._max_open else completed

    def best_level(self, length: int) -> int:
        """Return the fill level of the best sequence for a segment, or 0 to open a new one."""
        costs = self._leaving[: self._capacity - length + 1] + self._entering[length:]
        return len(costs) - 1 - int(costs[::-1].argmin())

    def close(self) -> list[list[Segment]]:
        """Flush all open sequences, filling the fullest with segments split from the emptiest."""
        pending = deque(
            sequence
            for _, sequences in sorted(self._levels.items())
            for sequence in sequences
        )
        self._reset()
        completed = []
        while pending:
            sequence = pending.pop()
            gap = self._capacity - sum(segment.length for segment in sequence)
            while pending and gap >= self._least_gap:
                segment = pending[0].pop()
                if segment.length > gap:
                    pending[0].append(segment.part(gap, segment.length))
                elif not pending[0]:
                    pending.popleft()
                sequence.append(segment.part(0, gap))
                gap -= sequence[-1].length
            completed.append(sequence)
        return completed

    def _reset(self) -> None:
        self._levels: dict[int, list[list[Segment]]] = defaultdict(list)
        self._open = 0
        # Change in the sum of squares when a sequence leaves or enters each fill level.
        self._leaving = np.full(self._capacity + 1, _NO_WINDOW, np.int32)
        self._entering = np.ones(self._capacity + 1, np.int32)
        self._leaving[0] = self._entering[self._capacity] = 0

    def _place(self, segment: Segment) -> list[list[Segment]]:
        level = self.best_level(segment.length)
        sequence = []
        if level:
            sequence = self._levels[level].pop()
            self._recount(level, -1)
        sequence.append(segment)
        level += segment.length
        if level == self._capacity:
            return [sequence]
        self._levels[level].append(sequence)
        self._recount(level, +1)
        return []

    def _recount(self, level: int, delta: int) -> None:
        count = len(self._levels[level])
        self._open += delta
        self._leaving[level] = 1 - 2 * count if count else _NO_WINDOW
        self._entering[level] = 2 * count + 1


def _to_record_batch(sequences: list[list[Segment]], first_id: int) -> pa.RecordBatch:
    rows = []
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for segment in sequence:
            doc_id, doc_tokens, start, ids = segment
            rows.append(
                (doc_id, start, segment.length, doc_tokens, sequence_id, offset, ids)
            )
            offset += segment.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_SEGMENTS_SCHEMA)))
