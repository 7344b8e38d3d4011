"""Pack tokenised documents into training sequences of balanced cost.

The cost of a piece of text in training has a linear part (one step per token)
and a quadratic one (attention within the piece).  Documents are taken from the
dearest to the cheapest, and each goes to the sequence that has cost least so
far and still has room for it.  A document for which no sequence has room is
cut: part of it fills the cheapest sequence, and the rest is placed the same way.

Each task packs its own documents, some sequences at a time, so nothing is
shuffled and memory does not grow with the input.  Tokens beyond the last full
sequence of a task fill sequences whose lengths are powers of two, which need no
padding.  A null or empty text still has its closing token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from blotter.config import ship_package
from blotter.llm.batches import slices
from blotter.llm.tokenizer import process_encoder

#: Attention costs as much as everything else in a piece of this many tokens.
EVEN_LENGTH = 2048
#: Sequences filled together: more balance better and take more memory.
OPEN_SEQUENCES = 256


def cost(length: int) -> float:
    """Training cost of a piece, in tokens of linear cost."""
    return length + length * length / EVEN_LENGTH


def place(lengths: list[int], room: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (document, start, length, sequence, offset) until all rooms are full.

    The lengths and the rooms must have the same sum.
    """
    left, full = np.array(room), np.array(room)
    spent = np.zeros(len(room))
    for document in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start, rest = 0, lengths[document]
        while rest:
            fits = left >= rest
            sequence = int(np.where(fits if fits.any() else left > 0, spent, np.inf).argmin())
            length = min(rest, int(left[sequence]))
            yield document, start, length, sequence, int(full[sequence] - left[sequence])
            left[sequence] -= length
            spent[sequence] += cost(length)
            start, rest = start + length, rest - length


def powers_of_two(total: int) -> list[int]:
    """The powers of two that add up to a number, largest first."""
    return [1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence.

    ``tokenizer`` must drop white space.  Every id, with ``end_id`` after each
    document, is in exactly one piece; ``ids_crc32`` is the checksum of a
    piece's ids as little-endian unsigned 32-bit numbers.
    """
    ship_package(docs.sparkSession)
    longs = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType),
                           *(T.StructField(name, T.LongType()) for name in longs)])
    arrow = to_arrow_schema(schema)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = process_encoder(tokenizer, drops_space=True)
        first = TaskContext.get().partitionId() << 33
        # Ranges of documents that wait: key, ids of the document, start, stop.
        waiting: list[tuple[object, bytes, int, int]] = []
        tokens, together = 0, capacity * OPEN_SEQUENCES

        def packed(room: list[int]) -> pa.RecordBatch:
            nonlocal first
            rows = []
            for i, skip, length, sequence, offset in place([w[3] - w[2] for w in waiting], room):
                name, ids, start, _ = waiting[i]
                start += skip
                rows.append((name, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]),
                             len(ids) // 4, first + sequence, offset))
            first += len(room)
            waiting.clear()
            columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), arrow)]
            return pa.RecordBatch.from_arrays(columns, schema=arrow)

        for part in slices(batches):
            for name, ids in zip(part.column(0).to_pylist(), encoder.ids(part.column(1).to_pylist())):
                ids += end
                start, stop = 0, len(ids) // 4
                while tokens + stop - start >= together:
                    cut = start + together - tokens
                    waiting.append((name, ids, start, cut))
                    yield packed([capacity] * OPEN_SEQUENCES)
                    tokens, start = 0, cut
                if start < stop:
                    waiting.append((name, ids, start, stop))
                    tokens += stop - start
        if tokens:
            yield packed([capacity] * (tokens // capacity) + powers_of_two(tokens % capacity))

    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.select(F.col(f"`{key}`"), content).mapInArrow(run, schema)
