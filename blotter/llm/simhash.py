"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A document's fingerprint has 64 bits.  Each bit is the majority vote of the
hashes of the document's word shingles, so documents that share most shingles
differ in few bits.  Fingerprints link when they differ in at most
``MAX_BITS`` bits; a group is everything reachable over links.

Fingerprints that can link agree on at least half of six blocks of bits.  Those
that agree on three blocks meet in a cell.  There, the distances to a table of
reference fingerprints discard most pairs: two fingerprints whose distances to
any reference differ by more than ``MAX_BITS`` cannot link.  What remains is
compared bit by bit.  A cell returns only as many links as it takes to connect
its members, and large cells are split, so no group is ever expanded into all
its pairs.

A text with fewer words than a shingle is one shingle; a null text or one
without words has fingerprint zero, which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.config import ship_package
from blotter.llm.batches import map_texts
from blotter.operators.components import connected

MAX_BITS = 3
SHINGLE_WORDS = 3
#: Fingerprints of one cell that a task compares with one another.
CELL_ROWS = 4096
#: Reference fingerprints, spread over the space by a multiplicative sequence.
PIVOTS = np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _band_masks() -> list[int]:
    """The 20 ways to choose three of six blocks of bits, as signed 64-bit masks."""
    edges = [round(64 * i / 6) for i in range(7)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(blocks, 3)]


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text, as an unsigned number."""
    from xxhash import xxh64_intdigest

    tokens = text.lower().split()  # of bytes, both touch ASCII only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-words] + 1]).tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[words - 1:].tolist())),
                         np.uint64, len(starts))
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        block = hashes[part:part + 65_536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` (its 64 bits as a long), one row per input row."""
    def make():
        return lambda texts: [np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)]

    return map_texts(docs, [key], text, make, [T.StructField("fingerprint", T.LongType())], as_bytes=True)


def link_cell(members: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that connect what is connected among the fingerprints of a cell, and no more."""
    table = np.bitwise_count(members[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    waiting, links = np.arange(len(members)), []
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            one = reached.pop()
            near = np.abs(table[waiting, 0] - table[one, 0]) <= max_bits
            candidates = waiting[near]
            candidates = candidates[np.abs(table[candidates] - table[one]).max(axis=1, initial=0) <= max_bits]
            linked = candidates[np.bitwise_count(members[candidates] ^ members[one]) <= max_bits]
            if len(linked):
                links += [(int(members[one].view(np.int64)), int(m)) for m in members[linked].view(np.int64)]
                reached += linked.tolist()
                waiting = np.setdiff1d(waiting, linked, assume_unique=True)
    return links


def links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` of another."""
    if max_bits > 3:
        raise ValueError("fingerprints further apart than 3 bits may share no cell")
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                      for i, mask in enumerate(_band_masks())])
    keyed = classes.select("fingerprint", F.inline(bands))
    # A cell too large for one task is cut into parts; each pair of parts is compared once.
    cells = (keyed.groupBy("band", "bits").agg(F.count("*").alias("n")).where("n > 1")
             .withColumn("parts", F.ceil(F.col("n") / CELL_ROWS).cast("int")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                         lambda o: F.struct(F.least(o, part).alias("low"), F.greatest(o, part).alias("high")))
    members = (keyed.join(cells, ["band", "bits"]).select("band", "bits", "fingerprint", F.inline(others))
               .groupBy("band", "bits", "low", "high").agg(F.collect_list("fingerprint").alias("members")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for cell in batch.column(0):
                if len(cell) > 1:
                    found += link_cell(cell.values.to_numpy().view(np.uint64), max_bits)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["a", "b"])

    return members.select("members").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key of the row's group."""
    ship_package(docs.sparkSession)
    rows = fingerprints(docs, key, text, words).checkpoint()
    classes = rows.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected(links(classes, max_bits))
    member = (classes.join(roots, classes["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")).checkpoint())
    groups = member.groupBy("root").agg(F.min("first").alias("component_id"))
    named = member.join(groups, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(key, "fingerprint", "component_id")
