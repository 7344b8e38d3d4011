"""Find benchmark passages in training documents with a positional index.

``build_index`` stores where each term of the benchmark stands in the training
documents, one inverted index per block of documents.  ``search`` looks up the
benchmark's windows (runs of consecutive words) in every block: it starts from
the window's rarest term there, shifts its positions back to where the window
would begin, and intersects them with the shifted positions of the next rarest
term, until all terms agree.  With ``slop`` each term may stand that many words
away from its place, which finds passages that were edited lightly.

A word is a run of ASCII letters and digits and of any characters beyond ASCII;
letters A-Z are lower-cased.  An item shorter than a window is one window of its
own; an item without words has none.  A null text has no words.  Item ids that
repeat count as one item, and an item without an id marks words but is not
listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from blotter.config import new_run_dir, ship_package
from blotter.llm.batches import slices

WINDOW_WORDS = 10
#: Benchmark text that is indexed and searched at once, in characters.
BENCHMARK_CHARS = 16_000_000
#: Places of a block tried at once; each takes about 200 bytes.
TOGETHER = 500_000
_NO_TERM = -1
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


class Windows:
    """The distinct windows of some benchmark items, as numbers of terms."""

    def __init__(self, items: list[Row], size: int = WINDOW_WORDS):
        self.terms: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item in items:
            ids = [self.terms.setdefault(w, len(self.terms)) for w in words((item["text"] or "").encode())]
            for start in range(max(1, len(ids) - size + 1) if ids else 0):
                named = owners.setdefault(tuple(ids[start:start + size]), set())
                if item["item_id"] is not None:
                    named.add(str(item["item_id"]))
        self.items = [sorted(named) for named in owners.values()]
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.matrix = np.full((len(owners), size), _NO_TERM, np.int64)
        for row, window in zip(self.matrix, owners):
            row[:len(window)] = window
        # Windows are filed under the one of their terms that fewest windows hold.
        held = np.bincount(self.matrix[self.matrix != _NO_TERM], minlength=1)
        places = np.where(self.matrix == _NO_TERM, np.iinfo(np.int64).max, held[self.matrix]).argmin(axis=1)
        filed = self.matrix[np.arange(len(self.matrix)), places]
        self.filed = np.argsort(filed, kind="stable")
        self.first = np.searchsorted(filed[self.filed], np.arange(len(self.terms) + 1))

    def under(self, terms: np.ndarray) -> np.ndarray:
        """The windows filed under some terms."""
        return self.filed[_ranges(self.first[terms], self.first[terms + 1] - self.first[terms])]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def build_index(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """One row per block of documents, given as ``row``, ``key`` and ``content`` (UTF-8 bytes).

    ``row`` and ``key`` name its documents and ``words`` has their lengths;
    ``terms``, ``counts`` and ``positions`` hold the posting lists one after the
    other.  Positions count words from the start of the block.
    """
    known = docs.sparkSession.sparkContext.broadcast(terms)
    kind = docs.schema["key"].dataType.simpleString()
    fields = f"row array<long>, key array<{kind}>, words array<int>, terms array<int>, counts array<int>, positions array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for part in slices(batches):
            ids, lengths = [], []
            for content in part.column(2).to_pylist():
                found = words(content)
                lengths.append(len(found))
                ids += [number(w, _NO_TERM) for w in found]
            ids = np.array(ids, np.int32)
            places = np.flatnonzero(ids >= 0)
            places = places[np.argsort(ids[places], kind="stable")]
            terms, counts = np.unique(ids[places], return_counts=True)
            columns = [part.column(0), part.column(1), *(pa.array(x, pa.int32()) for x in (lengths, terms, counts, places))]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
                ["row", "key", "words", "terms", "counts", "positions"])

    return docs.select("row", "key", "content").mapInArrow(run, fields)


def match(windows: Windows, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray,
          slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows found in one block and the positions where they start.

    Only windows filed under terms of the block are looked at, and so many at once
    that about ``TOGETHER`` places are tried.
    """
    candidates = windows.under(terms)
    # All lists as one sorted array: a term's positions lie between its multiples of ``width``.
    margin = slop + windows.matrix.shape[1]
    width = int(positions.max(initial=0)) + 2 * margin + 2
    postings = np.repeat(terms.astype(np.int64), counts) * width + positions + margin
    found, done = [], 0
    while done < len(candidates):
        matrix = windows.matrix[candidates[done:done + TOGETHER // 8]]
        place = np.minimum(np.searchsorted(terms, matrix), len(terms) - 1)
        sizes = np.where(terms[place] == matrix, counts[place], 0).astype(np.int64)
        sizes[matrix == _NO_TERM] = np.iinfo(np.int64).max
        rarest = sizes.min(axis=1)
        upto = max(1, int(np.searchsorted(np.cumsum(rarest), TOGETHER, side="right")))
        present = np.flatnonzero(rarest[:upto] > 0)
        found.append(_places(windows.matrix, candidates[done + present], sizes[present], terms, counts, positions,
                             postings, width, margin, slop))
        done += upto
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def _places(matrix: np.ndarray, window: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray,
            positions: np.ndarray, postings: np.ndarray, width: int, margin: int, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Where these windows stand, by intersecting their terms' posting lists from the shortest on."""
    order = np.argsort(sizes, axis=1, kind="stable")  # the rarest term first, padding last

    # The posting lists of the rarest terms, shifted back to where each window would start.
    rarest = np.searchsorted(terms, matrix[window, order[:, 0]])
    lists = counts[rarest].astype(np.int64)
    start = positions[_ranges((np.cumsum(counts) - counts)[rarest], lists)] - np.repeat(order[:, 0], lists)
    window, order = np.repeat(window, lists), np.repeat(order, lists, axis=0)
    for nth in range(1, matrix.shape[1]):
        term = matrix[window, order[:, nth]]
        place = term * width + start + order[:, nth] + margin
        nearest = np.searchsorted(postings, place - slop)
        stands = postings[np.minimum(nearest, len(postings) - 1)] if len(postings) else place
        keep = (term == _NO_TERM) | (nearest < len(postings)) & (stands <= place + slop)
        window, start, order = window[keep], start[keep], order[keep]
    return window, start


def search(index: DataFrame, windows: Windows, slop: int = 0) -> DataFrame:
    """``row``, ``key``, ``n_words``, ``hits`` (start and length in words) and ``items`` per document."""
    shared = index.sparkSession.sparkContext.broadcast(windows)
    kind = index.schema["key"].dataType.elementType.simpleString()
    fields = f"row long, key {kind}, n_words int, hits array<struct<start: int, length: int>>, items array<string>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for block in slices(batches, 1):
            row, key, lengths, *lists = (block.column(i)[0].values for i in range(6))
            lengths = lengths.to_numpy()
            window, start = match(windows, *(x.to_numpy() for x in lists), slop)
            ends = np.cumsum(lengths)
            doc = np.searchsorted(ends, start, side="right")
            size = windows.lengths[window]
            # A window must begin and end in the same document.
            keep = (start >= 0) & (start + size <= ends[np.minimum(doc, len(ends) - 1)]) if len(ends) else start < 0
            hits: list[list[dict]] = [[] for _ in lengths]
            items: list[set[str]] = [set() for _ in lengths]
            order = np.lexsort((start[keep], doc[keep]))
            for d, w, s, n in zip(*(x[keep][order].tolist() for x in (doc, window, start, size))):
                s -= int(ends[d] - lengths[d])
                last = hits[d][-1] if hits[d] else None
                if last and s <= last["start"] + last["length"]:
                    last["length"] = max(last["length"], s + n - last["start"])
                else:
                    hits[d].append({"start": s, "length": n})
                items[d].update(windows.items[w])
            yield pa.RecordBatch.from_arrays(
                [row, key, pa.array(lengths, pa.int32()),
                 pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
                 pa.array([sorted(i) for i in items], pa.list_(pa.string()))],
                ["row", "key", "n_words", "hits", "items"])

    return index.mapInArrow(run, fields)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                        size: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Where documents hold benchmark text: ``key``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any window found and ``items`` lists the
    ids of the items found, sorted as text; one row per input row.  The benchmark
    is searched in parts of about ``BENCHMARK_CHARS`` characters, each against all
    documents, so its size is not limited by a machine's memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select("item_id", "text")
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = -(-total // BENCHMARK_CHARS) or 1
    content = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("content")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("key"), content)
    if parts > 1:  # numbers given anew for each part might differ
        path = new_run_dir(spark, "numbered")
        rows.write.parquet(path)
        rows = spark.read.parquet(path)
    found = []
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct()
        windows = Windows(chosen.collect(), size)
        path = new_run_dir(spark, "positional-index")
        build_index(rows, windows.terms).write.parquet(path)
        found.append(search(spark.read.parquet(path), windows, slop))
    if parts == 1:
        matches = found[0]
    else:
        matches = found[0]
        for more in found[1:]:
            matches = matches.unionByName(more)
        matches = matches.groupBy("row").agg(
            F.first("key").alias("key"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("hits")).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    inside = F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))
    return matches.select(F.col("key").alias(key), F.col("n_words").cast("long").alias("n_words"),
                          F.size(F.array_distinct(F.flatten(inside))).cast("long").alias("n_hit"), "items")
