"""Score texts by the probability that a subword model gives them.

The model has a fixed vocabulary, that of an existing tokenizer.  A text is a
sequence of words and an end, and a word is any sequence of pieces that spells
it.  Its probability is the sum over all its segmentations, found by a forward
recursion in log space over the lattice of pieces.  Single bytes are pieces too, so
no word is impossible.

The vocabulary comes without probabilities, so the pieces are weighted by how often
the training text uses them: first as the tokenizer cuts the words, then, by
expectation-maximisation, as all their segmentations do.

For comparison, ``base_score`` is the log probability under smoothed counts of
whole words.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
All training text is counted.  Each distinct word is scored once; frequent words,
whose number is bounded, go to every task, and the others are joined to the
texts that hold them.  A null text is only an end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.config import new_run_dir, ship_package
from blotter.llm.batches import slices
from blotter.llm.tokenizer import tokenizer_path

#: A word with at least this share of all words is frequent: at most 250,000 words are.
FREQUENT_SHARE = 4e-6
#: Distinct words a task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Added to the count of every piece.
SMOOTHING = 0.1
#: Rounds of expectation-maximisation; each takes a pass over the distinct words.
ROUNDS = 4
#: Distinct words that go through the lattice together.
WORDS_AT_ONCE = 4096
#: Uses of pieces are counted in these parts, so that sums don't depend on their order.
_PARTS_OF_USE = 1024
_MARK = "▁"  # stands for the space before a word in the vocabulary


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.lower().split()  # of bytes, both touch ASCII only


class Lattice:
    """Log probabilities of words over all their segmentations.

    ``pieces`` maps each piece to its count.  A space may only be a piece's first
    byte.  Many words are worked on at once: a step handles the pieces that start at
    the same place of each word, so time grows with the length of the words.
    """

    def __init__(self, pieces: dict[bytes, float]):
        self.pieces = list(pieces)
        self.weigh(np.array(list(pieces.values()), np.float64))
        # A tree of the pieces' beginnings.  Those that a longer piece continues come first.
        nodes = dict.fromkeys([b"", *(p[:i] for p in pieces for i in range(1, len(p)))])
        inner = len(nodes)
        nodes.update(dict.fromkeys(pieces))
        nodes = {beginning: node for node, beginning in enumerate(nodes)}
        self.following = np.zeros((inner, 256), np.int32)  # 0: no piece goes on like this
        for beginning, node in nodes.items():
            if beginning:
                self.following[nodes[beginning[:-1]], beginning[-1]] = node
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[p] for p in pieces]] = np.arange(len(pieces))

    def weigh(self, counts: np.ndarray) -> None:
        """Set the pieces' probabilities from their counts."""
        self.weights = np.log(counts / counts.sum())

    def _arcs(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """First and last place of each word, and (start, end, piece) of all pieces in them, in steps."""
        spelled = np.frombuffer(b"".join([b" %b " % word for word in words]), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        last = np.cumsum(sizes) - 1
        first = last - sizes + 1
        starts = np.delete(np.arange(len(spelled)), last)
        nodes, size, found = self.following[0, spelled[starts]], 1, []
        while len(starts):
            pieces = self.piece_at[nodes]
            ends = pieces >= 0
            found.append((starts[ends], starts[ends] + size, pieces[ends]))
            goes_on = nodes < len(self.following)
            starts, nodes = starts[goes_on], nodes[goes_on]
            nodes = self.following[nodes, spelled[starts + size]]
            starts, nodes, size = starts[nodes > 0], nodes[nodes > 0], size + 1
        start, end, piece = map(np.concatenate, zip(*found))
        step = (np.arange(len(spelled)) - np.repeat(first, sizes)).astype(np.min_scalar_type(int(sizes.max())))[start]
        order = np.argsort(step, kind="stable")
        cuts = np.cumsum(np.bincount(step))[:-1]
        return first, last, list(zip(*(np.split(column[order], cuts) for column in (start, end, piece))))

    def _forward(self, first: np.ndarray, last: np.ndarray, steps: list) -> np.ndarray:
        """For each place, the log probability of all ways to reach it from the start of its word."""
        reached = np.full(last[-1] + 1, -np.inf)
        reached[first] = 0.0
        for start, end, piece in steps:  # no two pieces of a step end at the same place
            reached[end] = np.logaddexp(reached[end], reached[start] + self.weights[piece])
        return reached

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithms of the words' probabilities."""
        if not words:
            return np.zeros(0)
        first, last, steps = self._arcs(words)
        return self._forward(first, last, steps)[last]

    def uses(self, words: list[bytes], times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the segmentations of words that occur ``times`` times."""
        total = np.zeros(len(self.pieces))
        if not words:
            return total
        first, last, steps = self._arcs(words)
        reached = self._forward(first, last, steps)
        passed = np.zeros(len(reached))  # how often segmentations are expected to pass a place
        passed[last] = times
        for start, end, piece in reversed(steps):
            shares = passed[end] * np.exp(reached[start] + self.weights[piece] - reached[end])
            np.add.at(passed, start, shares)
            np.add.at(total, piece, shares)
        return total


def load_pieces(name: str) -> tuple[object, list[bytes]]:
    """A sentencepiece tokenizer and its pieces as bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer_path(name))
    pieces = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            pieces.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            pieces.append(b"")
        else:
            pieces.append(piece.replace(_MARK, " ").encode())
    return model, pieces


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, ``trained`` and ``total``: how often training texts and all texts hold it.

    ``docs`` has ``content`` (UTF-8 bytes) and ``training``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())

        def counted() -> pa.RecordBatch:
            found = list(counts[0].keys() | counts[1].keys())
            trained = [counts[1][w] for w in found]
            total = [counts[0][w] + n for w, n in zip(found, trained)]
            for side in counts:
                side.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), pa.array(trained, pa.int64()), pa.array(total, pa.int64())],
                ["word", "trained", "total"])

        for part in slices(batches):
            for text, training in zip(*(c.to_pylist() for c in part.columns)):
                counts[bool(training)].update(words(text))
            if len(counts[0]) + len(counts[1]) > COUNTED_WORDS:
                yield counted()
        yield counted()

    return (docs.select("content", "training").mapInArrow(run, "word binary, trained long, total long")
            .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total")))


def _count_uses(counts: DataFrame, size: int, uses_of: Callable[[], Callable[[list[bytes], np.ndarray], np.ndarray]]) -> np.ndarray:
    """How often training words use each of ``size`` pieces.

    ``uses_of`` is called once per task and returns the function that counts the uses
    in words with their numbers of occurrences.  One row per piece at most is collected.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function, total = uses_of(), np.zeros(size)
        for part in slices(batches, WORDS_AT_ONCE):
            total += function(part.column(0).to_pylist(), part.column(1).to_numpy())
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.rint(total[used] * _PARTS_OF_USE).astype(np.int64))],
                                         ["piece", "n"])

    rows = (counts.where("trained > 0").select("word", "trained").mapInArrow(run, "piece long, n long")
            .groupBy("piece").agg(F.sum("n").alias("n")).collect())
    uses = np.zeros(size)
    for row in rows:
        uses[row["piece"]] = row["n"] / _PARTS_OF_USE
    return uses


def train_lattice(counts: DataFrame, ends: int, vocabulary: str, rounds: int = ROUNDS) -> Lattice:
    """The lattice fitted to counted words; the end of a text is the empty piece, its first."""
    # Words hold no space and no capital of A-Z, so pieces with them are never used.
    usable = sorted({p for p in load_pieces(vocabulary)[1] if p and b" " not in p[1:] and p == p.lower()})
    lattice = Lattice(dict.fromkeys([b"", *usable], 1.0))
    size = len(lattice.pieces)

    def as_tokenized() -> Callable:
        model, pieces = load_pieces(vocabulary)
        numbers = {piece: i for i, piece in enumerate([b"", *usable])}
        number = np.array([numbers.get(piece, 0) for piece in pieces])

        def uses(words: list[bytes], times: np.ndarray) -> np.ndarray:
            ids = model.encode([w.decode() for w in words], num_threads=1)
            used = np.fromiter(chain.from_iterable(ids), np.int64)
            return np.bincount(number[used], np.repeat(times, list(map(len, ids))), size)
        return uses

    def weigh(uses: np.ndarray) -> None:
        uses[0] = ends
        lattice.weigh(uses + SMOOTHING)

    weigh(_count_uses(counts, size, as_tokenized))
    for _ in range(rounds):
        sent = counts.sparkSession.sparkContext.broadcast(lattice)  # as large as the vocabulary
        weigh(_count_uses(counts, size, lambda: sent.value.uses))
        sent.unpersist()
    return lattice


def score_texts(docs: DataFrame, training: Column, vocabulary: str, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``key``, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``training`` tells which rows to learn from.  Scores are base-10 logarithms.
    One row per input row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("key"),
                       F.coalesce(training, F.lit(False)).alias("training"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("content"))
    path = new_run_dir(spark, "word-counts")
    count_words(rows).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    ends = rows.where("training").count()
    known, trained, total = counts.agg(F.count_if(F.col("trained") > 0), F.coalesce(F.sum("trained"), F.lit(0)),
                                       F.coalesce(F.sum("total"), F.lit(0))).first()
    tokens, distinct = trained + ends, known + (ends > 0)
    lattice = spark.sparkContext.broadcast(train_lattice(counts, ends, vocabulary))

    def scores(trained: np.ndarray, spelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both scores of words, from their counts and the log probabilities of their spellings."""
        base = np.log10((trained + 0.5) / (tokens + 0.5 * (distinct + 1)))
        return base, spelled / math.log(10)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lattice.value
        for part in slices(batches, WORDS_AT_ONCE):
            found, trained, total = part.columns
            base, score = scores(trained.to_numpy(), model.log_probabilities(found.to_pylist()))
            yield pa.RecordBatch.from_arrays([found, trained, total, pa.array(base), pa.array(score)],
                                             ["word", "trained", "total", "base", "score"])

    counts.mapInArrow(score_words, "word binary, trained long, total long, base double, score double") \
        .write.parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    is_frequent = F.col("total") >= max(1, math.ceil(FREQUENT_SHARE * total))
    frequent = spark.sparkContext.broadcast(
        {bytes(r["word"]): (r["trained"] > 0, r["base"], r["score"]) for r in scored.where(is_frequent).collect()})
    end = [float(x[0]) for x in scores(np.array([ends]), lattice.value.weights[:1])]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sums over the frequent words of each text, and a row for each other word in it.
        weight = frequent.value.get
        for part in slices(batches):
            out = []
            for row, text in zip(*(c.to_pylist() for c in part.columns)):
                n_known, base, score, n_tokens = int(ends > 0), *end, 1
                for word, n in Counter(words(text)).items():
                    n_tokens += n
                    weights = weight(word)
                    if weights:
                        n_known += n * weights[0]
                        base += n * weights[1]
                        score += n * weights[2]
                    else:
                        out.append((row, word, n, 0, 0, 0.0, 0.0))
                # No word holds a space: this key joins to nothing and spreads evenly.
                out.append((row, b" %d" % row, 0, n_tokens, n_known, base, score))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _SUM_TYPES)], _SUM_NAMES)

    sums = rows.select("row", "content").mapInArrow(
        sum_up, "row long, word binary, n long, n_tokens long, n_known long, base double, score double")
    others = scored.where(~is_frequent).select("word", "trained", F.col("base").alias("word_base"),
                                               F.col("score").alias("word_score"))
    times = F.col("n") * F.when(F.col("trained") > 0, 1).otherwise(0)
    texts = (sums.join(others, "word", "left").groupBy("row").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + times).alias("n_known"),
        F.sum(F.col("base") + F.coalesce(F.col("n") * F.col("word_base"), F.lit(0.0))).alias("base_score"),
        F.sum(F.col("score") + F.coalesce(F.col("n") * F.col("word_score"), F.lit(0.0))).alias("score")))
    return (rows.select("row", "key", "training").join(texts, "row")
            .select(F.col("key").alias(key), "training", "n_tokens", "n_known",
                    F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))


_SUM_NAMES = ["row", "word", "n", "n_tokens", "n_known", "base", "score"]
_SUM_TYPES = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
