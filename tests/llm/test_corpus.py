"""Operators that look at a whole corpus, against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import itertools
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import chat_format, decontamination, language_model, packing, simhash, topk_search, toxicity
from blotter.operators import components

DOCS = "doc_id long, text string, row string, key string"


def documents(spark, texts):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "k") for i, t in enumerate(texts)], DOCS)


def words(rng, n, of=200):
    return " ".join(f"w{int(of * rng.random() ** 2)}" for _ in range(n))


# Packing


def test_place_fills_every_sequence():
    rng = random.Random(1)
    for _ in range(50):
        lengths = [rng.randrange(1, 300) for _ in range(rng.randrange(1, 60))]
        total = sum(lengths)
        room = [64] * (total // 64) + packing.powers_of_two(total % 64)
        ids, places = set(), set()
        for document, start, length, sequence, offset in packing.place(lengths, room):
            ids |= {(document, i) for i in range(start, start + length)}
            places |= {(sequence, i) for i in range(offset, offset + length)}
        assert len(ids) == len(places) == total


def test_place_balances_cost():
    spent = [0.0] * 4
    for _, _, length, sequence, _ in packing.place([40, 30, 20, 10] * 4, [100] * 4):
        spent[sequence] += packing.cost(length)
    assert max(spent) - min(spent) <= packing.cost(40) - 40


def test_packed_ids_are_the_documents_ids(spark, monkeypatch):
    from tokenizers import Tokenizer
    from blotter.llm.tokenizer import tokenizer_path

    texts = ["", None, "One two three", "x y " * 3000, "One two three"]
    rows = packing.pack(documents(spark, texts).coalesce(1), "word_bpe_49k.json", end_id=2, capacity=64).collect()
    whole = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces, end = sorted((r.start, r) for r in rows if r.doc_id == i), 0
        for start, piece in pieces:
            assert start == end and piece.doc_tokens == len(ids)
            end = start + piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[start:end].tobytes())
        assert end == len(ids)
    assert packing.pack(documents(spark, texts).limit(0), "word_bpe_49k.json", end_id=2).count() == 0


# Near duplicates


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    chain = list(range(1000, 1200))
    rng.shuffle(chain)
    links = [(a, b) for a, b in zip(chain, chain[1:])] + [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    parent = {n: n for link in links for n in link}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        parent[find(a)] = find(b)
    found = {r.node: r.root for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found.keys() == linked
    for a, b in itertools.combinations(sorted(linked), 2):
        assert (found[a] == found[b]) == (find(a) == find(b))


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 16)  # so that cells are split
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "one two", "One  TWO\tthree", "one two three"]
    for _ in range(40):
        base = words(rng, 300).split()
        for _ in range(rng.choice([1, 1, 2, 30])):
            copy = list(base)
            copy[rng.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].fingerprint % 2 ** 64 for i in range(len(texts))] == prints
    assert len(set(group)) < len(texts) - 100
    assert simhash.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


# Benchmark text


def brute_force_hits(text, items, size):
    tokens = decontamination.words((text or "").encode())
    hit, found = set(), set()
    for name, item in items:
        wanted = decontamination.words((item or "").encode())
        for i in range(max(1, len(wanted) - size + 1) if wanted else 0):
            window = wanted[i:i + size]
            for start in range(len(tokens) - len(window) + 1):
                if tokens[start:start + len(window)] == window:
                    hit |= set(range(start, start + len(window)))
                    found |= {str(name)} if name is not None else set()
    return len(tokens), len(hit), sorted(found)


@pytest.mark.parametrize("benchmark_chars", [10_000_000, 400])
def test_benchmark_text_equals_brute_force(spark, monkeypatch, benchmark_chars):
    monkeypatch.setattr(decontamination, "BENCHMARK_CHARS", benchmark_chars)
    rng = random.Random(4)
    items = [(i, words(rng, 30, 20)) for i in range(12)] + [(12, "Only,three words"), (13, ""), (14, None), (None, "w1 w2"),
                                                            (3, "another text über all"), (3, "another text über all")]
    texts = [None, "", "ONLY three; words", "w1", "another text über", "another text über all " * 3]
    for _ in range(60):
        item = items[rng.randrange(12)][1].split()
        start = rng.randrange(25)
        texts.append(" ".join([words(rng, rng.randrange(20), 20), *item[start:start + rng.randrange(5, 20)], words(rng, 5, 20)]))
    found = decontamination.find_benchmark_text(
        documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), size=5)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {i: brute_force_hits(t, items, 5) for i, t in enumerate(texts)}


def test_slop_finds_edited_passages(spark):
    docs = documents(spark, ["x a b c new d e y", "x a b c two new d e", "e d c b a"])
    items = spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    for slop, hit in ((0, []), (1, [0]), (2, [0, 1])):
        found = decontamination.find_benchmark_text(docs, items, size=5, slop=slop).where("n_hit > 0")
        assert sorted(r.doc_id for r in found.collect()) == hit


def test_no_benchmark_and_no_documents(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ["a b", None])
    assert [r.n_hit for r in decontamination.find_benchmark_text(docs, items).collect()] == [0, 0]
    assert decontamination.find_benchmark_text(docs.limit(0), items).count() == 0


# Vector search


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "VECTOR_BLOCK", 50)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 5)
    rng = np.random.default_rng(5)
    vectors = [(i, rng.integers(-50, 50, 7).tolist()) for i in range(300)]
    vectors += [(300 + i, [9] * 7) for i in range(60)] + [(400, None), (401, [1, None]), (402, [1]), (403, [2 ** 31] * 7), (None, [1])]
    df = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    found = topk_search.top_k(df, df.where("vec_id % 20 = 0 OR vec_id = 403"), 10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    usable = {i: v for i, v in vectors if i is not None and v is not None and None not in v}
    for query in [i for i in usable if i % 20 == 0 or i == 403]:
        scores = [(i, sum(a * b for a, b in zip(v, usable[query]))) for i, v in usable.items() if i != query]
        assert got[query] == sorted(scores, key=lambda s: (-s[1], s[0]))[:10]
    assert topk_search.top_k(df, df.limit(0), 10).count() == 0
    assert topk_search.top_k(df.where("vec_id < 3"), df.where("vec_id = 0"), 10).count() == 2


def test_a_block_of_queries_is_searched_at_once():
    rng = np.random.default_rng(6)
    for largest, kind in ((1000, np.float32), (10 ** 6, np.float64), (10 ** 9, np.int64)):
        queries, vectors = rng.integers(-largest, largest, (6, 9)), rng.integers(-largest, largest, (400, 9))
        parts = topk_search.products(*topk_search.exact(queries, vectors))
        scores = queries @ vectors.T
        assert parts.dtype == kind and (parts.sum(axis=0) == scores).all()
        tenth = np.sort(scores, axis=1)[:, -10]
        assert topk_search._sufficient(parts, tenth, 10)[scores >= tenth[:, None]].all()
        query, entry = np.nonzero(topk_search._listed(parts, tenth, 10))
        assert (np.bincount(query) >= 10).all() and (np.bincount(query) <= 10 * topk_search.PARTS).all()
        query, entry = np.nonzero(scores > -largest ** 3)
        top = topk_search.best(query, scores[query, entry], entry, 10)
        for i in range(6):
            assert entry[top[query[top] == i]].tolist() == np.lexsort((np.arange(400), -scores[i]))[:10].tolist()


# Language model


def all_segmentations(word, pieces):
    if not word:
        return 1.0
    return sum(p * all_segmentations(word[len(piece):], pieces) for piece, p in pieces.items() if word.startswith(piece))


def test_lattice_sums_over_all_segmentations():
    pieces = {b" ": 3.0, b" a": 2.0, b"a": 4.0, b"ab": 1.0, b"b": 2.0, b"bab": 5.0}
    lattice, total = language_model.Lattice(pieces), sum(pieces.values())
    found = ["".join(letters).encode() for n in range(5) for letters in itertools.product("ab", repeat=n)]
    expected = [all_segmentations(b" " + word, {p: c / total for p, c in pieces.items()}) for word in found]
    assert np.exp(lattice.log_probabilities(found)) == pytest.approx(expected)
    assert [lattice.log_probabilities([word])[0] for word in found] == pytest.approx(np.log(expected))
    assert np.isfinite(lattice.log_probabilities([b"b", b"ab" * 50_000, b"a"])).all()
    assert len(lattice.log_probabilities([])) == 0


def test_uses_of_pieces_equal_those_of_listed_segmentations():
    def listed(word):
        return [()] if not word else [(p, *rest) for p in pieces if word.startswith(p) for rest in listed(word[len(p):])]

    pieces = {b" ": 3.0, b" a": 2.0, b"a": 4.0, b"ab": 1.0, b"b": 2.0, b"bab": 5.0}
    lattice, total = language_model.Lattice(pieces), sum(pieces.values())
    times, expected = {b"": 2, b"a": 3, b"abab": 1, b"babba": 5}, np.zeros(len(pieces))
    for word, n in times.items():
        ways = {way: math.prod(pieces[p] / total for p in way) for way in listed(b" " + word)}
        alone = np.array([n * sum(p * way.count(piece) for way, p in ways.items()) / sum(ways.values()) for piece in pieces])
        assert lattice.uses([word], np.array([n])) == pytest.approx(alone)
        expected += alone
    assert lattice.uses(list(times), np.array(list(times.values()))) == pytest.approx(expected)


def test_fitting_makes_the_training_text_likelier(spark):
    rng = random.Random(9)
    counts = collections.Counter("".join(rng.choices(["the", "re", "in", "er", "ation", "un"], k=3)) for _ in range(2000))
    df = spark.createDataFrame([(w.encode(), n) for w, n in counts.items()], "word binary, trained long")
    fitted = [language_model.train_lattice(df, 10, "piece_bpe_32k.model", rounds) for rounds in (0, 1, 3)]
    scores = [lattice.log_probabilities([w.encode() for w in counts]) @ list(counts.values()) for lattice in fitted]
    assert scores == sorted(scores) and scores[0] < scores[2]


def test_text_scores(spark):
    rng = random.Random(6)
    texts = ["the cat sat on the mat " + words(rng, 5, 30) for _ in range(80)] + [None, "", "THE cat", "qzxv jkq", "你好"]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 80, "piece_bpe_32k.model").collect()}
    counts = {}
    for text in texts[:80]:
        for word in [*text.split(), None]:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row.base_score == pytest.approx(base) and -1000 < row.score < 0
    assert found[82].score > found[83].score  # words seen in training against letters in a row
    assert language_model.score_texts(docs, F.lit(False), "piece_bpe_32k.model").where("score < 0").count() == len(texts)


# Toxicity


def test_segments_equal_a_recursive_search():
    def recursive(weights, start, end):
        best = max(((sum(weights[a:b]), a - b, a, b) for a in range(start, end) for b in range(a + 1, end + 1)), default=(0, 0, 0, 0))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return [*recursive(weights, start, a), (a, b), *recursive(weights, b, end)]

    rng = random.Random(7)
    for _ in range(300):
        weights = [rng.choice([-1, 1]) * (rng.random() + 0.01) for _ in range(rng.randrange(14))]
        assert [(a, b) for a, b, _ in toxicity.segments(np.array(weights))] == recursive(weights, 0, len(weights))


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(600):
        text, toxic = words(rng, 80).split(), int(rng.random() < 0.3)
        if toxic:
            text[40:43] = rng.choices(["dumbhead", "dumbheads", "badword"], k=3)  # made-up insults
        texts.append(" ".join(text))
        labels.append((i, toxic))
    docs = documents(spark, texts + [None, ""])
    known = spark.createDataFrame(labels[:400], "doc_id long, toxic int")
    model = toxicity.train(docs, known)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert len(scores) == 602
    assert all((scores[i] >= 0.7) == bool(toxic) for i, toxic in labels[400:])
    assert scores[600] < 0.5 and scores[601] < 0.5
    kept = toxicity.drop_toxic(docs, model, 0.7)
    assert kept.columns == docs.columns and kept.count() == 602 - sum(s >= 0.7 for s in scores.values())
    nothing = toxicity.train(docs, known.where("toxic = 0"))
    assert {r.score for r in toxicity.score(docs, nothing).collect()} == {0.0}


def test_rare_insults_count_however_many_words_are_commoner(spark):
    rng = random.Random(10)
    common = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(45_000))
    texts = [f"{common} {i}" for i in range(16)] + [f"plain words {i}" for i in range(60)] + [f"you dumbhead {i}" for i in range(8)]
    labels = spark.createDataFrame([(i, int(i >= 76)) for i in range(84)], "doc_id long, toxic int")
    units = toxicity.train(documents(spark, texts), labels).units
    assert units["dumbhead"] > 0  # a made-up insult
    assert len(units) < 1000


def test_the_curve_is_fitted_on_all_passages(spark, monkeypatch):
    fitted, fit = [], toxicity._logistic
    monkeypatch.setattr(toxicity, "_logistic", lambda x, y: fitted.extend(x) or fit(x, y))
    model = toxicity.ToxicityModel({"badword": 4.0, "odd": 2.5})  # a made-up insult and a word that is seldom one
    texts = [("odd " + "plain " * n) * 300 for n in range(1, 9)] + [("badword " + "plain " * n) * 150 for n in range(3, 9)]
    examples = spark.createDataFrame([(t, int(t[0] == "b")) for t in texts], "text string, toxic int")
    model = toxicity._calibrate(model, examples)
    weights = toxicity.Weights(model.units)
    scored = [toxicity.evidence([s for _, _, s in model.passages(weights, t)]) for t in texts]
    assert sorted(fitted) == pytest.approx(sorted(scored))


# Chat formatting


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rng = random.Random(9)
    bits = ["<", "|", "\\", "end", "|>", "<|end|>", "</s>", "<s>", "[", "/INST]", "[INST]", "<<SYS>>", " ", "\n", "a"]
    texts = ["".join(rng.choices(bits, k=8)) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("escaped", chat_format.escape(F.col("text")))
    for r in df.withColumn("back", chat_format.unescape(F.col("escaped"))).collect():
        assert r.back == r.text
        assert not any(c in r.escaped for c in ("<|end|>", "</s>", "<s>", "[INST]", "[/INST]", "<SYS>"))


def test_parts_become_placeholders(spark):
    parts = "array<struct<type string, text string, reference string, units double>>"
    turns = spark.createDataFrame(
        [(1, 1, "assistant", [("text", "A <|end|> cat.", None, None)]),
         (1, 0, "user", [("text", "See ", None, None), ("image", None, "cat.png", 2.0), ("audio", None, "a.wav", 1.5)]),
         (2, None, None, None)], f"conv_id long, turn long, role string, parts {parts}")
    one, two = chat_format.format_conversations(turns).orderBy("conv_id").collect()
    assert one.formatted == ("<|turn|>user<|content|>See <|image|><|audio|><|end|>"
                             "<|turn|>assistant<|content|>A <\\|end|> cat.<|end|>")
    assert [one.formatted[s.start:s.start + s.length] for s in one.loss] == ["A <\\|end|> cat."]
    assert [tuple(a) for a in one.attachments] == [("image", "cat.png", 512), ("audio", "a.wav", 38)]
    assert two.formatted == "<|turn|><|content|><|end|>" and two.loss == []


def test_long_conversations_read_back(spark):
    import hashlib

    said = [(1, i, ("user", "assistant")[i % 2], f"text {i} </s> é") for i in range(300)]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns.withColumn("parts", chat_format.text_part(F.col("text"))))
    assert formatted.count() == 5
    row = chat_format.read_back(formatted).first()
    loss = "".join(t for _, _, r, t in said if r == "assistant")
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (300, len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in said).encode()).hexdigest()
