"""The dataset manifest, against a hash tree built in plain Python."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from blotter.llm import jobs, merkle


def h(*inputs: str) -> str:
    return sha256("".join(inputs).encode()).hexdigest()


def leaf(values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and, for each of its leaves, what stands left and right of the path."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            start = place - place % fanout
            path.append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + fanout])))
        nodes = [h(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        places = [place // fanout for place in places]
    return nodes[0], paths


def whole_tree(rows, fanout=2):
    """Per row (group first, then key, then the rest): key, leaf, subroot, root and path."""
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append((row[1] is not None, row[1] or 0, leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {}
    for name in names:
        groups[name].sort()
        tops[name] = climb([node for _, _, node in groups[name]], fanout)
    root, above = climb([tops[name][0] for name in names], fanout)
    return sorted(((key if known else None, node, tops[name][0], root, path + to_root)
                   for name, to_root in zip(names, above)
                   for (known, key, node), path in zip(groups[name], tops[name][1])), key=repr)


def found_tree(rows):
    return sorted(((r.key, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in rows), key=repr)


@pytest.mark.parametrize("fanout, block", [(2, 4), (2, 1024), (3, 9)])
def test_manifest_equals_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block)
    sizes = {None: 3, "": 1, "a": 50, "ä": 17, "b": 8}
    rows = [(name, i * 7 % 53, f"text {i} é", "root") for name, n in sizes.items() for i in range(n)]
    rows += [("b", None, None, None), ("b", 5, "repeated", "x"), ("b", 5, "repeated", "x")]
    columns = ["lang", "key", "text", "root"]
    df = spark.createDataFrame(rows, "lang string, key long, text string, root string").repartition(5)
    found = merkle.manifest(df, columns, group="lang", key="key", fanout=fanout)
    assert found_tree(found.collect()) == whole_tree(rows, fanout)
    wrong = found.where(merkle.fold(F.col("leaf"), F.col("path")) != F.col("root"))
    assert wrong.count() == 0


def test_tampered_documents_are_found(spark, data_root):
    data_dir = f"{data_root}/odd"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    rows = {r.doc_id: r for r in jobs.dataset_manifest(spark, data_dir).collect()}
    assert len(rows) == len(docs)
    tampered = {d.doc_id for d in docs if d.n_chars is not None and zlib.crc32(str(d.doc_id).encode()) % 7 == 0}
    assert tampered and {r.doc_id for r in rows.values() if not r.verified} == tampered
    doc = docs[0]
    assert rows[doc.doc_id].leaf == leaf([doc.doc_id, doc.source, doc.lang, doc.n_chars, doc.text])


def test_one_row_and_none(spark):
    rows = spark.createDataFrame([(1, "en")], "key long, lang string")
    one = merkle.manifest(rows, ["key"], group="lang", key="key").first()
    assert one.leaf == one.subroot == one.root == leaf([1]) and one.path == []
    assert merkle.manifest(rows.limit(0), ["key"], group="lang", key="key").count() == 0
