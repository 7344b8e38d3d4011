"""Column dependencies and drift, against counting everything, on made-up tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from blotter.plans import column_drift
from blotter.sources.tables import SnapshotTable


def every_dependency(names, rows):
    found = {}
    for size in (1, 2):
        for determinant in combinations(range(len(names)), size):
            for column in set(range(len(names))) - set(determinant):
                groups = defaultdict(Counter)
                for row in rows:
                    if row[column] is not None and all(row[d] is not None for d in determinant):
                        groups[tuple(row[d] for d in determinant)][row[column]] += 1
                n = sum(map(Counter.total, groups.values()))
                wrong = n - sum(max(group.values()) for group in groups.values())
                if (n and wrong * 100 <= n and len(groups) * 10 <= n
                        and not any(((d,), column) in found for d in determinant if size == 2)):
                    found[determinant, column] = (n, len(groups), wrong)
    return {(", ".join(names[d] for d in determinant), names[c], *figures) for (determinant, c), figures in found.items()}


def shares(values, text):
    return sum(v <= text for v in values) / len(values)


def test_drift_is_close_to_exact_figures(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for run in range(1, 6):
        for _ in range(3000):
            wide = f"{rng.gauss(40 * (run == 4), 30):09.4f}"  # run 4 has other values
            rows.append((run, wide, rng.choice(["", "a", "é", "😀", None]), "x" if run > 2 else None, None))
    feed = spark.createDataFrame(rows, "run_id long, wide string, few string, late string, none string").repartition(7)
    table = SnapshotTable(spark, str(tmp_path / "profiles"))
    column_drift.save(table, column_drift.profile(feed.where("run_id < 4")))
    column_drift.save(table, column_drift.profile(feed.where("run_id > 2")))  # run 3 again
    found = column_drift.drift(table.read()).collect()
    assert len(found) == 20
    for r in found:
        place = ["wide", "few", "late", "none"].index(r.column_name) + 1
        now = [row[place] for row in rows if row[0] == r.run_id]
        values = [v for v in now if v is not None]
        earlier = [row[place] for row in rows if row[0] < r.run_id and row[place] is not None]
        assert (r.records, r.null_records) == (3000, 3000 - len(values))
        for estimate, exact in ((r.distinct_values, len(set(values))), (r.distinct_to_date, len({*values, *earlier}))):
            assert estimate == exact if exact < 100 else abs(estimate / exact - 1) < 0.03
        if values and earlier:
            texts = sorted({*values, *earlier})[::40 if place == 1 else 1]
            exact = max(abs(shares(values, t) - shares(earlier, t)) for t in texts)
            assert abs(r["shift"] - exact) < 0.02
            assert r["shift"] > 0.4 or (r.column_name, r.run_id) != ("wide", 4)
        else:
            assert r["shift"] is None
