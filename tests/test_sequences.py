"""Block-wise run detection equals a plain ordered loop, whatever the block width."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from telesure.operators import sequences as S


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for eid in rnd.sample(range(1, 3 * n), n):
        g = rnd.choice([1, 1, 1, 1, 2, 3, None]) if rnd.random() > 0.02 else 4
        state = rnd.choice([True, True, False, None])
        rows.append((g if g is not None else 9, eid, state, rnd.randint(0, 100)))
    # copies of some elements (identical rows)
    rows += [rows[i] for i in rnd.sample(range(len(rows)), 25)]
    rnd.shuffle(rows)
    return rows


def _brute(rows, keep_true: bool):
    """(group, run_no, state, first, last, n, total) by a plain loop."""
    by_group = {}
    for g, eid, state, w in set(rows):
        by_group.setdefault(g, {})[eid] = (state, w)
    out = []
    for g, elems in by_group.items():
        run_no, runs, cur, prev = 0, [], None, object()
        for eid in sorted(elems):
            state, w = elems[eid]
            if cur is not None and state == prev:
                cur["last"], cur["n"], cur["w"] = eid, cur["n"] + 1, cur["w"] + w
            elif state == prev and cur is None:
                pass
            else:
                if cur is not None:
                    runs.append(cur)
                cur = None
                if not keep_true or state is True:
                    run_no += 1
                    cur = {"no": run_no, "state": state, "first": eid, "last": eid, "n": 1, "w": w}
            prev = state
        if cur is not None:
            runs.append(cur)
        out += [(g, r["no"], r["state"], r["first"], r["last"], r["n"], r["w"]) for r in runs]
    return sorted(out, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("width", [1, 3, 17, 1 << 20])
@pytest.mark.parametrize("keep_true", [True, False])
def test_list_runs_matches_loop(spark, width, keep_true):
    rows = _rows(seed=width + keep_true)
    df = spark.createDataFrame(rows, "g long, eid long, state boolean, w long")
    runs = S.list_runs(
        df,
        ["g"],
        "eid",
        F.col("state"),
        S.KEEP_TRUE if keep_true else None,
        sums={"w": F.col("w")},
        block_width=width,
    )
    got = sorted(
        tuple(r)
        for r in runs.select("g", "run_no", "state", "first_key", "last_key", "n_elements", "w").collect()
    )
    assert got == _brute(rows, keep_true)


@pytest.mark.parametrize("width", [1, 5, 1 << 20])
def test_count_runs_matches_loop(spark, width):
    rows = _rows(seed=99)
    df = spark.createDataFrame(rows, "g long, eid long, state boolean, w long")
    counted = S.count_runs(df, ["g"], "eid", F.coalesce(F.col("state"), F.lit(False)), block_width=width)
    got = {r["g"]: (r["n_runs"], r["n_elements"]) for r in counted.collect()}
    fixed = [(g, e, bool(s), w) for g, e, s, w in rows]
    expected = {}
    for g, no, state, first, last, n, w in _brute(fixed, True):
        expected[g] = expected.get(g, 0) + 1
    distinct = {}
    for g, e, s, w in set(fixed):
        distinct.setdefault(g, set()).add(e)
    for g in distinct:
        assert got[g] == (expected.get(g, 0), len(distinct[g]))


@pytest.mark.parametrize("width", [1, 2, 1 << 20])
def test_number_distinct_is_dense_rank(spark, width):
    rows = [(1, 10), (1, 30), (1, 30), (1, 20), (2, 5), (2, 7), (3, 1)] + [(4, i) for i in range(0, 60, 3)]
    df = spark.createDataFrame(rows, "o long, a long")
    got = {(r["o"], r["a"]): r["n"] for r in S.number_distinct(df, ["o"], "a", block_width=width).collect()}
    expected = {}
    for o in {o for o, _ in rows}:
        for i, a in enumerate(sorted({a for oo, a in rows if oo == o}), start=1):
            expected[(o, a)] = i
    assert got == expected


@pytest.mark.parametrize("width", [1, 4, 1 << 20])
def test_with_previous_matches_lag(spark, width):
    rows = _rows(seed=5, n=200)
    df = spark.createDataFrame(rows, "g long, eid long, state boolean, w long")
    got = {
        (r["g"], r["eid"]): (r["has_prev"], r["prev_w"])
        for r in S.with_previous(df, ["g"], "eid", ["w"], block_width=width).collect()
    }
    expected = {}
    by_group = {}
    for g, e, s, w in set(rows):
        by_group.setdefault(g, {})[e] = w
    for g, elems in by_group.items():
        prev = None
        for e in sorted(elems):
            expected[(g, e)] = (prev is not None, elems[prev] if prev is not None else None)
            prev = e
    assert got == expected
