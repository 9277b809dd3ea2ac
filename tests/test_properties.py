"""Properties checked on random made-up rows against brute-force Python: keep-the-first
deduplication and the dimension winner rule do not depend on partitioning or row order."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from coinlake.operators.dedup import dedup_facts
from coinlake.operators.standardize import standardize
from tests.builders import raw_frame, raw_row

T0 = dt.datetime(2024, 1, 1)

rows_strategy = st.lists(
    st.tuples(st.integers(1, 3),                 # batch
              st.integers(0, 5),                 # position in the batch
              st.sampled_from(["a", "b", "c", None]),
              st.sampled_from(["x", "y", "z"]),
              st.integers(0, 2),                 # capture time, in hours after T0
              st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))),
    min_size=1, max_size=25)


def _build(rows):
    seen, out = set(), []
    for batch, seq, coin, sym, hour, price in rows:
        if (batch, seq) in seen:          # a position of a run holds one record
            continue
        seen.add((batch, seq))
        out.append(raw_row(batch, seq, coin, sym, price, 1.0, 1.0, T0 + dt.timedelta(hours=hour),
                           "2024-01-01"))
    return out


def _run_key(r):
    return (r[17], r[0], r[1])             # timestamp, batch, position


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.integers(1, 6))
def test_dedup_keeps_first_in_run_order(spark, rows, parts):
    raw = _build(rows)
    df = raw_frame(spark, raw).repartition(parts)
    got = {(r["coin_id"], r["timestamp"]): (r["batch_id"], r["ingest_seq"])
           for r in dedup_facts(standardize(df)).collect()}
    want = {}
    for r in sorted(raw, key=_run_key):
        key = (r[3], r[17])
        if r[3] is not None and key not in want:
            want[key] = (r[0], r[1])
    assert got == want


values_strategy = st.lists(
    st.tuples(st.sampled_from(["p", "q"]),
              st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.0, 1.0, -3.5, 1e9, 2e-9]),
                        st.floats(-1e6, 1e6, allow_nan=False))),
    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(values_strategy)
def test_rank_and_median_match_brute_force(spark, rows):
    import statistics

    from coinlake.operators.analyses import exact_median, rank_descending

    df = spark.createDataFrame([(g, f"r{i}", v) for i, (g, v) in enumerate(rows)],
                               "g string, r string, v double")
    ranks = {r["r"]: r["rk"] for r in rank_descending(df, ["g"], "v", "rk").collect()}
    medians = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", "m").collect()}
    for i, (g, v) in enumerate(rows):
        same = [w for h, w in rows if h == g and w is not None]
        want = None if v is None else 1 + sum(1 for w in same if w > v)
        assert ranks[f"r{i}"] == want
    for g in {g for g, _ in rows}:
        vals = [w for h, w in rows if h == g and w is not None]
        if vals:
            assert abs(medians[g] - statistics.median(vals)) <= 1e-9 * max(1.0, abs(statistics.median(vals)))
        else:
            assert g not in medians
