"""Blocked ordered scans against a plain per-key loop.

Keys, orders and values are made up for the test; orders jump across
several blocks, and one key has a single row.
"""

from __future__ import annotations

import random

from pollwise.operators import scans


def make_rows():
    rng = random.Random(7)
    rows = []
    for key in ("hot", "cold", "one"):
        n = {"hot": 300, "cold": 40, "one": 1}[key]
        orders = sorted(rng.sample(range(0, 6 << scans.BLOCK_BITS), n))
        rows += [(key, o, rng.randint(-5, 20)) for o in orders]
    rng.shuffle(rows)
    return rows


def brute(rows):
    out = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        for i, (_, o, v) in enumerate(mine):
            later = [x[2] for x in mine[i + 1 :]]
            out[(key, o)] = (
                sum(x[2] for x in mine[: i + 1]),
                sum(x[2] for x in mine[:i]),
                sum(x[2] for x in mine),
                min(later) if later else None,
                mine[i - 1][2] if i else None,
            )
    return out


def test_scans_equal_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    incl = scans.running_sum(df, ["k"], "o", "v", "s")
    excl = scans.running_sum(df, ["k"], "o", "v", "s0", inclusive=False, total="t")
    mins = scans.later_min(df, ["k"], "o", "v", "m")
    prev = scans.previous(df, ["k"], "o", ["v"])
    got = (
        incl.join(excl.drop("v"), ["k", "o"])
        .join(mins.drop("v"), ["k", "o"])
        .join(prev.drop("v"), ["k", "o"])
        .collect()
    )
    assert len(got) == len(rows)
    assert {(r["k"], r["o"]): (r["s"], r["s0"], r["t"], r["m"], r["prev_v"]) for r in got} == brute(rows)
