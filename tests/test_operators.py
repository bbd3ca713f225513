"""Core operators against plain-Python versions on generated rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from skein.operators.dedup import latest_per_key, merge_by_key
from skein.operators.joins import hot_key_join

ROWS = st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 3)),
                          st.one_of(st.none(), st.text(alphabet="ab", max_size=2))),
                min_size=0, max_size=30)
SCHEMA = "k bigint, t bigint, v string"


def _best(rows):
    """Per key the greatest (t, v) with nulls lowest, as max(struct) orders."""
    def rank(r):
        return (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "")
    out = {}
    for r in rows:
        if r[0] not in out or rank(r) > rank(out[r[0]]):
            out[r[0]] = r
    return sorted(out.values(), key=repr)


@settings(max_examples=20, deadline=None)
@given(ROWS)
def test_latest_per_key_property(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, latest_per_key(df, ["k"], ["t"]).collect()), key=repr)
    assert got == _best(rows)


@settings(max_examples=15, deadline=None)
@given(ROWS, ROWS)
def test_merge_is_order_free_property(spark, a, b):
    da, db = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    ab = sorted(map(tuple, merge_by_key(da, db, ["k"], ["t"]).collect()), key=repr)
    ba = sorted(map(tuple, merge_by_key(db, da, ["k"], ["t"]).collect()), key=repr)
    again = sorted(map(tuple, merge_by_key(merge_by_key(da, db, ["k"], ["t"]), db, ["k"], ["t"]).collect()), key=repr)
    assert ab == ba == again == _best(a + b)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 3)), max_size=40),
       st.lists(st.one_of(st.none(), st.integers(0, 3)), max_size=6),
       st.sampled_from(["inner", "left"]), st.integers(1, 6))
def test_hot_key_join_property(spark, big_keys, small_keys, how, per_task):
    big = spark.createDataFrame([(i, k) for i, k in enumerate(big_keys)], "bid bigint, bk bigint")
    small = spark.createDataFrame([(j, k) for j, k in enumerate(small_keys)], "sid bigint, sk bigint")
    got = sorted(map(tuple, hot_key_join(big, small, "bk", "sk", how, per_task).collect()), key=repr)
    want = []
    for i, k in enumerate(big_keys):
        matches = [(j, s) for j, s in enumerate(small_keys) if k is not None and s == k]
        want += [(i, k, j, s) for j, s in matches] or ([(i, k, None, None)] if how == "left" else [])
    assert got == sorted(want, key=repr)
