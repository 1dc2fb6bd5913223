"""Properties of the keyed upsert, checked on generated batches."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from snapline.operators.merge import upsert, upsert_by_union

SCHEMA = "id string, v string"
ids = st.text(alphabet="abcAB ", min_size=1, max_size=3)
values = st.one_of(st.none(), st.text(alphabet="xyé", max_size=2))
tables = st.dictionaries(ids, values, max_size=8)


def as_rows(d):
    return sorted(d.items())


@settings(max_examples=12, deadline=None)
@given(target=tables, batch=tables, parts=st.integers(min_value=1, max_value=5))
def test_upsert_laws(spark, target, batch, parts):
    t = spark.createDataFrame(as_rows(target), SCHEMA).repartition(parts)
    b = spark.createDataFrame(as_rows(batch), SCHEMA)
    once = sorted(tuple(r) for r in upsert(t, b).collect())
    expected = sorted({**target, **batch}.items())
    assert once == expected  # batch rows win, target rows without a batch key stay, keys are the union
    twice = sorted(tuple(r) for r in upsert(upsert(t, b), b).collect())
    assert twice == once  # idempotent
    assert sorted(tuple(r) for r in upsert_by_union(t, b).collect()) == once


folder_names = st.sampled_from(
    ["2024012906", "2024013006", "2024013018", "20240130", "20240130180", "202401301x", "２０２４０１３００６",
     "2024013006 ", "archive_01", "tmp", "9999999999"]
)
leaf_names = st.sampled_from(["coreapi_SUCCESS", "_hidden", ".dot", "part-0.parquet", "x"])
keys = st.lists(
    st.tuples(folder_names, st.sampled_from(["", "livemode/", "testmode/", "livemode/charges/", "_temporary/"]), leaf_names),
    min_size=1,
    max_size=12,
    unique=True,
)


batch_rows = st.lists(
    st.tuples(st.sampled_from(["s1", "s2"]), st.one_of(st.none(), st.sampled_from(["a", "b", "A", "c "])), st.sampled_from(["x", "y"])),
    max_size=14,
)


@settings(max_examples=12, deadline=None)
@given(rows=batch_rows, parts=st.integers(min_value=1, max_value=4))
def test_key_checks_and_quarantine_match_brute_force(spark, rows, parts):
    from collections import Counter

    from snapline.operators.keys import check_keys, key_violations, split_bad_keys

    df = spark.createDataFrame(rows, "snapshot string, id string, v string").repartition(parts)
    counts = Counter((s, i) for s, i, _ in rows)
    expected = [(s, i, n) for (s, i), n in counts.items() if i is None or n > 1]
    got = sorted((tuple(r) for r in key_violations(df, "id", by=("snapshot",)).collect()), key=repr)
    assert got == sorted(expected, key=repr)

    clean, bad = split_bad_keys(df, "id", by=("snapshot",))
    bad_rows = Counter((r["snapshot"], r["id"], r["v"], r["reason"]) for r in bad.collect())
    want_bad = Counter(
        (s, i, v, "null_id" if i is None else "repeated_id") for s, i, v in rows if i is None or counts[(s, i)] > 1
    )
    assert bad_rows == want_bad
    assert Counter(tuple(r) for r in clean.collect()) == Counter(r for r in rows if r[1] is not None and counts[(r[0], r[1])] == 1)

    whole = Counter(i for _, i, _ in rows)
    check = check_keys(df.select("id"))
    assert check.rows == len(rows)
    assert check.violating_rows == sum(n for i, n in whole.items() if i is None or n > 1)
