"""Approximate reports against exact counts, identity clusters against union-find, the risk model."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from snapline.plans import batch_reports, lake, payment_reports


@pytest.fixture(scope="module")
def latest_charges(spark, sf001):
    return lake.delivery(spark, sf001, "charges").toPandas()


def test_distinct_customers_by_day_within_tolerance(spark, sf001, latest_charges):
    got = {r["day"]: r["customers"] for r in payment_reports.approx_distinct_customers_by_day(spark, sf001).collect()}
    paying = latest_charges.dropna(subset=["customer_id"])
    exact = paying.groupby(paying["created"].dt.date)["customer_id"].nunique().to_dict()
    assert set(got) == {d for d in exact}
    for day, n in exact.items():
        assert abs(got[day] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantile_ranks_within_tolerance(spark, sf001, latest_charges):
    ok = latest_charges[(latest_charges.status == "succeeded") & latest_charges.amount.notna()]
    for r in payment_reports.approx_amount_quantiles(spark, sf001).collect():
        group = sorted(ok[ok.currency == r["currency"]].amount.astype(int)) if r["currency"] is not None else sorted(ok[ok.currency.isna()].amount.astype(int))
        n = len(group)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            value = r[name]
            assert value in group
            ranks = [i + 1 for i, v in enumerate(group) if v == value]
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_customers_match_the_bounds(spark, sf001, latest_charges):
    n = len(latest_charges)
    exact = Counter(latest_charges.customer_id.dropna())
    got = {r["customer_id"]: r["approx_charges"] for r in payment_reports.approx_heavy_customers(spark, sf001).collect()}
    assert None not in got
    for c, k in exact.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.005 * n:
            assert c not in got
    for c, k in got.items():
        assert abs(k - exact[c]) <= 0.005 * n


def test_audit_sample_is_reproducible_and_stratified(spark, sf001, latest_charges):
    a = payment_reports.audit_sample_charges(spark, sf001)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    rows_b = sorted(map(tuple, payment_reports.audit_sample_charges(spark, sf001).collect()), key=repr)
    assert rows_a == rows_b
    per_status = Counter(r[1] for r in rows_a)
    for status, n in Counter(latest_charges.status.where(latest_charges.status.notna(), None)).items():
        k = per_status.get(status, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    other = payment_reports.audit_sample_charges(spark, sf001, seed=7)
    assert sorted(map(tuple, other.collect()), key=repr) != rows_a


def _email(e):
    if e is None:
        return None
    k = e.strip().lower()
    return k or None


def _phone(p):
    if p is None:
        return None
    d = re.sub(r"[^0-9]", "", p)
    if len(d) == 11 and d.startswith("1"):
        d = d[1:]
    return d if len(d) >= 7 else None


def test_identity_clusters_match_union_find(spark, sf001):
    rows = lake.delivery(spark, sf001, "customers").select("id", "email", "phone").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(set)
    for r in rows:
        if r["id"] is None:
            continue
        for key in (("e", _email(r["email"])), ("p", _phone(r["phone"]))):
            if key[1] is not None:
                owners[key].add(r["id"])
    for ids in owners.values():
        ids = sorted(ids)
        for other in ids[1:]:
            parent[find(other)] = find(ids[0])
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    expected = {x: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for x in g}
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in payment_reports.customer_identity_clusters(spark, sf001).collect()}
    assert got == expected and got


def test_delinquency_scores_rank_held_out_customers(spark, sf001):
    scores = {r["customer_id"]: r["score"] for r in payment_reports.delinquency_model(spark, sf001).collect()}
    labels = dict(
        duckdb.sql(
            f"SELECT id, any_value(delinquent) FROM '{sf001}/snap_customers.parquet' "
            "WHERE snapshot = '2024053106' AND delinquent IS NOT NULL GROUP BY id"
        ).fetchall()
    )
    held = {c: labels[c] for c in scores}
    assert all(re.search("[a-z]$", c) for c in held) and all(0.0 <= s <= 1.0 for s in scores.values())
    pos = [scores[c] for c, y in held.items() if y]
    neg = [scores[c] for c, y in held.items() if not y]
    assert len(pos) >= 30 and len(neg) >= 30
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.68


def test_column_null_profile_matches_pandas(spark, sf001):
    from snapline.specs import EXPORTED_TABLES

    got = {(r["table_name"], r["column_name"]): (r["null_count"], r["row_count"])
           for r in batch_reports.column_null_profile(spark, sf001).collect()}
    latest = lake.latest_delivery(spark, sf001)
    expected = {}
    for t in EXPORTED_TABLES:
        frame = duckdb.sql(f"SELECT * FROM '{sf001}/snap_{t}.parquet' WHERE snapshot = '{latest}'").df()
        for c in list(frame.columns)[2:]:
            expected[(t, c)] = (int(frame[c].isna().sum()), len(frame))
    assert got == expected


def test_shuffled_chain_and_widely_shared_key_form_the_right_clusters(spark):
    from snapline.operators.identity import identity_clusters

    # Made-up accounts: a chain of 2,000 in random order, each sharing its phone or e-mail with the
    # next, and 1,000 accounts that all give one e-mail address.
    order = list(range(2000))
    random.Random(5).shuffle(order)
    rows = []
    for place, account in enumerate(order):
        email, phone = (place + 1) // 2, place // 2
        rows.append((f"cus_{account:05d}", f"a{email}@x.test", f"555{phone:07d}"))
    rows += [(f"cus_z{i:04d}", " Shared@x.test", None) for i in range(1000)]
    customers = spark.createDataFrame(rows, "id string, email string, phone string")
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity_clusters(customers).collect()}
    assert got == {i: ("cus_00000", 2000) if i < "cus_z" else ("cus_z0000", 1000) for i, _, _ in rows}


def test_components_ignore_edges_that_link_nothing(spark):
    from snapline.operators.components import connected_components

    edges = spark.createDataFrame([(1, 1), (None, 2), (3, None), (5, 4), (4, 5), (6, 5)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(4, 4), (5, 4), (6, 4)}
    assert connected_components(edges.limit(0)).collect() == []
