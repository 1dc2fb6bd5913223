"""Listing, marker probes, footer reads and the purge."""

from __future__ import annotations

import os
from snapline.sources.snapshot_scan import file_footers, plan_conform
from snapline.specs import spec_for
from trees import CHARGES, basic_tables, delivery, write


def test_footers_of_every_file_are_read(spark, workdir):
    delivery(workdir, "2024013006", basic_tables())
    write(workdir, "2024013006/livemode/charges/part-1.parquet", [], CHARGES)
    files = [f"2024013006/livemode/charges/part-{i}.parquet" for i in range(2)]
    footers = file_footers(spark, workdir, files)
    expected = [(f, i + 1, name, 2 * (f == files[0])) for f in files for i, name in enumerate(CHARGES.names)]
    assert sorted((r["file"], r["position"], r["column_name"], r["num_rows"]) for r in footers.collect()) == sorted(expected)
    plan = plan_conform(footers, spec_for("charges"))
    assert [(len(types), found) for types, found in plan.groups] == [(6, files)] and plan.missing == {} and plan.files == 2
    lacking = plan_conform(footers.where("column_name <> 'currency' OR file LIKE '%1.parquet'"), spec_for("charges"))
    assert lacking.missing == {files[0]: ["currency"]}
