"""snapline: keep warehouse tables in step with periodic Parquet snapshot exports, on Spark.

A payments provider drops a full export of its objects into a bucket, one top-level folder per
delivery (``YYYYMMDDHH``), and marks a delivery complete with ``<folder>/livemode/coreapi_SUCCESS``.
snapline finds the newest complete delivery, projects and validates each exported table against a
typed, keyed spec, upserts it into a warehouse target (versioned Parquet or JDBC), records the load
in a ledger so reruns are no-ops, and purges expired deliveries.  Around that job it offers the
bucket, ledger, catalog and data-quality reports a data team needs to operate it.
"""

from snapline.specs import TABLE_SPECS, TableSpec, spec_for

__all__ = ["TABLE_SPECS", "TableSpec", "spec_for"]
