"""Readers: the bucket listing, snapshot tables (with per-file conformance), the ledger and catalogs."""
