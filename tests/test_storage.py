"""One root works for Spark and for direct file access, whichever scheme it is given with."""

from __future__ import annotations

import pytest
from pyarrow import fs as pafs

from snapline.sources import storage


@pytest.mark.parametrize("root", ["s3://bucket/exports/", "s3a://bucket/exports", "s3n://bucket/exports"])
def test_s3_roots_are_translated_for_each_reader(root, monkeypatch):
    asked = []
    monkeypatch.setattr(storage.pafs, "FileSystem", type("Fs", (), {"from_uri": staticmethod(lambda uri: (asked.append(uri), (None, "bucket/exports/"))[1])}))
    assert storage.resolve(root) == (None, "bucket/exports")
    assert asked[0].startswith("s3://bucket/exports")
    assert storage.spark_path(root, "2024", "x") == "s3a://bucket/exports/2024/x"


@pytest.mark.parametrize("root", ["/data/exports", "file:/data/exports/", "file:///data/exports"])
def test_local_roots(root):
    filesystem, path = storage.resolve(root)
    assert isinstance(filesystem, pafs.LocalFileSystem) and path == "/data/exports"
