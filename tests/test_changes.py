"""Loads that store only their changes: readers, folding and undoing give what full rewrites would."""

from __future__ import annotations

import os
import random
import threading
from itertools import count

import pytest
from snapline.sinks.parquet_store import ParquetWarehouse
from snapline.sources.storage import CREATE_IF_ABSENT, create_on_store
from snapline.specs import spec_for

SPEC = spec_for("products")


def _batches(rng: random.Random, loads: int) -> list[dict[str, str | None]]:
    return [{f"prod_{i}": rng.choice(["a", "b", None]) for i in rng.sample(range(12), rng.randint(0, 8))} for _ in range(loads)]


def _frame(spark, rows: dict):
    return spark.createDataFrame(list(rows.items()), SPEC.schema)


def _rows(df) -> dict:
    return {r["id"]: r["name"] for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_load_can_be_undone(spark, workdir, seed):
    rng = random.Random(seed)
    store = ParquetWarehouse(workdir, buckets=2, undoable=True)
    first = {"prod_0": "old", "prod_99": "kept"}
    store.initialise(_frame(spark, first), SPEC)
    loads = dict(enumerate(_batches(rng, 5)))
    for i, batch in loads.items():
        store.add_changes(spark, SPEC, _frame(spark, batch), f"run{i}", str(i), compare=i != 2)
    expected = lambda: {k: v for rows in (first, *loads.values()) for k, v in rows.items()}
    assert _rows(store.read(spark, SPEC)) == expected()
    for i in rng.sample(range(5), 5):
        store.undo_load(spark, SPEC, str(i), f"undo{i}")
        del loads[i]
        assert _rows(store.read(spark, SPEC)) == expected(), i
        if len(loads) == 2:
            store.fold(spark, SPEC, "fold", keep=2)


def test_folding_changes_nothing_for_readers(spark, workdir):
    store = ParquetWarehouse(workdir, buckets=2)
    store.initialise(_frame(spark, {"prod_1": "a", "prod_2": None}), SPEC)
    store.apply_batch(spark, SPEC, _frame(spark, {"prod_1": "b", "prod_2": None}), "r1", "first")
    store.apply_batch(spark, SPEC, _frame(spark, {"prod_1": "a", "prod_3": "c"}), "r2", "second")
    origin = lambda: sorted(tuple(r) for r in store.read_with_origin(spark, SPEC).collect())
    assert origin() == [("prod_1", "a", "second"), ("prod_2", None, None), ("prod_3", "c", "second")]
    version = store.current_version("products")
    stored = spark.read.parquet(*(store._path("tables", "products", c.name) for c in version.changes))
    assert stored.count() == 3  # prod_2 never changed
    before = origin()
    assert store.fold(spark, SPEC, "r3").changes == () and origin() == before
    assert store.fold(spark, SPEC, "r4").number == version.number + 1  # nothing left to fold
    with pytest.raises(ValueError, match="folded"):
        store.undo_load(spark, SPEC, "second", "r5")
    assert origin() == before


def test_a_load_reads_the_target_without_shuffling_it(spark, workdir, capsys):
    store = ParquetWarehouse(workdir, buckets=2)
    store.initialise(_frame(spark, {f"prod_{i}": "a" for i in range(50)}), SPEC)
    for i in range(2):
        store.add_changes(spark, SPEC, _frame(spark, {f"prod_{i}": "b"}), f"r{i}", str(i))
    staged = store.stage(spark, _frame(spark, {"prod_7": "c"}), SPEC, "r9")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store._changed_rows(spark, SPEC, store.current_version("products"), staged).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert capsys.readouterr().out.split("\n\n")[0].count("Exchange") == 1  # the earlier changes


class ObjectStore:
    """A store as the tests need it: files appear when closed, and a rename replaces the target."""

    def __init__(self, conditional: bool, scheme: str = "s3a", lose_answers: bool = False):
        self.files: dict[str, bytes] = {}
        self.conditional, self.scheme, self.lose_answers = conditional, scheme, lose_answers
        self.lock = threading.Lock()

    def hasPathCapability(self, path, name):
        return self.conditional and name == CREATE_IF_ABSENT

    def getScheme(self):
        return self.scheme

    def exists(self, path):
        return path in self.files

    def open(self, path):
        data = iter(self.files[path])
        return type("In", (), {"read": lambda _: next(data, -1), "close": lambda _: None})()

    def createFile(self, path):
        return _Builder(self, path)

    def create(self, path, overwrite):
        return _Builder(self, path).build()

    def rename(self, source, target):
        if self.scheme == "hdfs" and target in self.files:
            return False
        self.files[target] = self.files.pop(source)
        return True

    def delete(self, path, recursive):
        self.files.pop(path, None)


class _Builder:
    def __init__(self, store, path):
        self.store, self.path, self.only_new, self.data = store, path, False, b""

    def create(self):
        return self

    recursive = build = create

    def must(self, option, value):
        self.only_new = option == CREATE_IF_ABSENT
        return self

    def write(self, data):
        self.data += bytes(data)

    def close(self):
        with self.store.lock:
            if self.only_new and self.path in self.store.files:
                raise OSError("412 Precondition Failed")
            self.store.files[self.path] = self.data
        if self.store.lose_answers and self.only_new:
            raise OSError("412 Precondition Failed, after a retry")


@pytest.mark.parametrize("store", [ObjectStore(True), ObjectStore(False, "hdfs"), ObjectStore(True, lose_answers=True)], ids=["objects", "hdfs", "lost answer"])
def test_exactly_one_of_many_commits_of_a_version_succeeds(store):
    drafts, won = count(), []

    def commit(i: int) -> None:
        if create_on_store(store, "commits/1", f"draft{next(drafts)}", f"writer {i}".encode()):
            won.append(i)

    threads = [threading.Thread(target=commit, args=(i,)) for i in range(20 if store.conditional else 1)]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    commit(99)
    assert len(won) == 1 and store.files == {"commits/1": f"writer {won[0]}".encode()}


def test_stores_that_can_t_refuse_a_file_are_turned_away():
    with pytest.raises(NotImplementedError):
        create_on_store(ObjectStore(False), "commits/1", "draft", b"x")
    assert not os.path.exists("commits/1")
