"""Passages that an earlier document holds already, found by a depth-limited radix sort of all suffixes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.llm import suffixes
from snapline.llm.scratch import saved

#: Bytes of the first digit, which decides where a suffix is sorted.
DIGIT = 16
#: A run of suffixes: where it begins times this, plus how many there are.
RUN = 64
#: Texts are worked on in pieces of this size, so that the arrays stay in the processor's cache.
PIECE = 1 << 18

#: Bytes of text whose suffixes are sorted together, on average. Larger corpora have more groups, not larger ones.
BUCKET_BYTES = 4 << 20

_FOUND = "id long, part int, bucket int, run long, settled boolean"
_Columns = dict[str, np.ndarray]


def _pack(columns: _Columns, widths: dict[str, int]) -> bytes:
    """Numbers in ``widths`` bytes each, all first bytes first, compressed."""
    planes = [np.ascontiguousarray(columns[c].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :w].T).tobytes() for c, w in widths.items()]
    return zstandard.compress(b"".join(planes), 1)


def _unpack(packed: list[bytes], widths: dict[str, int]) -> _Columns:
    parts = [np.frombuffer(zstandard.decompress(p), np.uint8).reshape(sum(widths.values()), -1) for p in packed]
    planes, at, columns = np.concatenate(parts, axis=1), 0, {}
    for name, width in widths.items():
        number = np.zeros((planes.shape[1], 8), np.uint8)
        number[:, :width] = planes[at : at + width].T
        columns[name], at = number.view("<u8").ravel(), at + width
    return columns


#: Ids are sent with their order kept, as unsigned numbers.
_SIGN = np.uint64(1 << 63)
_REGION = {"digit": 5, "whole": 6, "id": 8, "part": 2, "run": 6}
_SUFFIX = {"id": 8, "part": 2, "run": 6, "size": 1}


def _later(order: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of the sorted rows have a greater id than the least of their group."""
    least = np.minimum.reduceat(ids[order], starts)
    return ids[order] > np.repeat(least, np.diff(np.append(starts, len(order))))


def _changes(*sorted_columns: np.ndarray) -> np.ndarray:
    changed = np.zeros(len(sorted_columns[0]), bool)
    changed[:1] = True
    for column in sorted_columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def _by_bucket(buckets: np.ndarray, columns: _Columns, widths: dict[str, int]) -> Iterator[tuple[int, bytes]]:
    order = np.argsort(buckets, kind="stable")
    edges = np.append(_changes(buckets[order]), len(order))
    for low, high in zip(edges[:-1], edges[1:]):
        rows = order[low:high]
        yield int(buckets[rows[0]]), _pack({c: columns[c][rows] for c in widths}, widths)


def _send_regions(length: int, buckets: int) -> Callable:
    """First pass, where the texts lie: one entry for each run of suffixes with a common anchor."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            ids = batch.column("id").to_numpy().view(np.uint64) ^ _SIGN
            parts = batch.column("part").to_numpy().astype(np.uint64)
            found, at = defaultdict(list), 0
            while at < len(texts):
                first, pieces, size = at, [], 0
                while at < len(texts) and (not pieces or size < PIECE):
                    pieces.append(texts[at].as_buffer())
                    size += pieces[-1].size
                    at += 1
                ends = np.cumsum([p.size for p in pieces])
                regions = suffixes.regions(np.frombuffer(b"".join(pieces), np.uint8), ends, length, DIGIT)
                doc = np.searchsorted(ends, regions.start, side="right")
                start = regions.start - np.concatenate(([0], ends))[doc]
                for name, values in {"digit": regions.digit, "whole": regions.whole, "id": ids[first + doc], "part": parts[first + doc], "run": start * RUN + regions.count}.items():
                    found[name].append(values)
            if found:
                columns = {name: np.concatenate(values) for name, values in found.items()}
                target = (columns["digit"] >> np.uint64(40)) % np.uint64(buckets)
                rows = list(_by_bucket(target, columns, _REGION))
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["bucket", "packed"])

    return send


def _rows(bucket: int, columns: _Columns, chosen: np.ndarray, settled: np.ndarray) -> pa.Table:
    return pa.table({
        "id": (columns["id"][chosen] ^ _SIGN).view(np.int64),
        "part": columns["part"][chosen].astype(np.int32),
        "bucket": np.full(len(chosen), bucket, np.int32),
        "run": columns["run"][chosen].astype(np.int64),
        "settled": settled,
    })


def _compare_regions(group: pa.Table) -> pa.Table:
    """Whole regions of an earlier document are settled. Others that share the first digit go on to the next pass."""
    columns = _unpack(group["packed"].to_pylist(), _REGION)
    order = np.lexsort((columns["whole"], columns["digit"]))
    repeated = _later(order, _changes(columns["digit"][order], columns["whole"][order]), columns["id"])
    rest = order[~repeated]
    starts = _changes(columns["digit"][rest])
    ids = columns["id"][rest]
    several = np.repeat(np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts), np.diff(np.append(starts, len(rest))))
    chosen = np.concatenate((order[repeated], rest[several]))
    return _rows(group["bucket"][0].as_py(), columns, chosen, np.arange(len(chosen)) < repeated.sum())


def _send_suffixes(length: int) -> Callable:
    """Second pass: the bytes of the regions that are still open."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, texts = defaultdict(lambda: defaultdict(list)), defaultdict(list)
            for doc, part, packed, runs in zip(*(batch.column(c).to_pylist() for c in ("id", "part", "packed", "open"))):
                text = zstandard.decompress(packed)
                for run in runs:
                    bucket, (start, count) = run["bucket"], divmod(run["run"], RUN)
                    texts[bucket].append(text[start : start + count + length - 1])
                    for name, value in (("id", doc % (1 << 64) ^ (1 << 63)), ("part", part), ("run", run["run"]), ("size", count)):
                        columns[bucket][name].append(value)
            rows = [(b, _pack({c: np.array(v, np.uint64) for c, v in columns[b].items()}, _SUFFIX), zstandard.compress(b"".join(texts[b]), 1)) for b in texts]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], ["bucket", "packed", "texts"])

    return send


def repeated_suffixes(data: np.ndarray, places: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes have the same first ``length`` bytes as one with a smaller owner.

    Sorts by eight bytes at a time, most significant first. Each pass orders only within the groups
    that the last one left, and drops those with a single owner. Groups left after the last pass are
    exactly the suffixes that agree in all ``length`` bytes.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray((len(data) + 1,), ">u8", padded, strides=(1,))
    rows, group = np.arange(len(places)), np.zeros(len(places), np.int64)
    for depth in range(0, length, 8):
        if not len(rows):
            break
        digit = eight[places[rows] + min(depth, length - 8)].astype(np.uint64)
        order = np.lexsort((digit, group))
        rows, starts = rows[order], _changes(group[order], digit[order])
        sizes = np.diff(np.append(starts, len(rows)))
        several = np.minimum.reduceat(owners[rows], starts) != np.maximum.reduceat(owners[rows], starts)
        rows, group = rows[np.repeat(several, sizes)], np.repeat(np.flatnonzero(several), sizes[several])
    repeated = np.zeros(len(places), bool)
    if len(rows):
        repeated[rows] = _later(np.arange(len(rows)), _changes(group), owners[rows])
    return repeated


def _compare_suffixes(length: int) -> Callable:
    def compare(group: pa.Table) -> pa.Table:
        columns = _unpack(group["packed"].to_pylist(), _SUFFIX)
        data = np.frombuffer(b"".join(zstandard.decompress(t) for t in group["texts"].to_pylist()), np.uint8)
        counts = columns["size"].astype(np.int64)
        region = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(region)) - np.repeat(np.cumsum(counts) - counts, counts)
        begins = np.cumsum(counts + length - 1) - (counts + length - 1)
        repeated = repeated_suffixes(data, begins[region] + within, columns["id"][region], length)
        chosen = np.flatnonzero(repeated)
        starts = _changes(region[chosen], chosen - np.arange(len(chosen)))
        sizes = np.diff(np.append(starts, len(chosen)))
        first = chosen[starts]
        begin = columns["run"][region[first]].astype(np.int64) // RUN + within[first]
        runs = {"id": columns["id"][region[first]], "part": columns["part"][region[first]], "run": begin * RUN + sizes}
        return _rows(group["bucket"][0].as_py(), runs, np.arange(len(first)), np.ones(len(first), bool))

    return compare


def _cut(length: int) -> Callable:
    """Last pass: takes the bytes under all repeated suffixes out of each text."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for packed, runs in zip(batch.column("packed").to_pylist(), batch.column("runs")):
                text = zstandard.decompress(packed)
                if not runs.is_valid:
                    kept.append(text)
                    spans.append([])
                    continue
                start, count = np.divmod(runs.values.to_numpy(), RUN)
                edges = np.zeros(len(text) + 1, np.int32)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + count + length - 1, -1)
                covered = np.cumsum(edges[:-1]) > 0
                borders = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False])).astype(np.int8))).reshape(-1, 2)
                kept.append(np.frombuffer(text, np.uint8)[~covered].tobytes())
                spans.append([{"start": a, "end": b} for a, b in borders.tolist()])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), pa.array(spans, span)], ["id", "kept", "removed"])

    return cut


def without_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, kept, removed)``: each text in UTF-8 without the passages that earlier documents hold.

    A byte goes if it lies in ``length`` bytes (24 to 79) that also occur in one text of a document
    with a smaller id. Only the given texts count, not what is left of them. ``removed`` has the
    maximal removed spans, in bytes. NULL texts count as empty; rows without an id are the last and
    don't affect each other, nor do rows with the same id.

    The suffixes of all texts are sorted by their first ``length`` bytes, one digit after another.
    The first pass needs no texts: neighbouring suffixes with a common anchor travel as one entry of
    hashes, about one for every 17 bytes. A region that an earlier document has as a whole is settled
    by that. Regions that share only the digit at their anchor are sorted by their bytes.
    """
    if not 24 <= length <= DIGIT + RUN - 1:
        raise ValueError("length must be between 24 and 79 bytes")
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(F.col(text_col)).cast("bigint"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    given = docs.select(F.col(id_col).alias("given"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = given.select(F.coalesce(F.col("given").cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.pmod(F.xxhash64("text"), F.lit(1 << 16)).cast("int").alias("part"), "text", "given")
    regions = texts.select("id", "part", "text").mapInArrow(_send_regions(length, buckets), "bucket int, packed binary")
    first = saved(regions.groupBy("bucket").applyInArrow(_compare_regions, _FOUND), "regions")

    compress = F.arrow_udf(_compressed, "binary")
    packed = texts.select("id", "part", compress("text").alias("packed"), "given")
    still_open = first.where("NOT settled").groupBy("id", "part").agg(F.collect_list(F.struct("bucket", "run")).alias("open"))
    bytes_left = packed.drop("given").join(still_open, ["id", "part"]).mapInArrow(_send_suffixes(length), "bucket int, packed binary, texts binary")
    second = saved(bytes_left.groupBy("bucket").applyInArrow(_compare_suffixes(length), _FOUND), "suffixes")

    runs = first.where("settled").unionByName(second).groupBy("id", "part").agg(F.collect_list("run").alias("runs"))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = packed.join(runs, ["id", "part"], "left").select(F.col("given").alias("id"), "packed", "runs")
    return rows.mapInArrow(_cut(length), f"id {kind}, kept binary, removed array<struct<start: long, end: long>>").withColumnRenamed("id", id_col)


def _compressed(texts: pa.Array) -> pa.Array:
    return pa.array([zstandard.compress(t.as_buffer(), 3) for t in texts], pa.binary())
