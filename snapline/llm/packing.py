"""Token sequences of equal length, packed from documents with little padding."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapline.llm.scratch import saved

#: How a byte-level BPE vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizer.json``, whose ids are in the order of its merges.

    The file writes each byte as one printable character; those that are not printable follow from
    character 256 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


#: White space so long that the fast encoder, which tries every end of a run, might give up.
_LONG_RUN = re.compile(r"\s{100000}")


def load_encoder(path: str) -> Callable[[str], list[int]]:
    """A function from texts to token ids. Texts with very long white space take the vocabulary file's own, slower library."""
    fast = load_tokenizer(path)

    def encode(text: str) -> list[int]:
        if _LONG_RUN.search(text):
            return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``length`` tokens: ``(doc_id, start, length, ids, doc_tokens)``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers. Each document ends with
    ``end_id``, so an empty or NULL text is one token. ``tokenizer`` is a path that every executor
    can read.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                rows += [(doc, at, min(length, len(ids) - at), ids[at : at + length].tobytes(), len(ids)) for at in range(0, len(ids), length)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (batch.schema.types[0], pa.int64(), pa.int64(), pa.binary(), pa.int64()))], ["doc_id", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(pieces, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size: largest first, each into the first bin with room.

    The bins are the leaves of a tournament tree whose nodes hold the most room below them, so the
    first bin with room is found from the root in a step per level.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable"):
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, group_pieces: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places every token of ``docs`` in a sequence: pieces with ``sequence_id`` and ``offset``.

    Documents longer than ``length`` are cut; see :func:`tokenized` for the pieces. They are dealt at
    random, by a hash, into groups of about ``group_pieces``, and each group is packed on its own, so
    the work of a task has a bound. Padding arises at the end of sequences only.
    """
    pieces = saved(tokenized(docs, tokenizer, end_id, length, id_col, text_col), "pieces")
    groups = max(1, round(pieces.count() / group_pieces))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", F.crc32("ids")), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=False, ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        return group.assign(sequence_id=group["group"] * (1 << 32) + bins, offset=offsets).drop(columns="group")

    return dealt.groupBy("group").applyInPandas(place, f"{_ddl(pieces)}, sequence_id long, offset long").withColumnRenamed("doc_id", id_col)


def sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, ids, doc_ids, lengths)``: each packed sequence with the pieces it consists of, in order."""
    columns = [c for c in pieces.columns if c not in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")]
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids", F.col(columns[0]).alias("doc"))))
    packed = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.select("sequence_id", ids.alias("ids"), F.col("parts.doc").alias("doc_ids"), F.col("parts.length").alias("lengths"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
