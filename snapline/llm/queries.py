"""Corpus reports over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapline.llm import chat_format, decontaminate, exact_dedup, line_dedup, packing, page_text, passage_dedup, quality, secret_scan, simhash_dedup, turn_repair, warc, whitening
from snapline.llm.arrow_rows import by_rows
from snapline.llm.scratch import numbered, scratch_path
from snapline.session import checkpoint_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    checkpoint_dir(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 50-byte passages that earlier documents hold."""
    rows = passage_dedup.without_repeated_passages(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return rows.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the least ``doc_id`` of its near-duplicate group."""
    groups = simhash_dedup.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of those that are equal but for white space."""
    documents = _table(spark, tables_dir, "documents")
    rows = exact_dedup.exact_duplicates(documents, locator=F.col("_metadata.file_name"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_locator")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document by kind, with their positions."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = secret_scan.scan_new(spark, documents, scratch_path(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return rows.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages into WARC archives, repeated payloads once, and reports what the archives hold."""
    path = scratch_path(spark, "archives")
    warc.write_archives(warc.page_records(_table(spark, tables_dir, "pages")), path)
    page = lambda urn: F.regexp_extract(urn, "<urn:page:(-?[0-9]+)>", 1).try_cast("bigint")
    stored = warc.read_archives(spark, path).where("record_type = 'response'").select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", F.lit(None).cast("bigint").alias("refers_to"),
    )
    headers = warc.read_archives(spark, path, ["record_type", "record_id", "payload_digest", "refers_to", "payload_bytes"])
    repeated = headers.where("record_type = 'revisit'").select(
        page("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )
    return stored.unionByName(repeated)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each token of each document lies in sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that it shares with an earlier one."""
    return line_dedup.without_shared_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of each document and whether it is good enough for its language."""
    return quality.classify(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")).drop("number")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item that they cover."""
    documents, benchmark = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    rows = numbered(documents.select("doc_id", "text"))
    found = decontaminate.leaks(rows.select("number", "row.text"), benchmark, "number")
    return rows.select("number", "row.doc_id").join(found, "number").select("doc_id", "item_id", "coverage")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each page."""
    rows = page_text.main_text(_table(spark, tables_dir, "pages"))
    return rows.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's first 16 whitened components, one a row, with the fit's size, shares of variance and error."""
    rows, fitted, error = whitening.whiten(_table(spark, tables_dir, "embeddings"))
    count, explained = (fitted.count, fitted.explained) if fitted else (0, [])
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "place").alias("explained"), F.lit(error).alias("identity_error"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reports, per conversation, what can be read back from the formatted text."""
    checkpoint_dir(conversations.sparkSession)
    branches = chat_format.best_branches(chat_format.replies_from_turns(conversations))
    read = F.arrow_udf(_read_back, "struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string>")
    done = chat_format.format_branches(branches)
    return done.select(F.col("tree_id").alias("conv_id"), read("formatted", "loss_spans").alias("read"), F.length("formatted").cast("bigint").alias("formatted_chars")).select("conv_id", "read.*", "formatted_chars")


def _read_back(formatted: pa.Array, loss_spans: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(formatted.to_pylist(), loss_spans.to_pylist()):
        turns = chat_format.parse(text)
        loss = "".join(chat_format.unescape(text[s["start"] : s["end"]]) for s in spans)
        said = "".join(f"{role}\n{words}\n" for role, words in turns)
        rows.append({"n_turns": len(turns), "turns_sha256": _sha256(said), "loss_chars": len(loss), "loss_sha256": _sha256(loss)})
    return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def repair_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired ``turns`` for every ``conv_id`` of ``conversations``.

    A conversation without turns has no faults, no edits and the digest of an empty text.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = StructType.fromDDL(f"id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
    found = turn_repair.repair(turns).mapInArrow(by_rows(_repair_reports, schema), schema)
    ids = conversations.select("conv_id").distinct()
    filled = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts]
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", *filled, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(_sha256(""))).alias("repaired_sha256")
    )


def _repair_reports(edited: Iterator[tuple]) -> Iterator[tuple]:
    prices = {"K": 0, "R": turn_repair.RETYPE, "D": turn_repair.DELETE, "I": turn_repair.INSERT}
    for conv_id, turns in groupby(edited, lambda row: row[0]):
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        numbers, first, last, illegal, cost, initial = 0, None, None, 0, 0, None
        audit, digest, separator = [], hashlib.sha256(), ""
        for _, _, edit, fault, turn, old_role, role, text in turns:
            audit.append(edit)
            cost += prices[edit]
            if edit != "I":
                before, initial = initial, (old_role or "")[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                if turn is not None and turn != last:
                    numbers, first, last = numbers + 1, turn if first is None else first, turn
            if fault:
                faults[fault] += 1
                cost += turn_repair.TRUNCATED * (fault == "truncated" and edit != "D")
            if edit != "D":
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
        yield conv_id, last - first + 1 - numbers if numbers else 0, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()
