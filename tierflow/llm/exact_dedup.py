"""Exact de-duplication with counting quotient filters.

Each task puts the fingerprints of its documents into a counting quotient filter: a fingerprint's
high bits (the quotient) name a slot, its low bits (the remainder) are kept there in order with a
count. Slots are grouped into ranges; the filters of all tasks merge range by range, without
loss, by merging sorted remainders. Only documents whose fingerprint was counted more than once
travel on, and their bytes are compared before they count as copies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import map_batches, text_of
from tierflow.sources.intermediate import store

SALTS = 16


def _fold(text: str) -> bytes:
    return text.encode().lower()  # bytes.lower() changes A-Z only


def _fingerprint(data: bytes, bits: int) -> int:
    return (xxhash.xxh3_64_intdigest(data) >> (64 - bits)) - (1 << (bits - 1))


def _runs(fps: np.ndarray, counts: np.ndarray | None = None):
    """Sorted distinct fingerprints and their counts."""
    order = np.argsort(fps, kind="stable")
    fps = fps[order]
    first = np.flatnonzero(np.r_[True, fps[1:] != fps[:-1]]) if len(fps) else np.zeros(0, int)
    weights = np.ones(len(fps), np.int64) if counts is None else counts[order]
    return fps[first], np.add.reduceat(weights, first) if len(fps) else weights


def repeated_fingerprints(fingerprints: DataFrame, bits: int = 64, ranges: int | None = None) -> DataFrame:
    """Fingerprints (column ``fp``) held by more than one row, from merged counting quotient filters.

    ``ranges`` is the number of quotient ranges the filters are cut into for merging; by default
    the session's number of shuffle partitions, so a range shrinks as the cluster grows.
    """
    spark = fingerprints.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = -(-(1 << bits) // ranges)
    low = 1 << (bits - 1)

    def build(batches):
        slots, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for b in batches:
            new = np.array(b["fp"], np.int64)
            slots, counts = _runs(np.r_[slots, new], np.r_[counts, np.ones(len(new), np.int64)])
        edges = np.searchsorted(slots, [k * width - low for k in range(1, ranges)])
        parts = [(k, s, c) for k, (s, c) in enumerate(zip(np.split(slots, edges), np.split(counts, edges), strict=True))
                 if len(s)]
        if parts:
            # Remainders are relative to the start of their range.
            yield {"quotients": [k for k, _, _ in parts],
                   "remainders": [(s.astype(np.uint64) - np.uint64((k * width - low) % (1 << 64))).tobytes()
                                  for k, s, _ in parts],
                   "counts": [c.astype(np.int64).tobytes() for _, _, c in parts]}

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        start = np.uint64((int(rows["quotients"].iloc[0]) * width - low) % (1 << 64))
        remainders = np.concatenate([np.frombuffer(x, np.uint64) for x in rows["remainders"]])
        found, counts = _runs(remainders, np.concatenate([np.frombuffer(x, np.int64) for x in rows["counts"]]))
        return pd.DataFrame({"fp": (found[counts > 1] + start).astype(np.int64)})

    filters = map_batches(fingerprints.select("fp"), "quotients int, remainders binary, counts binary", build)
    return filters.groupBy("quotients").applyInPandas(merge, "fp long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = 64) -> DataFrame:
    """Group rows whose texts are identical after lower-casing A-Z; the row with the largest id stays.

    Returns one row per input row: the id, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the folded text in UTF-8). A NULL text counts as empty. Other
    columns are ignored, whatever their names. Rows with a NULL id stay only if no copy has an id;
    rows that repeat the largest id of their group all count as kept. An empty table gives no rows.

    ``bits`` is the fingerprint length; fewer bits send more documents to the byte comparison and
    change nothing else.
    """
    base = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))

    def digests(batches):
        for b in batches:
            folded = [_fold(t) for t in b["text"]]
            yield {"id": b["id"], "fp": [_fingerprint(t, bits) for t in folded],
                   "sha": [hashlib.sha256(t).hexdigest() for t in folded]}

    def texts(batches):
        for b in batches:
            folded = [_fold(t) for t in b["text"]]
            yield {"id": b["id"], "fp": [_fingerprint(t, bits) for t in folded], "body": folded}

    signed = store(map_batches(base, "id long, fp long, sha string", digests), "fingerprints")
    repeated = store(repeated_fingerprints(signed, bits), "repeated-fingerprints")

    # A group of copies may be a large share of all rows: it is compared in salted parts, each
    # reduced to its smallest and largest text, before the parts meet.
    salt = F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")
    salted = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    suspects = map_batches(base, "id long, fp long, body binary", texts).withColumn("salt", salt).join(
        salted, ["fp", "salt"], "left_semi")
    groups = store(
        suspects.groupBy("fp", "salt").agg(
            F.min("body").alias("lo"), F.max("body").alias("hi"), F.max("id").alias("keep"), F.count("*").alias("n"))
        .groupBy("fp").agg(
            (F.min("lo") == F.max("hi")).alias("same"), F.max("keep").alias("keep"), F.sum("n").alias("n")),
        "copy-groups")
    # Different texts under one fingerprint are grouped by their bytes as well.
    mixed = suspects.join(groups.where(~F.col("same")).select("fp"), "fp", "left_semi").groupBy("fp", "body").agg(
        F.max("id").alias("keep"), F.count("*").alias("n"))
    classes = groups.where("same").select("fp", F.lit(None).cast("string").alias("sha_of"), "keep", "n").unionByName(
        mixed.select("fp", F.sha2("body", 256).alias("sha_of"), "keep", "n"))
    joined = signed.join(classes.withColumnRenamed("fp", "class_fp"),
                         (F.col("fp") == F.col("class_fp"))
                         & (F.col("sha_of").isNull() | (F.col("sha_of") == F.col("sha"))), "left")
    single = F.col("n").isNull()
    keep = F.when(single, F.col("id")).otherwise(F.col("keep"))
    return joined.select(F.col("id").alias(id_col), keep.alias("keep_id"),
                         F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                         F.col("id").eqNullSafe(keep).alias("kept"), F.col("sha").alias("text_sha256"))
