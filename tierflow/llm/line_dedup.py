"""Removal of lines that repeat across documents, with a pair of Bloom filters.

Every task notes the hashes of its lines in two Bloom filters: one of lines seen at least once, one
of lines seen at least twice. Merged over all tasks, the second filter holds every line that occurs
in two documents (and a few false alarms). Only such suspected lines are shuffled; there their full
text decides, and the document with the smallest id keeps the line.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import SPACE, map_batches, text_of
from tierflow.sources.intermediate import store

MAX_BITS = 1 << 30
SLICE_BYTES = 1 << 17


def line_keys(text: str) -> list[str]:
    """What lines are compared by: white space at both ends removed, A-Z lower-cased."""
    return [x.strip(SPACE) for x in text.encode().lower().decode().split("\n")]


def _hashes(keys) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(k.encode()) for k in keys], np.uint64)


class _Bloom:
    """Two probes per hash in a bit array that one byte per bit represents while it is filled."""

    def __init__(self, bits: int, packed: bytes | None = None):
        self.mask = np.uint64(bits - 1)
        self.table = np.zeros(bits // 8, np.uint8) if packed is None else np.frombuffer(packed, np.uint8)

    def _probes(self, h):
        for x in (h & self.mask, (h >> np.uint64(32)) * np.uint64(0x9E3779B1) & self.mask):
            yield x >> np.uint64(3), np.left_shift(1, (x & np.uint64(7)).astype(np.uint8), dtype=np.uint8)

    def add(self, h):
        for at, bit in self._probes(h):
            np.bitwise_or.at(self.table, at, bit)

    def has(self, h):
        found = np.ones(len(h), bool)
        for at, bit in self._probes(h):
            found &= (self.table[at] & bit) != 0
        return found


def repeat_filter(docs: DataFrame, text: str, min_chars: int, bits: int) -> bytes:
    """The merged Bloom filter of line keys that at least two documents hold (``bits / 8`` bytes)."""

    def fill(batches):
        once, twice = _Bloom(bits), _Bloom(bits)
        for b in batches:
            per_doc = [_hashes({k for k in line_keys(t) if len(k) >= min_chars}) for t in b[text]]
            found, counts = np.unique(np.concatenate(per_doc), return_counts=True)
            twice.add(found[(counts > 1) | once.has(found)])
            once.add(found)
        for k in range(0, bits // 8, SLICE_BYTES):
            a, c = once.table[k:k + SLICE_BYTES], twice.table[k:k + SLICE_BYTES]
            if a.any():
                yield {"slice": [k], "once": [zlib.compress(a.tobytes(), 1)], "twice": [zlib.compress(c.tobytes(), 1)]}

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        once = twice = None
        for a, c in zip(rows["once"], rows["twice"], strict=True):
            a, c = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (a, c))
            twice, once = (c, a) if once is None else (twice | c | (once & a), once | a)
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "twice": [zlib.compress(twice.tobytes(), 1)]})

    slices = map_batches(docs.select(text), "slice long, once binary, twice binary", fill)
    table = bytearray(bits // 8)
    for row in slices.groupBy("slice").applyInPandas(merge, "slice long, twice binary").collect():
        part = zlib.decompress(row["twice"])
        table[row["slice"]:row["slice"] + len(part)] = part
    return bytes(table)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
                        filter_bits: int | None = None) -> DataFrame:
    """Remove lines whose key occurs in two or more documents, except in the one with the smallest id.

    Texts are split at ``\\n``; keys shorter than ``min_chars`` code points never count as repeats.
    A document keeps all its own copies of a line that it may keep. Returns the input columns with
    the text rewritten, plus ``n_lines`` (before) and ``n_dropped``; input columns with these two
    names are replaced. A NULL text counts as one empty line and comes back empty. Rows that share
    an id count as one document; rows without an id count as one document after all others.

    The filters take 16 bits per line, at most ``MAX_BITS`` (128 MB); ``filter_bits`` sets a power of
    two instead. A full filter only sends more lines to the exact comparison.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    last = F.lit((1 << 63) - 1)
    base = docs.select(F.coalesce(F.col(id_col).cast("long"), last).alias("id"), text_of(text_col).alias("text"),
                       F.struct(*others).alias("row"))
    if filter_bits is None:
        lines = base.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0]
        filter_bits = min(MAX_BITS, 1 << max(20, int(16 * (lines or 1) - 1).bit_length()))
    packed = spark.sparkContext.broadcast(repeat_filter(base, "text", min_chars, filter_bits))

    def suspected(batches):
        repeats = _Bloom(filter_bits, packed.value)
        for b in batches:
            ids, keys = [], []
            for i, t in zip(b["id"], b["text"], strict=True):
                own = [k for k in dict.fromkeys(line_keys(t)) if len(k) >= min_chars]
                hit = [k for k, yes in zip(own, repeats.has(_hashes(own)), strict=True) if yes] if own else []
                ids += [i] * len(hit)
                keys += hit
            yield {"id": ids, "key": keys}

    held = store(map_batches(base.select("id", "text"), "id long, key string", suspected), "suspected-lines")
    shared = held.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    drops = (held.join(shared, "key").where("id > first").groupBy(F.col("id").alias("drop_id"))
             .agg(F.collect_set("key").alias("drop")))  # one document's own lines
    joined = base.join(drops, F.col("id") == F.col("drop_id"), "left").select("row", "text", "drop")

    schema = f"row {joined.schema['row'].dataType.simpleString()}, text string, n_lines long, n_dropped long"

    def rewrite(batches):
        for b in batches:
            texts, before, dropped = [], [], []
            for t, drop in zip(b["text"], b["drop"], strict=True):
                lines = t.split("\n")
                if drop:
                    gone = set(drop)
                    kept = [x for x, k in zip(lines, line_keys(t), strict=True) if k not in gone]
                else:
                    kept = lines
                texts.append("\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield {"row": b["row"], "text": texts, "n_lines": before, "n_dropped": dropped}

    done = map_batches(joined, schema, rewrite)
    kept_cols = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*[F.col("text").alias(text_col) if c == text_col else F.col("row")[c].alias(c) for c in kept_cols],
                       "n_lines", "n_dropped")
