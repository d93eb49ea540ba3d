"""Runnable jobs: each applies one text operator to the table of documents in a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.common import crc_of_id, text_of
from tierflow.llm.exact_dedup import exact_duplicates
from tierflow.llm.fingerprints import as_text, fingerprint_documents, likeness, with_next_by_id
from tierflow.llm.language import fit_language_model, identify_language
from tierflow.llm.lexical_search import search
from tierflow.llm.line_dedup import drop_repeated_lines
from tierflow.llm.manifest import row_digest, verify_documents
from tierflow.llm.mixing import mix_sources
from tierflow.llm.near_dedup import near_duplicates
from tierflow.llm.packing import pack_documents
from tierflow.llm.personal_data import find_personal_data
from tierflow.llm.scoring import score_documents
from tierflow.llm.sharding import shard_documents
from tierflow.llm.toxicity import fit_toxicity_model, score_toxicity
from tierflow.sources.tables import read_table


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents")


def word_tokenizer(folder: str | None = None) -> bytes:
    """The lower-casing word vocabulary in ``folder`` (by default the one TOKENIZER_DIR names)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines each document loses because an earlier document holds them, and its new digest."""
    out = drop_repeated_lines(_documents(spark, tables))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they show texts to be.

    The edit replaces the last third of a text by the start of the next document (by descending id).
    """
    docs = _documents(spark, tables).select("doc_id", text_of("text").alias("text"))
    own = fingerprint_documents(docs).drop("fingerprint")
    pairs = with_next_by_id(own, "doc_id", {"next_text": "text", "next_lanes": "lanes", "next_passages": "n_passages"})
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.left("text", n - third), F.left("next_text", third))
    both = pairs.select("doc_id", n.cast("long").alias("n_chars"), F.col("lanes").alias("own_lanes"),
                        F.col("n_passages").alias("own_passages"), "next_lanes", "next_passages", edited.alias("text"))
    out = fingerprint_documents(both)
    return out.select(
        "doc_id", "n_chars", F.sha2("text", 256).alias("edited_sha256"), as_text(F.col("own_lanes")).alias("fingerprint"),
        F.col("fingerprint").alias("edited_fingerprint"),
        likeness(F.col("own_lanes"), F.col("own_passages"), F.col("lanes"), F.col("n_passages")).alias("near_edited"),
        likeness(F.col("own_lanes"), F.col("own_passages"), F.col("next_lanes"), F.col("next_passages")).alias("near_next"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where e-mail, IP, card and phone data lies in each document."""
    out = find_personal_data(_documents(spark, tables))
    return out.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def language(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, by a model that never saw a third of them."""
    docs = _documents(spark, tables)
    held_out = F.coalesce(crc_of_id("doc_id") % 3 == 1, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw a quarter of the labels."""
    docs = _documents(spark, tables)
    labels = read_table(spark, tables, "labels").where((crc_of_id("doc_id") % 4 != 2) & F.col("toxic").isNotNull())
    model = fit_toxicity_model(docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id"))
    held_out = F.coalesce(crc_of_id("doc_id") % 4 == 2, F.lit(False))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(_documents(spark, tables), words=3, similarity=0.85)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document enter a mix with sources weighted 1, 2, 3 in turn."""
    out = mix_sources(_documents(spark, tables))
    return out.select("doc_id", "size", "source_size", "target", "taken")


def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(_documents(spark, tables))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with its ids' checksum."""
    out = pack_documents(_documents(spark, tables), word_tokenizer())
    return out.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How probable each text is under a model of nine tenths of the documents."""
    held_out = F.coalesce(crc_of_id("doc_id") % 10 == 0, F.lit(False))
    out = score_documents(_documents(spark, tables), ~held_out, class_col="lang")
    return out.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                      "base_score", "score")


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Each document checked against the table's manifest, after half of them lost their line ends."""
    docs, columns = _documents(spark, tables), ["doc_id", "source", "lang", "n_chars"]
    tampered = F.coalesce(crc_of_id("doc_id") % 2 == 0, F.lit(False))
    found = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = [F.col(c) for c in columns]
    return verify_documents(docs, row_digest(*rows, F.col("text")), row_digest(*rows, found))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(_documents(spark, tables), read_table(spark, tables, "benchmark"))


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of each document, of 40 with nearly equal bytes."""
    return shard_documents(_documents(spark, tables)).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
