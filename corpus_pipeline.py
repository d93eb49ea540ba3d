"""From raw documents to training sequences, in five stages.

Each stage reads what the stage before it kept. ``run`` writes the result of every stage to a fresh
folder of the shared checkpoint storage and reads it back, so a lost executor never costs more than
one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.common import WORD
from tierflow.llm.jobs import word_tokenizer
from tierflow.llm.language import confident, fit_language_model, identify_language
from tierflow.llm.line_dedup import drop_repeated_lines
from tierflow.llm.mixing import mix_sources
from tierflow.llm.near_dedup import near_duplicates
from tierflow.llm.packing import pack_documents
from tierflow.sources.intermediate import store
from tierflow.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of a document, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or whose language the model cannot tell."""
    model = fit_language_model(docs)
    return _documents(identify_language(docs, model).where(confident()))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier document holds; documents of which nothing is left go."""
    lines = drop_repeated_lines(docs)
    return _documents(lines.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows are told apart by a key of their own, as ids may be missing or repeated. The keys rise with
    the ids; the text's hash and the place spread rows without an id over all tasks.
    """
    placed = docs.select(*COLUMNS, F.monotonically_increasing_id().alias("place"))
    ordered = placed.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), "place")
    rows = store(ordered.select(*COLUMNS, F.monotonically_increasing_id().alias("row_key")), "near-dedup-rows")
    kept = near_duplicates(rows, id_col="row_key").where("kept").select("row_key")
    return _documents(rows.join(kept, "row_key", "left_semi"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources enter in the proportions of their weights.

    One document of a source may enter with its first words only, to meet the target. A NULL text has no
    words and enters as often as its source is repeated; an empty table stays empty.
    """
    rows = store(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row_key")), "mix-rows")
    mixed = mix_sources(rows, id_col="row_key", draw_by=("doc_id", "text")).select("row_key", "copies", "part")
    taken = rows.join(mixed.where("copies > 0 or part > 0"), "row_key")
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), 0), 1, F.col("part")), "")
    copies = F.array_repeat(F.col("text"), F.col("copies"))
    texts = F.when(F.col("part") > 0, F.array_append(copies, first_words)).otherwise(copies)
    return _documents(taken.withColumn("text", F.explode(texts)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, as pieces of documents with their ids."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
