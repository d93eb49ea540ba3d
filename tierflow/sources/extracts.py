"""Bronze ingestion from delivered extract files, held as raw lines.

``extract_lines`` has one row per physical line of every delivered CSV file:
``(file_name, line_no, line, loaded_at)``. Line 1 of a file is its header; fields bind to
the bronze columns by position. Parsing, typing and the reject reasons are plain column
expressions evaluated in one narrow pass: no shuffle, no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions import csvline, repairs
from tierflow.plans.schemas import EXTRACT_KINDS, KIND_BY_NAME, ExtractKind

__all__ = ["KIND_BY_NAME", "classify_lines", "file_inventory", "file_load_counts", "ingest_extract", "rejected_lines",
           "repair_lines", "repair_outcomes", "typed_rows"]

REJECT_FIELD_COUNT = "field_count"
REJECT_BAD_VALUE = "bad_value"
REJECT_TOO_LONG = "too_long"
BYTE_ORDER_MARK = "﻿"
# A sales extract counts as late when it arrives more than this many days after the date in its name.
LATE_AFTER_DAYS = 2


def base_name(file_name: Column | str = "file_name") -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", -1)


def kind_of(file_name: Column | str = "file_name") -> Column:
    """The extract kind named by the start of the file's base name, or NULL."""
    base = base_name(file_name)
    expr = None
    for k in EXTRACT_KINDS:
        expr = F.when(base.startswith(k.kind), k.kind) if expr is None else expr.when(base.startswith(k.kind), k.kind)
    return expr


def named_date(file_name: Column | str = "file_name") -> Column:
    """The date in the name of a sales extract file, or NULL if there is no calendar date."""
    return F.try_to_date(F.regexp_extract(base_name(file_name), r"^sales_details_([0-9]{8})", 1), "yyyyMMdd")


def _per_kind(kind: Column, values: dict) -> Column:
    expr = None
    for k, v in values.items():
        expr = F.when(kind == k, v) if expr is None else expr.when(kind == k, v)
    return expr


def _fields_valid(fields: Column, k: ExtractKind) -> Column:
    ok = F.lit(True)
    for i, field in enumerate(k.schema.fields):
        ok = ok & csvline.field_is_valid(F.get(fields, i), field.dataType)
    return ok


def _has_long_text(fields: Column, k: ExtractKind, limit: int) -> Column:
    """Whether a text field has more than ``limit`` characters."""
    found = F.lit(False)
    for i, field in enumerate(k.schema.fields):
        if field.dataType == T.StringType():
            found = found | F.coalesce(F.char_length(F.get(fields, i)) > limit, F.lit(False))
    return found


def classify_lines(lines: DataFrame, kinds=EXTRACT_KINDS, quoted: bool = True, text_limit: int | None = None) -> DataFrame:
    """Every line with its kind, cleaned text, fields and, for a data line, the reject reason.

    Output columns: ``file_name, line_no, loaded_at, kind, text, ends_cr, is_data, fields, reason``.
    ``is_data`` is false for headers (line 1) and lines that are empty once one trailing
    carriage return is removed. ``reason`` is NULL for an accepted data line. Only lines of
    ``kinds`` are judged; lines of other files get no reason. Without ``quoted``, quotes are ordinary
    text; with ``text_limit``, a line with a longer text field is rejected.
    """
    text = csvline.strip_line_end("line")
    staged = lines.select("file_name", "line_no", "loaded_at", kind_of("file_name").alias("kind"), text.alias("text"),
                          F.col("line").endswith("\r").alias("ends_cr"))
    # The fields come out of a one-element explode: a generator is a plan boundary that filters
    # on the reject reason cannot be pushed through, so the split runs once per line instead of
    # being inlined into every condition that reads a field.
    staged = staged.select("*", ((F.col("line_no") > 1) & (F.col("text") != "")).alias("is_data"),
                           F.explode_outer(F.array(csvline.split_fields("text", quoted))).alias("fields"))
    kind = F.col("kind")
    expected = _per_kind(kind, {k.kind: len(k.columns) for k in kinds})
    valid = _per_kind(kind, {k.kind: _fields_valid(F.col("fields"), k) for k in kinds})
    reason = (F.when(~F.col("is_data") | expected.isNull(), None)
              .when(F.size("fields") != expected, REJECT_FIELD_COUNT)
              .when(~valid, REJECT_BAD_VALUE))
    if text_limit is not None:
        too_long = _per_kind(kind, {k.kind: _has_long_text(F.col("fields"), k, text_limit) for k in kinds})
        reason = reason.when(too_long, REJECT_TOO_LONG)
    return staged.withColumn("reason", reason)


def repair_lines(classified: DataFrame, kinds=EXTRACT_KINDS) -> DataFrame:
    """Classified lines after repairing common typing errors in the rejected ones.

    Empty fields beyond the kind's field count are dropped first; a line whose count still differs is
    left alone. Then each field that fails its type is repaired by itself. A line that fits its table
    afterwards is accepted: its ``fields`` are the repaired ones and its ``reason`` becomes NULL. The
    added column ``repairs`` names the repairs that worked, in the order of ``REPAIRS``; it is
    empty if none did and NULL for lines that were never rejected.
    """
    fields, kind = F.col("fields"), F.col("kind")
    width = _per_kind(kind, {k.kind: len(k.columns) for k in kinds})
    surplus = F.size(fields) - width
    droppable = (surplus > 0) & F.forall(F.slice(fields, width + 1, F.greatest(surplus, F.lit(0))), lambda f: f.isNull())
    rejected = F.col("reason").isNotNull()
    # One-element explodes keep each step from being inlined into every later use, as in classify_lines.
    fitted = classified.select("*", F.explode(F.array(F.when(rejected & droppable, F.slice(fields, 1, width)))).alias("_cut"))
    cut = F.coalesce("_cut", "fields")
    judged = _per_kind(kind, {k.kind: F.array(*[repairs.repaired_field(F.get(cut, i), f.dataType)
                                               for i, f in enumerate(k.schema.fields)]) for k in kinds})
    tried = fitted.select("*", F.explode(F.array(F.when(rejected & (F.size(cut) == width), judged))).alias("_tried"))
    recovered = F.coalesce(F.forall("_tried", lambda t: t["valid"]), F.lit(False))
    used = F.array_append(F.coalesce(F.transform("_tried", lambda t: t["repair"]), F.array().cast("array<string>")),
                          F.when(F.col("_cut").isNotNull(), repairs.EXTRA_FIELDS))
    names = F.array_intersect(F.array(*[F.lit(r) for r in repairs.REPAIRS]), used)
    changed = {"fields": F.when(recovered, F.transform("_tried", lambda t: t["value"])).otherwise(fields),
               "reason": F.when(~recovered, F.col("reason"))}
    return tried.select(*[changed[c].alias(c) if c in changed else c for c in classified.columns],
                        F.when(rejected, names).alias("repairs"))


def repair_outcomes(repaired: DataFrame) -> DataFrame:
    """What became of each line that was rejected at first:
    ``(file_name, line_no, kind, recovered, repairs, fields)``, with ``fields`` only if it was recovered."""
    recovered = F.col("reason").isNull()
    return repaired.where(F.col("repairs").isNotNull()).select(
        "file_name", "line_no", "kind", recovered.alias("recovered"), "repairs",
        F.when(recovered, F.col("fields")).alias("fields"))


def typed_rows(classified: DataFrame, k: ExtractKind, lineage: bool = True) -> DataFrame:
    """Accepted data lines of one kind as typed bronze rows (optionally with file and line lineage)."""
    rows = classified.where((F.col("kind") == k.kind) & F.col("is_data") & F.col("reason").isNull())
    cols = [csvline.typed_field(F.get(F.col("fields"), i), f.dataType).alias(f.name)
            for i, f in enumerate(k.schema.fields)]
    keep = [F.col("file_name"), F.col("line_no")] if lineage else []
    return rows.select(*keep, *cols)


def ingest_extract(lines: DataFrame, k: ExtractKind, lineage: bool = True) -> DataFrame:
    """Parse the lines of one extract kind into typed bronze rows by position."""
    mine = lines.where(kind_of("file_name") == k.kind)
    return typed_rows(classify_lines(mine, [k]), k, lineage)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Data lines that cannot be typed into their bronze table:
    ``(file_name, line_no, kind, line, reason)`` where ``line`` is the text without its
    trailing carriage return."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "kind", F.col("text").alias("line"), "reason")


def file_load_counts(lines: DataFrame, rejects: DataFrame) -> DataFrame:
    """What each delivered file brought into its bronze table, and what it lost for each reason:
    ``(file_name, table_name, rows_loaded, field_count, bad_value, too_long)``.

    ``rejects`` are the rejected lines of a load of ``lines``. Files without data lines have a row too.
    """
    reasons = [REJECT_FIELD_COUNT, REJECT_BAD_VALUE, REJECT_TOO_LONG]
    is_data = (F.col("line_no") > 1) & (csvline.strip_line_end("line") != "")
    delivered = lines.where(kind_of("file_name").isNotNull()).groupBy("file_name").agg(F.count_if(is_data).alias("data_lines"))
    lost = rejects.groupBy("file_name").agg(*[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    lost_for = {r: F.coalesce(r, F.lit(0)) for r in reasons}
    table = _per_kind(kind_of("file_name"), {k.kind: k.table for k in EXTRACT_KINDS})
    return delivered.join(lost, "file_name", "left").select(
        "file_name", table.alias("table_name"),
        (F.col("data_lines") - lost_for[REJECT_FIELD_COUNT] - lost_for[REJECT_BAD_VALUE]
         - lost_for[REJECT_TOO_LONG]).alias("rows_loaded"), *[lost_for[r].alias(r) for r in reasons])


def file_inventory(lines: DataFrame | None = None, classified: DataFrame | None = None) -> DataFrame:
    """One row per delivered file: kind, arrival, line counts, header check, line ends and lateness."""
    classified = classified if classified is not None else classify_lines(lines)
    header = F.when(F.col("line_no") == 1, F.lower(F.regexp_replace("text", "^" + BYTE_ORDER_MARK, "")))
    per_line = classified.select("file_name", "kind", "loaded_at", "is_data", "reason", "ends_cr",
                                 header.alias("_header"))
    # The kind is a function of the file name, so grouping by both keeps one group per file.
    agg = per_line.groupBy("file_name", "kind").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_data").alias("data_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
        F.max("_header").alias("_header"),
        F.bool_and("ends_cr").alias("crlf"),
    )
    expected = _per_kind(F.col("kind"), {k.kind: k.header.lower() for k in EXTRACT_KINDS})
    deadline = F.date_add(named_date(), LATE_AFTER_DAYS).cast("timestamp_ntz")
    late = F.when(F.col("kind") == "sales_details", F.coalesce(F.col("loaded_at") > deadline, F.lit(False))).otherwise(False)
    return agg.select(
        "file_name", "kind", "loaded_at", "lines", "data_lines", "rejected_lines",
        F.coalesce(F.col("_header") == expected, F.lit(False)).alias("header_ok"),
        "crlf", late.alias("late"),
    )
