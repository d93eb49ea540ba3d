"""Finding personal data: strict patterns, and a boosted model that judges looser candidates.

Strict patterns with checks (number ranges, the card checksum) find e-mail addresses, IP addresses,
payment card numbers and phone numbers. Two loose generators propose everything that resembles
them. Boosted trees learn from the format and surroundings of candidates which ones are personal
data. Their examples are the strict matches, whose plus sign or @ they do not see, and candidates
with other evidence: a written-out address, a usual grouping of phone digits, or a contact word in
front. Candidates that the rules missed but that score above a calibrated threshold are added. Everything runs as column expressions.

The patterns are written so that a scan stays linear: runs are matched possessively and a match
starts only where a run starts or the last match ended.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm.boosting import boost, threshold
from tierflow.llm.common import text_of
from tierflow.sources.intermediate import store

KINDS = ("email", "ip", "card", "phone")
# What a text must contain for the pattern to be tried at all.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A whole run of digits, single spaces and dashes with 16 to 19 digits.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LOOSE = {
    "address": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++"
               r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
    "number": r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){7,24}+(?![0-9A-Za-z])",
}
FEATURES = ("kind", "digits", "groups", "marks", "form", "before", "after")
_CONTACT = r"(?i)(?:mail|tel|phone|call|fax|card|mobil|contact)[^A-Za-z]*$"
_RECORD = r"(?i)(?:order|invoice|ref|number|item|date|serial|version|id)[^A-Za-z]*$"
_DATE = r"^(?:[12][0-9]{3}[-.\x20]?[01][0-9][-.\x20]?[0-3][0-9]|[0-3]?[0-9][-.\x20][0-3]?[0-9][-.\x20][12][0-9]{3})(?![0-9])"
_GROUPED = r"^(?:[+]?1[\x20.-])?(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[\x20.-])[2-9][0-9]{2}[\x20.-][0-9]{4}$"
_WRITTEN = r"(?:\.|[)\]]\x20?)[A-Za-z]{2,24}$"
_SPANS = "array<struct<kind:int,start:long,end:long>>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their places in code points, and the text around them.

    The matches and the gaps between them alternate, so their lengths give the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.transform(found, lambda m, i: F.struct(m.alias("m"), gaps[i].alias("left"), gaps[i + 1].alias("right")))
    empty = F.expr("cast(array() as array<struct<start:long,end:long,found:string,left:string,right:string>>)")

    def step(acc, p):
        start = acc["at"] + F.length(p["left"])
        end = start + F.length(p["m"])
        one = F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"), p["m"].alias("found"),
                       F.right(p["left"], F.lit(12)).alias("left"), F.left(p["right"], F.lit(2)).alias("right"))
        return F.struct(end.cast("long").alias("at"), F.concat(acc["spans"], F.array(one)).alias("spans"))

    return F.aggregate(pairs, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")), step,
                       lambda acc: acc["spans"])


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The checksum of payment cards over the digits of ``number``."""
    digits = F.transform(F.split(F.reverse(_digits(number)), ""), lambda d, i: F.when(
        d == "", 0).when(i % 2 == 0, d.try_cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.try_cast("int") + 1)))
    return F.aggregate(digits, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, x: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(x, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3)
                        & (F.coalesce(F.right(F.concat(F.lit("0"), p), F.lit(3)).try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return passes_luhn(x)
    if kind == "phone":
        return F.length(_digits(x)).between(8, 15)
    return F.lit(True)


def strict_spans(text: Column) -> Column:
    """Spans of all strict patterns, by kind and then place."""
    def of(k: int, kind: str) -> Column:
        spans = F.transform(F.filter(_matches(text, PATTERNS[kind]), lambda s: _valid(kind, s["found"])),
                            lambda s: F.struct(F.lit(k).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        need = F.contains(text, F.lit(_NEEDS[kind])) if kind in _NEEDS else F.lit(True)
        return F.when(need, spans).otherwise(F.expr(f"cast(array() as {_SPANS})"))

    return F.concat(*[of(k, kind) for k, kind in enumerate(KINDS)])


def _candidates(text: Column) -> Column:
    """Loose candidates with whole-number features of their format and surroundings.

    The plus sign and the @, which the strict rules demand, are no features. ``likely`` says whether
    anything but a strict rule speaks for an address or a phone number.
    """
    def described(s: Column, address: bool) -> Column:
        x, digits = s["found"], F.length(_digits(s["found"]))
        dots = F.length(x) - F.length(F.replace(x, F.lit("."), F.lit("")))
        kind = F.lit(0) if address else F.when((dots == 3) & ~x.rlike(r"[\x20()+-]"), 1).when(digits >= 16, 2).otherwise(3)
        # 2: a usual form of an address or phone number, 0: a date, 1: anything else.
        form = F.when(x.rlike(_WRITTEN), 2).otherwise(1) if address else F.when(x.rlike(_DATE), 0).when(
            x.rlike(_GROUPED), 2).otherwise(1)
        before = F.when(s["left"].rlike(_CONTACT), 3).when(s["left"].rlike(_RECORD), -1).when(s["left"] == "", 2).when(
            s["left"].rlike(r"[\x20\n]$"), 1).otherwise(0)
        likely = form == 2 if address else (kind == 3) & (before >= 0) & (
            (form == 2) | (form == 1) & (before == 3) & digits.between(8, 15))
        return F.struct(
            kind.cast("int").alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            F.least(digits, F.lit(25)).alias("digits"),
            F.least(F.size(F.split(F.ltrim(x, F.lit("+(")), r"[\x20().-]+")), F.lit(8)).alias("groups"),
            (F.contains(x, F.lit("(")).cast("int") + 2 * F.contains(x, F.lit("-")).cast("int")
             + 4 * F.contains(x, F.lit(" ")).cast("int")).alias("marks"),
            form.alias("form"), before.alias("before"),
            F.when(s["right"] == "", 2).when(s["right"].rlike(r"^[\x20\n.,;]"), 1).otherwise(0).alias("after"),
            likely.alias("likely"))

    found = [F.transform(_matches(text, _LOOSE["address"]), lambda s: described(s, True)),
             F.transform(_matches(text, _LOOSE["number"]), lambda s: described(s, False))]
    likely = F.rlike(text, F.lit(r"@|[(\[]at[)\]]"))
    return F.concat(F.when(likely, found[0]).otherwise(F.slice(found[1], 1, 0)), found[1])


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       precision: float = 0.995) -> DataFrame:
    """Find personal data in every text.

    Returns one row per input row: the id, ``base`` and ``spans`` (text: ``kind:start:end`` in code
    points, end exclusive, ordered by kind and start, joined by commas) of the strict rules and of
    both together, and ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` over all spans. Strict spans
    always stay; an added span overlaps none of them. ``precision`` is the share of candidates above
    a kind's threshold for which a strict rule or other evidence must speak, on documents left out of
    the training. A kind needs about ``1 / (1 - precision)`` such candidates there before any is added.

    NULL and empty texts have no spans. Repeated rows each give a row; a NULL id stays NULL. Other
    columns are ignored, whatever their names. An empty table gives no rows.
    """
    text = text_of(text_col)
    found = store(docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", strict_spans(F.col("text")).alias("base"),
        _candidates(F.col("text")).alias("loose")), "spans")

    def overlaps(c: Column, base: Column) -> Column:
        return F.exists(base, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))

    each = found.select(F.pmod(F.xxhash64("id"), F.lit(4)).alias("fold"), "base", F.explode("loose").alias("c"))
    # One row per combination of feature values, which are small whole numbers.
    rows = each.groupBy((F.col("fold") == 0).alias("spare"), *[F.col("c")[f].alias(f) for f in FEATURES]).agg(
        F.sum((F.col("c")["likely"] | F.exists("base", lambda s: (s["kind"] == F.col("c")["kind"]) & (
            s["start"] < F.col("c")["end"]) & (F.col("c")["start"] < s["end"]))).cast("int")).alias("yes"), F.count("*").alias("n")).collect()
    counts = {side: [(r.asDict(), r["yes"], r["n"]) for r in rows if r["spare"] == side] for side in (False, True)}
    model = boost(counts[False], FEATURES) if counts[False] else None
    limits = [threshold(model, [c for c in counts[True] if c[0]["kind"] == k], precision) if model else math.inf
              for k in range(len(KINDS))]

    none = F.expr(f"cast(array() as {_SPANS})")
    if model and min(limits) < math.inf:
        limit = F.array(*[F.lit(float(x)) for x in limits])
        added = F.transform(F.filter("loose", lambda c: (model.column(c) >= limit[c["kind"]])
                                     & ~overlaps(c, F.col("base"))),
                            lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    else:
        added = none
    spans = F.array_sort(F.concat(F.col("base"), added))
    out = found.select("id", "base", spans.alias("all"))

    def count(k: int) -> Column:
        return F.size(F.filter("all", lambda s: s["kind"] == k)).cast("long")

    return out.select(
        F.col("id").alias(id_col), *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
        _joined(F.col("base")).alias("base"), _joined(F.col("all")).alias("spans"))
