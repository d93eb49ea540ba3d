"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's passages.

A text is cut into paragraphs (lines) and these into passages of a few words. Each passage hashes
to a wide vector of zeros and ones; the fingerprint is the sum of these vectors, every lane modulo
2^31 (or 2^30). The order of paragraphs does not matter, a passage can be added or taken away without the
rest of the text, equal texts have equal fingerprints, and the lanes of two fingerprints show how
much of the texts is shared. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.common import text_of

WORDS = 32  # longs in a fingerprint; each holds a lane of 30 bits and one of 31
LANES = 2 * WORDS
_ONES = 0x0000000100000001
_LANES = 0x3FFFFFFF7FFFFFFF
# Up to four words of one line, with the white space behind them; or white space that starts a line.
PASSAGE = r"(?:[^\s]++[^\S\n]*+){1,4}+|[^\S\n]++"


def passages(text: Column) -> Column:
    """The multiset of passages as an array; line ends and empty lines count for nothing."""
    return F.regexp_extract_all(text, F.lit(PASSAGE), F.lit(0))


def _vector(hash_: Column) -> list[Column]:
    """A 64-bit hash as 64 lanes of one bit, two lanes in each long."""
    return [F.shiftrightunsigned(hash_, k).bitwiseAND(F.lit(_ONES)) for k in range(WORDS)]


def add(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' passages together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(_LANES)))


def remove(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the passages of ``b``."""
    # Lane by lane, a - b is a + (2^31 - 1 - b) + 1 modulo 2^31 (or 2^30).
    flipped = F.transform(b, lambda y: y.bitwiseXOR(F.lit(_LANES)))
    return add(add(a, flipped), F.array_repeat(F.lit(_ONES), WORDS))


def fingerprint_lanes(parts: Column) -> Column:
    """Sum the passages' vectors: an array of ``WORDS`` longs."""
    hashes = F.transform(parts, lambda p: F.xxhash64(p))
    zero = F.array_repeat(F.lit(0).cast("long"), WORDS)
    return F.aggregate(hashes, zero, lambda acc, h: add(acc, F.array(*_vector(h))))


def as_text(lanes: Column) -> Column:
    """A fingerprint as hexadecimal text of fixed length."""
    return F.array_join(F.transform(lanes, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, size_a: Column, b: Column, size_b: Column) -> Column:
    """How alike two texts are, from their fingerprints and numbers of passages: 0 (nothing shared) to 1.

    A lane's count of ones, doubled, less the number of passages is a sum of random signs, so
    products of such sums estimate how many passages two texts share.
    """
    def signs(lanes: Column, size: Column) -> Column:
        return F.flatten(F.transform(lanes, lambda x: F.array(*[
            # No text has half as many passages as the modulus, so the remainder nearest to 0 is the sum itself.
            (F.pmod(F.shiftrightunsigned(x, s).bitwiseAND(F.lit(m - 1)) * 2 - size + m, F.lit(2 * m)) - m).cast("double")
            for s, m in ((0, 1 << 31), (32, 1 << 30))])))

    sums = F.aggregate(
        F.zip_with(signs(a, size_a), signs(b, size_b),
                   lambda x, y: F.struct((x * y).alias("xy"), (x * x + y * y).alias("norm"))),
        F.struct(F.lit(0.0).alias("xy"), F.lit(0.0).alias("norm")),
        lambda acc, v: F.struct((acc["xy"] + v["xy"]).alias("xy"), (acc["norm"] + v["norm"]).alias("norm")),
        lambda acc: F.when(acc["norm"] == 0, F.lit(1.0)).otherwise(2 * acc["xy"] / acc["norm"]))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), sums)))


def fingerprint_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``fingerprint`` (hexadecimal text), ``lanes`` and ``n_passages`` to a table of documents.

    A NULL text counts as empty; the empty text has the fingerprint 0. Texts that differ only in the
    order of lines or in empty lines have the same fingerprint. Input columns with these three names are replaced.
    """
    parts = passages(text_of(text_col))
    kept = [F.col(c) for c in docs.columns if c not in ("fingerprint", "lanes", "n_passages", "_passages")]
    split = docs.select(*kept, parts.alias("_passages"))
    hashed = split.select(*kept, fingerprint_lanes(F.col("_passages")).alias("lanes"),
                          F.size("_passages").alias("n_passages"))
    return hashed.withColumn("fingerprint", as_text(F.col("lanes")))


def with_next_by_id(docs: DataFrame, id_col: str, columns: dict[str, str]) -> DataFrame:
    """Fetch ``columns`` (output name: source name) of the next row by descending id; after the last
    row comes the first. The id column must be a number; NULL ids come last.

    Rows go to ranges of ids, each sorted by itself. The row that follows a range is the largest of
    the next one, so that row also visits the range before. The bounds are percentiles of the ids:
    no range holds much more than its share.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    marks, top = docs.agg(F.percentile_approx(key, [k / n for k in range(1, n)] or [0.5], 10_000), F.max(key)).first()
    # Each bound is the largest id of its range; the last range ends with the largest of all.
    bounds = sorted({m for m in marks or [] if m < top})

    def place(lo: int, hi: int) -> Column:
        """The range of a row, found by bisection in nested conditions."""
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(F.col("_key") > F.lit(bounds[mid]), place(mid + 1, hi)).otherwise(place(lo, mid))

    visited = F.when(F.col("_key") == top, F.lit(0)).when(F.col("_key").isin(bounds), F.col("_range") + 1)
    placed = docs.withColumn("_key", key).withColumn("_range", place(0, len(bounds))).select(
        "*", F.posexplode(F.array_compact(F.array(F.col("_range"), visited))).alias("_guest", "_in"))
    value = F.struct(*[F.col(src).alias(out) for out, src in columns.items()])
    order = Window.partitionBy("_in").orderBy("_guest", F.col("_key").desc(), F.hash(*columns.values()))
    found = placed.select(*docs.columns, "_guest", F.lead(value).over(order).alias("_next")).where("_guest = 0")
    return found.select(*docs.columns, *[F.col("_next")[out].alias(out) for out in columns])
