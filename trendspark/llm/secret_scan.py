"""Secrets in text, by pattern and by character entropy, in Spark SQL only.

Patterns find assigned passwords and keys, cloud access ids and long
hexadecimal strings.  Other random-looking strings are found by the Shannon
entropy of a window that slides over each candidate: the sum over character
counts is updated for the character that enters and the one that leaves.
Each character class has its own threshold.  An allow-list takes known harmless
parts out of a candidate; what is left of it is judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_NAME = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
# A candidate for the entropy test is a whole run of token characters that
# mixes letters and digits.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
MIXED = r"^[+/_-]*(?:[A-Za-z][A-Za-z+/_-]*[0-9]|[0-9][0-9+/_-]*[A-Za-z])"
WINDOW = 20
PART = 256
# Bits per character a window must reach; 20 distinct characters have 4.32.
HEX_BITS, TOKEN_BITS = 3.0, 3.7
# Harmless parts: placeholders, and words or short numbers between separators,
# as in paths, dates, versions and dashed names.
ALLOWED = (
    r"(?i)example|sample|dummy|placeholder|x{6,}",
    r"(?<![A-Za-z0-9+])[A-Z]*+[a-z]*+(?:[A-Z][a-z]++)*+[0-9]{0,4}(?![A-Za-z0-9+])",
)


SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _matches(pattern: str, kind: str, keep) -> Column:
    """Spans of a pattern's leftmost matches for which ``keep`` holds.  The
    pieces of text between the matches give their places."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    gaps = F.split("text", pattern, -1)
    none = F.array().cast(SPANS)

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        span = F.struct(
            begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
            F.lit(kind).alias("kind"), pair["hit"].alias("value"),
        )
        spans = F.when(keep(pair["hit"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(F.col("text").rlike(pattern), spans).otherwise(none)


def _weight(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))


def _count(char: Column, text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, char, F.lit("")))


def max_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of a text
    that is at least one window long."""

    def enter(total: Column, k: Column) -> Column:
        before = _count(F.substring(value, k, F.lit(1)), F.substring(value, F.lit(1), k - 1))
        return total + _weight(before + 1) - _weight(before)

    def slide(state: Column, k: Column) -> Column:
        shared = F.substring(value, k + 1, F.lit(window - 1))
        gone = _count(F.substring(value, k, F.lit(1)), shared)
        come = _count(F.substring(value, k + window, F.lit(1)), shared)
        now = state["sum"] - _weight(gone + 1) + _weight(gone) + _weight(come + 1) - _weight(come)
        return F.struct(now.alias("sum"), F.least(state["low"], now).alias("low"))

    # The sum of n * log2(n) over character counts n; entropy is highest where it is lowest.
    first = F.aggregate(F.sequence(F.lit(1), F.lit(window)), F.lit(0.0), enter)
    moves = F.slice(F.sequence(F.lit(1), F.length(value)), F.lit(1), F.length(value) - window)
    low = F.aggregate(moves, F.struct(first.alias("sum"), first.alias("low")), slide, lambda s: s["low"])
    return F.log2(F.lit(float(window))) - low / window


def _random_looking(value: Column) -> Column:
    """Whether any window of a candidate, without its harmless parts, reaches
    its class's threshold.  Long candidates are cut into overlapping parts, so
    time follows length."""
    rest = value
    for pattern in ALLOWED:
        rest = F.regexp_replace(rest, pattern, "")
    rest = F.regexp_replace(rest, "^[+/_-]++|(?<![+/_-])[+/_-]++$", "")

    def high(left: Column) -> Column:
        bits = F.when(left.rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(TOKEN_BITS)
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(left) - WINDOW + 1), F.lit(PART - WINDOW + 1))
        return (F.length(left) >= WINDOW) & F.exists(starts, lambda k: max_entropy(F.substring(left, k, F.lit(PART))) >= bits)

    return (F.length(value) >= WINDOW) & value.rlike(MIXED) & F.exists(F.array(rest), high)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``base`` and ``spans`` to every row: arrays of (start, rank, end,
    kind, value), places in code points with the end exclusive.

    ``base`` holds the matches of kinds assign, access and hex by start and
    then kind in that order; ``spans`` adds kind ``entropy`` where no pattern
    match overlaps.  A NULL or empty text has none.
    """
    rows = documents.withColumn("text", F.coalesce("text", F.lit("")))
    rows = rows.withColumn(
        "base",
        F.array_sort(
            F.concat(
                _matches(ASSIGN, "assign", lambda hit: F.length(F.regexp_replace(hit, ASSIGN_NAME, "")) >= 12),
                _matches(ACCESS, "access", lambda hit: F.length(hit) >= 18),
                _matches(HEX, "hex", lambda hit: F.length(hit) >= 16),
            )
        ),
    )
    rows = rows.withColumn("_more", _matches(CANDIDATE, "entropy", _random_looking))
    apart = F.filter("_more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"])))
    return rows.withColumn("spans", F.array_sort(F.concat("base", apart))).drop("_more")


def span_list(spans: str) -> Column:
    """Spans as ``kind:start:end`` texts joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def mask_secrets(documents: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping spans become
    one.  Rows without secrets keep their text, NULL included; other columns, of
    whatever name, stay as they are."""
    found = find_secrets(documents.select(F.struct(*documents.columns).alias("_row"), "text"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(gap, F.lit(mask)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = F.substring("text", F.col("_cut.at") + 1, F.length("text"))
    cut = found.withColumn("_cut", F.aggregate("spans", start, step))
    masked = F.when(F.size("spans") > 0, F.concat(F.array_join("_cut.parts", ""), rest)).otherwise(F.col("_row.text"))
    return cut.select(*[masked.alias(c) if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in documents.columns])
