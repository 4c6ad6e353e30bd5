"""Conversations from quoted replies, in Spark SQL only.

Mail and forum replies quote what they answer.  A message's lines are parsed
by quote level; lines at level one are passages of the message it answers, one
by one, as paragraphs and as whole runs, so a reply may quote parts and answer
in between.  Normalised passages are hashed and joined to the latest earlier
message that wrote them.  Following replies to their root gives conversations,
and messages keep only their own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.sources.tables import materialize

QUOTE = r"^(?:>[ \t]?)+"
ATTRIBUTION = r"^(?:On|Am|Le|El) .{1,200}:$"
IDS_PER_RANGE = 1 << 30


def _lines() -> Column:
    """All lines with their place and quote level.  ``plain`` is a line's
    normalised text, empty for blank lines."""

    def parse(line: Column, at: Column) -> Column:
        mark = F.regexp_extract(line, QUOTE, 0)
        text = F.regexp_replace(line, QUOTE, "")
        plain = F.lower(F.trim(F.regexp_replace(text, r"[\s\u0001]+", " ")))
        level = F.length(F.regexp_replace(mark, "[^>]", ""))
        return F.struct(at.alias("at"), level.alias("level"), text.alias("text"), plain.alias("plain"))

    return F.transform(F.split(F.coalesce("text", F.lit("")), r"\r?\n"), parse)


def _attributions() -> Column:
    """Places of the lines that say whom the next line quotes: that line, blank
    ones aside, is one level deeper."""

    def introduces(x: Column, i: Column) -> Column:
        return x["text"].rlike(ATTRIBUTION) & F.coalesce(F.get("said", i + 1)["level"] == x["level"] + 1, F.lit(False))

    return F.transform(F.filter("said", introduces), lambda x: x["at"])


def _content() -> Column:
    """The message's own lines, blank ones included.  Blank lines that only part
    its first or last words from a quote go with the quote."""
    own = lambda x: (x["level"] == 0) & ~F.array_contains("attributions", x["at"])
    places = lambda keep: F.transform(F.filter("lines", keep), lambda x: x["at"])
    words, quotes = places(lambda x: own(x) & (x["plain"] != "")), places(lambda x: ~own(x))
    first = F.coalesce(F.array_min(words), F.size("lines"))
    last = F.coalesce(F.array_max(words), F.lit(-1))
    edges = F.struct(
        F.when(F.array_min(quotes) < first, first).otherwise(0).alias("first"),
        F.when(F.array_max(quotes) > last, last).otherwise(F.size("lines")).alias("last"),
    )
    kept = F.transform(F.array(edges), lambda e: F.filter("lines", lambda x: own(x) & x["at"].between(e["first"], e["last"])))
    return F.array_join(F.transform(kept[0], lambda x: x["text"]), "\n")


def _passages(level: int) -> Column:
    """Passages at one quote level: each line, each paragraph and each whole
    run of neighbouring lines, as (passage, size, run, line) with the hash of
    its normalised text.  Attributions and other levels' lines become a mark
    that cuts the joined text into runs."""
    mark = "\u0001"
    here = lambda x: (x["level"] == level) & ~F.array_contains("attributions", x["at"])
    marked = F.transform("lines", lambda x: F.when(here(x) | (x["plain"] == ""), x["plain"]).otherwise(mark))
    runs = F.transform(F.split(F.array_join(marked, "\n"), mark), lambda run: F.trim(run, F.lit("\n")))

    def parts(run: Column, number: Column) -> Column:
        def passage(text: Column, line: bool) -> Column:
            text = F.regexp_replace(text, "\n+", " ")
            return F.struct(F.xxhash64(text).alias("passage"), F.length(text).alias("size"), number.alias("run"), F.lit(line).alias("line"))

        # A paragraph of one line and a run of one paragraph are there already.
        paragraphs = F.filter(F.split(run, "\n\n+"), lambda x: x.contains("\n"))
        whole = F.filter(F.array(run), lambda x: x.contains("\n\n"))
        return F.concat(
            F.transform(F.split(run, "\n+"), lambda x: passage(x, True)),
            F.transform(F.concat(paragraphs, whole), lambda x: passage(x, False)),
        )

    return F.array_distinct(F.flatten(F.transform(F.filter(runs, lambda run: run != ""), parts)))


def _answered(messages: DataFrame, ids_per_range: int) -> DataFrame:
    """(message_id, parent_id): the latest earlier message that wrote the
    longest known passage of a quote.  A quote with a longer line that nobody
    wrote comes from elsewhere, though its greeting may be known.

    Passages are searched within ranges of ids, and one row a range carries the
    latest writer on, so a passage that a third of all messages hold is never
    sorted in one task."""
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("size", "int"), ("run", "int"), ("line", "boolean"))]
    wrote = messages.select(F.explode("own").alias("passage"), "message_id", F.col("message_id").alias("writer"), *nothing)
    asked = messages.select(F.explode("quoted").alias("of"), "message_id")
    asked = asked.select("of.passage", "message_id", F.lit(None).cast("long").alias("writer"), "of.size", "of.run", "of.line")
    events = wrote.union(asked).withColumn("range", F.floor(F.col("message_id") / ids_per_range))
    # At one id the question comes first: a message does not answer itself.
    near = Window.partitionBy("passage", "range").orderBy("message_id", F.col("writer").asc_nulls_first())
    found = events.withColumn("near", F.last("writer", ignorenulls=True).over(near)).where("writer is null")
    latest = events.groupBy("passage", "range").agg(F.max("writer").alias("latest"))
    before = Window.partitionBy("passage").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.withColumn("carried", F.max("latest").over(before)).drop("latest")
    parents = found.join(carried, ["passage", "range"]).withColumn("parent_id", F.coalesce("near", "carried"))
    known = F.when(F.col("parent_id").isNotNull(), F.struct("size", "parent_id"))
    unknown = F.when(F.col("parent_id").isNull() & F.col("line"), F.col("size"))
    quotes = parents.groupBy("message_id", "run").agg(F.max(known).alias("known"), F.max(unknown).alias("unknown"))
    quotes = quotes.where("known is not null and known.size >= coalesce(unknown, 0)")
    return quotes.groupBy("message_id").agg(F.max("known").alias("known")).select("message_id", "known.parent_id")


def _roots(links: DataFrame) -> DataFrame:
    """(message_id, root_id, depth) of all that answer something.  Each round
    doubles the distance climbed by every message that is not at its root yet."""
    first = links.select("message_id", F.col("parent_id").alias("root_id"), F.lit(1).cast("long").alias("depth"), F.lit(True).alias("moved"))
    state = materialize(first, "replies")
    while not state.where("moved").isEmpty():
        above = state.select(F.col("message_id").alias("root_id"), F.col("root_id").alias("next_id"), F.col("depth").alias("more"))
        climbed = state.where("moved").join(above, "root_id", "left").select(
            "message_id",
            F.coalesce("next_id", "root_id").alias("root_id"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next_id").isNotNull().alias("moved"),
        )
        state = materialize(state.where("not moved").union(climbed), "replies")
    return state.drop("moved")


def link_quotations(messages: DataFrame, ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """Build reply-ordered conversations without quotes.

    Takes ``message_id`` (long, growing with time), ``role`` and ``text``.
    Returns every row as ``conversation_id`` (its first message), ``depth``
    (replies since then), ``message_id``, ``parent_id``, ``role``, ``content``
    (the message's own lines) and ``turn`` (role and content as chat markup).
    Order a conversation by depth and message_id.

    A message that quotes nothing known begins a conversation.  A NULL text
    has empty content, a NULL role becomes ``user``, and a message without an
    id stands alone.  Rows repeating an id belong to one conversation.
    """
    parsed = messages.select("message_id", "role", "text").withColumn("lines", _lines())
    parsed = parsed.withColumn("said", F.filter("lines", lambda x: x["plain"] != "")).withColumn("attributions", _attributions())
    own = F.array_distinct(F.transform(_passages(0), lambda x: x["passage"]))
    parsed = parsed.withColumns({"own": own, "quoted": _passages(1)})
    parsed = materialize(parsed.select("message_id", F.coalesce("role", F.lit("user")).alias("role"), _content().alias("content"), "own", "quoted"), "messages")
    links = materialize(_answered(parsed.where("message_id is not null"), ids_per_range), "answers")
    known = _roots(links).join(links, "message_id")
    out = parsed.drop("own", "quoted").join(known, "message_id", "left")
    turn = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "content", F.lit("<|im_end|>"))
    return out.select(
        F.coalesce("root_id", "message_id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "message_id", "parent_id", "role", "content", turn.alias("turn"),
    )
