"""Conversations as training windows of a bounded length.

Prefix sums of turn lengths cut a conversation into spans of whole turns.  Every
span becomes one window: the system turn and the last turns before the span come
first as context, then the span's own turns.  Only a span's own assistant texts are
under the loss mask, so each is learned once however often it is shown.

A window is a list of segments ``(text, loss)``; joined, they are the formatted
text: ``<|turn|>role<|text|>content<|end|>`` for each turn.  Control strings inside
a role or text get a backslash after their first character, which
``read_turns`` and ``unescaped`` take out again.

Null roles and texts count as empty.  Turns with equal numbers are ordered by role and text,
repeated rows are repeated turns, and rows without ``conv_id`` form one conversation.  A turn
longer than the budget has a window of its own.  A conversation is formatted as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens that the markers of a turn take.
MARKERS = 4

# Strings that act as control tokens in this template or in common tokenizers, with the
# backslashes that earlier escaping has put in.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """``(conv_id, window, n_context, segments)``: ``n_context`` turns at the front repeat earlier ones.

    ``budget`` bounds a window's words and markers, ``history`` those of the repeated turns
    besides the system turn.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = (turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"))
             .withColumn("cost", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) + F.lit(MARKERS).cast("long"))
             .withColumn("upto", F.sum("cost").over(order)))
    turn = F.struct("upto", "cost", (F.col("role") == "assistant").alias("loss"),
                    F.concat(F.lit("<|turn|>"), escaped(F.col("role")), F.lit("<|text|>")).alias("head"),
                    escaped(F.col("text")).alias("body"))
    whole = (turns.groupBy("conv_id").agg(
                 F.sort_array(F.collect_list(turn)).alias("t"),
                 F.max(F.when((F.col("upto") == F.col("cost")) & (F.col("role") == "system"), F.col("cost"))).alias("system"))
             .withColumn("system", F.coalesce("system", F.lit(0).cast("long"))))
    starts = F.expr(f"""
        aggregate(t, named_struct('starts', array(0), 'base', 0L, 'i', 0),
          (a, x) -> if(x.upto - a.base > {budget} - if(a.base = 0, 0, {history} + system) and x.upto - x.cost > a.base,
                       named_struct('starts', concat(a.starts, array(a.i)), 'base', x.upto - x.cost, 'i', a.i + 1),
                       named_struct('starts', a.starts, 'base', a.base, 'i', a.i + 1)),
          a -> a.starts)""")
    spans = (whole.withColumn("starts", starts)
             .select("*", F.posexplode("starts").alias("window", "first"))
             .withColumn("next", F.expr("coalesce(try_element_at(starts, window + 2), size(t))"))
             .withColumn("own", F.expr("slice(t, first + 1, next - first)"))
             .withColumn("past", F.expr("""if(window = 0, slice(t, 1, 0),
                 slice(t, element_at(starts, window) + 1, first - element_at(starts, window)))"""))
             .withColumn("past", F.expr(f"""filter(past, x -> x.upto > system
                 and own[0].upto - own[0].cost - (x.upto - x.cost) <= {history})"""))
             .withColumn("context", F.expr("concat(if(window > 0 and system > 0, slice(t, 1, 1), slice(t, 1, 0)), past)")))
    segments = """flatten(transform({0}, x -> array(
        named_struct('text', x.head, 'loss', false), named_struct('text', x.body, 'loss', {1}),
        named_struct('text', '<|end|>', 'loss', false))))"""
    return spans.select(
        "conv_id", "window", F.size("context").alias("n_context"),
        F.expr(f"concat({segments.format('context', 'false')}, {segments.format('own', 'x.loss')})").alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The window's text."""
    return F.expr(f"array_join(transform({segments}, s -> s.text), '')")


def read_turns(text: Column, n_context: Column) -> Column:
    """The new turns ``(role, text)`` of a formatted window, as they were before formatting."""
    pieces = F.split(text, r"<\|turn\|>", -1)
    own = F.slice(pieces, n_context + 2, F.size(pieces))
    def parts(piece: Column) -> Column:
        halves = F.split(piece, r"<\|text\|>", -1)
        return F.struct(unescaped(halves[0]).alias("role"),
                        unescaped(F.regexp_replace(halves[1], r"<\|end\|>\z", "")).alias("text"))
    return F.transform(own, parts)


def digests(formatted_windows: DataFrame) -> DataFrame:
    """What the windows say, read back from them: one row per conversation.

    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, n_windows)``.
    """
    read = formatted_windows.withColumn("text", formatted()).select(
        "conv_id", "window", F.length("text").alias("chars"), read_turns(F.col("text"), F.col("n_context")).alias("turns"),
        # Texts are unescaped one by one, so a control string never forms across two of them.
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    one = F.struct("window", lines.alias("lines"), "loss", F.size("turns").cast("long").alias("n"),
                   F.col("chars").cast("long").alias("chars"))
    joined = read.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("w"))
    total = "aggregate(w, 0L, (a, x) -> a + x.{})"
    learned = F.array_join(F.col("w.loss"), "")
    return joined.select(
        "conv_id", F.expr(total.format("n")).alias("n_turns"),
        F.sha2(F.array_join(F.col("w.lines"), "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.expr(total.format("chars")).alias("formatted_chars"), F.size("w").alias("n_windows"))
