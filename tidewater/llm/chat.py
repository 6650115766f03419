"""Conversations as training text, cut into windows of a token budget.

Prefix sums of turn tokens choose turn-aligned spans. Every window starts with
the conversation's system turn and a limited number of earlier turns, and a
loss mask marks each assistant text in the one window where it is new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.columns import once, totals_before

OPEN, SEPARATOR, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of common chat templates, this one's included, as their
#: first character and what follows. No rest contains a first character, so a
#: backslash put between them never changes another control string.
_CONTROL = r"(?=\||/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings: each gets a backslash after its first
    character, in addition to any that are there."""
    return F.regexp_replace(text, rf"([<\[])(\\*+){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){_CONTROL}", "$1$2")


def estimated_tokens(text: Column) -> Column:
    """About four characters a token."""
    return F.ceil(F.length(text) / 4)


def format_conversations(
    turns: DataFrame,
    max_tokens: int = 2048,
    history_tokens: int = 256,
    tokens=estimated_tokens,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per window: ``(conv_id, window, text, n_tokens, context_turns, loss)``.

    ``context_turns`` is how many turns at the start are repeated from earlier
    windows, and ``loss`` lists ``(start, length)`` of the text to learn from, in
    code points from 0. A window keeps to ``max_tokens`` unless the system turn,
    or one turn alone, leaves no room; turns are never cut. ``tokens`` gives the
    tokens of a formatted turn.

    Turns are ordered by turn number, then role and text, nulls first. Repeated
    rows are turns of their own, and a null role or text counts as empty.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(
        F.col(conv_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        role.alias("role"),
        F.concat(F.lit(OPEN), escape(role), F.lit(SEPARATOR)).alias("head"),
        escape(text).alias("body"),
    ).withColumn("full", F.concat("head", "body", F.lit(CLOSE)))
    rows = rows.withColumn("tokens", F.greatest(tokens(F.col("full")), F.lit(1)).cast("long"))

    conv = Window.partitionBy("conv")
    ordered = conv.orderBy("turn", "role", "full")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_system = F.col("role") == "system"
    rows = rows.withColumns(
        {
            "end": F.sum("tokens").over(so_far),
            "system": is_system & (F.sum(is_system.cast("int")).over(so_far) == 1),
            "system_tokens": F.coalesce(
                F.first(F.when(is_system, F.col("tokens")), ignorenulls=True).over(
                    ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
                ),
                F.lit(0),
            ),
        }
    ).withColumn("start", F.col("end") - F.col("tokens"))

    # Turns longer than half the room for new turns are alone. A span is the others that
    # start in one stretch of the prefix sums, which leaves room for the longest of them.
    room = F.greatest(max_tokens - history_tokens - F.col("system_tokens"), F.lit(1))
    alone = F.col("tokens") > room / 2
    stretch = F.greatest(room - F.coalesce(F.max(F.when(~alone, F.col("tokens"))).over(conv), F.lit(0)), F.lit(1))
    # The first one is longer, as nothing is repeated before it.
    later_start = F.greatest(F.col("start") - history_tokens - F.col("system_tokens"), F.lit(0))
    by_start = conv.orderBy("start")
    rows = rows.withColumn("span", F.struct(F.floor(later_start / stretch).alias("i"), alone.alias("alone")))
    rows = rows.withColumn("opens", ~F.col("span").eqNullSafe(F.lag("span").over(by_start)))
    rows = rows.withColumn("window", F.sum(F.col("opens").cast("int")).over(by_start.rowsBetween(Window.unboundedPreceding, 0)) - 1)
    # Later windows that start within the history limit repeat this turn.
    later = F.collect_list(F.when(F.col("opens"), F.col("window"))).over(by_start.rangeBetween(1, history_tokens))
    system_turn = F.first(F.when(F.col("system"), F.struct("full", "tokens")), ignorenulls=True).over(
        by_start.rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = rows.withColumns({"later": later, "system_turn": F.when(F.col("opens"), system_turn)}).select(
        "conv",
        "start",
        "tokens",
        "head",
        "full",
        "system",
        "system_turn",
        F.length("body").alias("length"),
        (F.col("role") == "assistant").alias("target"),
        F.col("window").alias("own"),
        F.explode(F.concat(F.array("window"), "later")).alias("window"),
    )
    new = F.col("own") == F.col("window")
    turn = F.struct(
        "start", "full", F.length("head").alias("head"), "length", (F.col("target") & new).alias("learn"), new.alias("new")
    )
    windows = placed.groupBy("conv", "window").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.max("system").alias("has_system"),
        F.first(F.when(new, F.col("system_turn")), ignorenulls=True).alias("system_turn"),
        F.sum("tokens").alias("n_tokens"),
    )
    added = F.when(~F.col("has_system"), F.col("system_turn"))
    prefix = F.coalesce(added["full"], F.lit(""))

    def loss(turns: Column) -> Column:
        offsets = totals_before(F.transform(turns, lambda t: F.length(t["full"])))
        spans = F.zip_with(
            turns,
            offsets,
            lambda t, before: F.struct(
                (F.length(prefix) + before + t["head"]).alias("start"), t["length"].alias("length"), t["learn"].alias("learn")
            ),
        )
        return F.transform(F.filter(spans, lambda s: s["learn"]), lambda s: F.struct(s["start"], s["length"]))

    repeated = F.size(F.filter("turns", lambda t: ~t["new"])) + added.isNotNull().cast("int")
    return windows.select(
        F.col("conv").alias(conv_col),
        "window",
        F.concat(prefix, F.array_join(F.transform("turns", lambda t: t["full"]), "")).alias("text"),
        (F.col("n_tokens") + F.coalesce(added["tokens"], F.lit(0))).alias("n_tokens"),
        repeated.alias("context_turns"),
        once(F.col("turns"), loss).alias("loss"),
    )


def read_windows(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The conversations that ``format_conversations`` was given, read from its
    text alone: ``(conv_id, turns, learned, formatted_chars)`` with each turn once
    and in order, and the unescaped texts under the loss mask."""
    pieces = F.split(F.replace("text", F.lit(CLOSE), F.lit("")), r"<\|turn\|>")
    fresh = F.slice(pieces, F.col("context_turns") + 2, F.greatest(F.size(pieces), F.lit(1)))

    def turn(piece: Column) -> Column:
        return once(
            F.split(piece, r"<\|text\|>"),
            lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")),
        )

    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"])))
    read = windows.select(
        conv_col,
        F.struct("window", F.transform(fresh, turn).alias("turns"), learned.alias("learned")).alias("part"),
        F.length("text").alias("chars"),
    )
    joined = read.groupBy(conv_col).agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    return joined.select(
        conv_col,
        F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns"),
        F.flatten(F.transform("parts", lambda p: p["learned"])).alias("learned"),
        "formatted_chars",
    )


def chat_format_report(turns: DataFrame) -> DataFrame:
    """Digests of every conversation and of its training targets, as read back
    from the formatted windows."""
    read = read_windows(format_conversations(turns))
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
