"""Chats as training windows of a token budget, in DataFrame operations only.

Prefix sums of the turns' tokens cut a conversation between turns. Every window
begins with the system turn, repeats a little of what came before, and has a
mask under which each assistant turn stands exactly once over all windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>\n"
#: Tokens that the marks around a turn take.
MARKS = 4


def escape(text: Column) -> Column:
    """``text`` without any template mark: ``<|`` and backslashes are written as backslash codes."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<|"), F.lit("\\m"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\m"), F.lit("<|")), F.lit("\\s"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("\\n"), F.lit("\n")))


def token_count(text: Column) -> Column:
    """Estimated tokens: one for each four characters begun."""
    return F.ceil(F.length(text) / 4)


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """One row per window of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, window (ascending), formatted, ``targets`` (start and length
    in characters of each assistant text that counts in the loss) and ``new_from``
    (where the turns begin that no earlier window has). The first turn is kept as
    the system turn if its role is ``system``. A window takes new turns until the next
    one would exceed the budget. A turn is never cut: one that is larger than the
    budget is its window's only new turn. Turns that share a number are
    ordered by role and text; null texts and roles are empty; a null conv_id is a
    conversation like any other. Other columns are dropped.

    A conversation is moved once and then lies in one row, as its digest needs.
    """
    t = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    t = t.withColumn("size", (token_count(F.col("text")) + MARKS).cast("long"))
    w = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    t = t.withColumns({"upto": F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, 0)), "place": F.row_number().over(w)})
    chats = t.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text", "size", "upto"))).alias("said"))
    said, has_system = F.col("said"), F.col("said")[0]["role"] == "system"
    kept = F.when(has_system, said[0]["size"]).otherwise(0)
    chats = chats.withColumns({"room": F.greatest(F.lit(budget - history) - kept, F.lit(history)).cast("long"), "kept": kept.cast("long")})

    def add(cuts: Column, turn: Column) -> Column:
        """Opens a window at a turn that the last one has no room for; ``before`` are the tokens before the last one."""
        full = (turn["upto"] - cuts["before"] > F.col("room")) & (turn["place"] > cuts["first"])
        return F.when(full, F.struct((turn["upto"] - turn["size"]).alias("before"), turn["place"].alias("first"), F.concat(cuts["starts"], F.array(turn["place"])).alias("starts"))).otherwise(cuts)

    first = F.struct(F.col("kept").alias("before"), F.when(has_system, 2).otherwise(1).alias("first"), F.array(F.lit(1)).alias("starts"))
    chats = chats.withColumn("starts", F.aggregate("said", first, add)["starts"])
    most = history // MARKS + 1  # turns that the history can hold

    def window(start: Column, i: Column) -> Column:
        fresh = F.slice("said", start, F.coalesce(F.get("starts", i + 1), F.size("said") + 1) - start)
        earlier = F.slice("said", F.greatest(start - most, F.lit(1)), F.least(F.lit(most), start - 1))
        before = F.get("said", start - 1)
        recent = lambda p: (p["upto"] - p["size"] >= before["upto"] - before["size"] - history) & ~(has_system & (p["place"] == 1))
        return F.struct(i.alias("window"), fresh.alias("fresh"), F.filter(earlier, recent).alias("past"))

    windows = chats.select("conv_id", F.when(has_system, said[0]["text"]).alias("system"), F.inline(F.transform("starts", window)))
    written = lambda p: F.concat(F.lit(OPEN), _escape_role(p["role"]), F.lit("\n"), escape(p["text"]), F.lit(CLOSE))
    # The window that holds the system turn itself needs no second copy of it.
    system = F.when(F.col("system").isNull() | (F.col("window") == 0), "").otherwise(F.concat(F.lit(f"{OPEN}system\n"), escape(F.col("system")), F.lit(CLOSE)))
    windows = windows.withColumn("lead", F.concat(system, F.array_join(F.transform("past", written), "")))
    windows = windows.withColumn("parts", F.transform("fresh", lambda p: F.struct(written(p).alias("all"), (F.length(_escape_role(p["role"])) + len(OPEN) + 1).alias("skip"), F.length(escape(p["text"])).alias("n"), (p["role"] == "assistant").alias("target"))))
    start = F.struct(F.length("lead").alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("parts", start, lambda acc, p: F.struct(
        (acc["at"] + F.length(p["all"])).alias("at"),
        F.when(p["target"], F.concat(acc["spans"], F.array(F.struct((acc["at"] + p["skip"]).alias("start"), p["n"].alias("length"))))).otherwise(acc["spans"]).alias("spans")))
    return windows.select("conv_id", "window", F.concat("lead", F.array_join("parts.all", "")).alias("formatted"),
                          spans["spans"].alias("targets"), F.length("lead").alias("new_from"))


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows say: turns, their digest, and the text under the mask.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline per
    turn), loss_chars, loss_sha256 and formatted_chars. A digest needs the whole
    conversation in order, so a conversation must fit into one row.
    """
    fresh = F.expr("substring(formatted, new_from + 1)")
    turns = F.transform(F.filter(F.split(fresh, r"<\|end\|>\n"), lambda x: x != ""), lambda x: F.concat(
        _unescape_role(F.substring_index(F.substr(x, F.lit(len(OPEN) + 1)), "\n", 1)), F.lit("\n"),
        unescape(F.substr(x, F.locate("\n", x) + 1)), F.lit("\n")))
    loss = F.array_join(F.transform("targets", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"]))), "")
    per = windows.select("conv_id", "window", turns.alias("turns"), loss.alias("loss"), F.length("formatted").alias("chars"))
    whole = per.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("all"), F.sum("chars").alias("chars"))
    said, learnt = F.array_join(F.flatten("all.turns"), ""), F.array_join("all.loss", "")
    return whole.select("conv_id", F.size(F.flatten("all.turns")).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), F.col("chars").alias("formatted_chars"))
