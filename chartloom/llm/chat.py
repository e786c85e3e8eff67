"""Formatting conversations as training windows that fit a token budget, in built-in functions only.

A turn is written as "<|role|>", a line feed, its text, "</s>" and a line feed. Control strings inside roles and texts
get a backslash after their first character, so no text can pass for markup, and `unescape` restores it exactly.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.llm.columns import text_or_empty
from chartloom.toolkit.ordering import with_preceding_aggregates

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
MARKUP_TOKENS = 3

# The first character of <|, |>, <s>, </s>, [INST] or [/INST], with any number of backslashes between it and the rest.
CONTROL_TOKEN_PATTERN = r"(<(?=\\*(?:\||/?s>))|\|(?=\\*>)|\[(?=\\*/?INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL_TOKEN_PATTERN + r"\\", "$1")


def estimated_tokens(text: Column) -> Column:
    """A token for every four bytes, which is usual for byte-level vocabularies."""
    return F.ceil(F.octet_length(text) / 4)


def _with_token_offsets(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Each turn with its `position`, the tokens before it as `start`, and its conversation's `system` turn."""
    plain = turns.withColumns(
        {"role": text_or_empty("role"), "text": text_or_empty("text")}
    )
    tokens = (
        F.greatest(count_tokens(escape(F.col("text"))), F.lit(0)).cast("bigint")
        + MARKUP_TOKENS
    )
    unnumbered = F.isnull("turn").alias("unnumbered")
    sized = plain.select(
        "conv_id", unnumbered, "turn", "role", "text", tokens.alias("tokens")
    )
    opening = F.expr(
        "struct(unnumbered, turn, role, if(role = 'system', struct(text, tokens), NULL) AS system)"
    )
    summed = with_preceding_aggregates(
        sized.withColumns({"one": F.lit(1), "opening": opening}),
        ["conv_id"],
        ["unnumbered", "turn", "role", "text"],
        sums={"position": "one", "start": "tokens"},
        minimums={"first": "opening"},
    )
    return summed.selectExpr(
        "conv_id",
        "position",
        "role",
        "text",
        "start",
        "start + tokens AS end",
        "nvl(first, opening).system AS system",
    )


def _assign_windows(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Give each turn the `slot` of the window in which it is new, from its prefix sum alone.

    The token line is cut into cells that leave `overlap` tokens of a window free. A turn goes to the cell it ends in
    (slot 2 * cell), unless it reaches back further than that; then it gets the odd slot after the cell it starts in.
    """

    def cell(token: str) -> str:
        return f"(greatest({token} - reserved - overlap, 0) div stride)"

    last = cell("end - 1")
    fits = f"{last} = 0 OR start >= reserved + {last} * stride"
    return (
        turns.withColumn("reserved", F.expr("nvl(system.tokens, 0)"))
        .withColumn("room", F.expr(f"greatest({budget} - reserved, 1)"))
        .withColumn("overlap", F.expr(f"least({history}, room div 2)"))
        .withColumn("stride", F.expr("room - overlap"))
        .withColumn("slot", F.expr(f"if({fits}, 2 * {last}, 2 * {cell('start')} + 1)"))
    )


def _aggregate_windows(placed: DataFrame) -> DataFrame:
    """One row per window: its `fresh` turns, and as `context` the system turn and the history that fit before them."""
    slot_end = F.max("end").over(Window.partitionBy("conv_id", "slot"))
    repeatable = "start >= reserved AND slot_end - start <= overlap"
    offered = placed.withColumn("slot_end", slot_end).withColumn(
        "window", F.expr(f"explode(sequence(slot, slot + if({repeatable}, 2, 0)))")
    )
    turn = "struct(position, role, text, start, end)"
    windows = offered.groupBy("conv_id", "window", "system", "room", "overlap").agg(
        F.expr(
            f"sort_array(collect_list({turn}) FILTER (WHERE window = slot)) AS fresh"
        ),
        F.expr(
            f"sort_array(collect_list({turn}) FILTER (WHERE window > slot)) AS earlier"
        ),
    )
    horizon = "greatest(fresh[0].start - overlap, element_at(fresh, -1).end - room)"
    retained = "struct(0L AS position, 'system' AS role, system.text AS text, 0L AS start, system.tokens AS end)"
    return windows.filter("size(fresh) > 0").selectExpr(
        "conv_id",
        "fresh",
        f"""concat(if(system IS NOT NULL AND fresh[0].position > 0, array({retained}), array()),
                   filter(earlier, turn -> turn.start >= {horizon})) AS context""",
    )


def _written(turn: Column, index: Column) -> Column:
    return F.struct(
        F.concat(F.lit(ROLE_START), escape(turn.role), F.lit(ROLE_END)).alias("header"),
        escape(turn.text).alias("body"),
        ((turn.role == "assistant") & (index >= F.size("context"))).alias("is_target"),
    )


def _loss_spans(written: str) -> Column:
    def step(before: Column, turn: Column) -> Column:
        start = before.offset + F.length(turn.header)
        end = start + F.length(turn.body)
        spans = F.when(
            turn.is_target,
            F.array_append(
                before.spans, F.struct(start.alias("start"), end.alias("end"))
            ),
        )
        return F.struct(
            (end + len(TURN_END)).alias("offset"),
            spans.otherwise(before.spans).alias("spans"),
        )

    nothing = F.expr(
        "struct(0 AS offset, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return F.aggregate(written, nothing, step).spans


def format_chats(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Write rows of (conv_id, turn, role, text) as windows of whole turns, of at most `budget` tokens each.

    Every turn is new in exactly one window. Later windows first repeat the conversation's opening system turn, if it
    has one, and the preceding turns that fit into `history` tokens. A window has its `conv_id`, the position from 0 of
    its `first_turn` that is new, the number of `repeated_turns` before that, its `text` and `n_tokens`, and as
    `loss_spans` the (start, end) in code points of its new assistant texts. `count_tokens` sizes an escaped text; it
    may also ignore it and return a column of exact counts that `turns` brings along.

    No text is cut: a turn too long for the budget gets a window of its own, marked `over_budget`. Null roles and texts
    are empty, and null ids form one conversation. Turns without a number come last, ties are ordered by role and text,
    and repeated rows are repeated turns. Other columns are ignored. A very long conversation is spread over tasks.
    """
    if budget < 1 or history < 0:
        raise ValueError("The budget must be positive, and the history not negative.")
    windows = _aggregate_windows(
        _assign_windows(_with_token_offsets(turns, count_tokens), budget, history)
    )
    shown = F.concat("context", "fresh")
    tokens = F.aggregate(
        shown,
        F.lit(0).cast("bigint"),
        lambda total, turn: total + turn.end - turn.start,
    )
    text = F.transform(
        "written", lambda turn: F.concat(turn.header, turn.body, F.lit(TURN_END))
    )
    return windows.withColumns(
        {"written": F.transform(shown, _written), "n_tokens": tokens}
    ).select(
        "conv_id",
        F.col("fresh")[0].position.alias("first_turn"),
        F.size("context").alias("repeated_turns"),
        F.array_join(text, "").alias("text"),
        _loss_spans("written").alias("loss_spans"),
        "n_tokens",
        (F.col("n_tokens") > budget).alias("over_budget"),
    )


def parse_turns(text: Column) -> Column:
    """The (role, text) of each turn in a window's text, as they were before formatting."""

    def parsed(turn: Column) -> Column:
        parts = F.split(
            F.substr(turn, F.lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.filter(F.split(text, re.escape(TURN_END)), lambda turn: turn != ""), parsed
    )


def digest_chats(windows: DataFrame) -> DataFrame:
    """Read each conversation back from its windows' texts and masks, to verify them against the source.

    Gives `n_turns` and `turns_sha256` over the role and text of each turn, both followed by a line feed; `loss_chars`
    and `loss_sha256` over the unescaped text under the masks; and the `formatted_chars` of all windows. SHA-256 can't
    be computed in parts, so unlike formatting this needs a conversation to fit into one value.
    """

    def line(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    def masked(span: Column) -> Column:
        return unescape(F.substring("text", span.start + 1, span.end - span.start))

    fresh = F.filter(
        parse_turns(F.col("text")), lambda _, index: index >= F.col("repeated_turns")
    )
    part = F.struct(
        "first_turn",
        F.array_join(F.transform("fresh", line), "").alias("turns"),
        F.array_join(F.transform("loss_spans", masked), "").alias("loss"),
    )
    read = windows.withColumn("fresh", fresh).withColumn("part", part)
    whole = read.groupBy("conv_id").agg(
        F.sum(F.size("fresh")).alias("n_turns"),
        F.sort_array(F.collect_list("part")).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return whole.withColumn("loss", F.array_join("parts.loss", "")).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.turns, ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )
