"""Format conversations as training windows within a token budget, using Spark SQL built-ins.

Prefix sums give each turn its token offset in the conversation, measured from the end of the system
turn. Offsets are bucketed into fixed-stride cells, and each turn is assigned by its start offset.
Only the last turn of a cell can overflow the budget, in which case it gets its own window.
No step depends on the previous window, so arbitrarily long conversations parallelise across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from lakeward.llm import chat_template
from lakeward.llm.spans import SPANS_TYPE, span

MARKER_TOKENS = 3
_MAX_TURN_INDEX = 2**63 - 1


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count, erring high on prose so windows stay within budget.

    A token is one or two lowercase ASCII letters or one other visible ASCII character, each with an
    optional leading space. Any remaining UTF-8 byte counts as one token. The estimate is calibrated
    on a 50,000-token byte-level BPE and is not a strict upper bound; ``octet_length`` provides one
    for any byte-level vocabulary.
    """
    return octet_length(regexp_replace(text, " ?(?:[a-z]{1,2}|[!-~])", "x"))


def format_conversations(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 256,
    tokens: Column | None = None,
    block_turns: int = 4096,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    Each window has ``conv_id``, ``first_token`` (its sort key in the conversation), the formatted
    ``text``, ``n_tokens``, ``n_repeated`` and ``loss_spans``. It starts with ``n_repeated`` turns
    from earlier windows: the system turn, if the conversation opens with one, and whole turns
    totalling at most ``history`` tokens. Loss spans are in code points and cover the text of the
    non-repeated assistant turns, so each is a training target exactly once.

    ``tokens`` is the token count of a row's text and defaults to :func:`estimate_tokens` on the
    escaped text; each turn adds :data:`MARKER_TOKENS`. Turns are never split, so a window exceeds
    ``budget`` only if it contains just the system turn and a single oversized turn.

    A null text or role is treated as empty, a null ``turn`` sorts last, and ties are broken by
    role, then text. Duplicate rows are separate turns, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    token_count = (
        estimate_tokens(chat_template.escape(col("text"))) if tokens is None else tokens
    )
    normalised_turns = turns.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN_INDEX)).alias("turn"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
        (greatest(token_count.cast("long"), lit(0)) + MARKER_TOKENS).alias("tokens"),
    )
    return _render_windows(
        _group_turns_by_cell(
            _add_turn_offsets(normalised_turns, block_turns), budget, history
        )
    )


def _add_turn_offsets(turns: DataFrame, block_turns: int) -> DataFrame:
    """Add each turn's ``start`` and ``end``, and its conversation's ``total`` and ``system`` turn.

    Prefix sums are computed per block of turn numbers, then offset by the preceding blocks' totals.
    """
    block_number = expr(f"turn div {int(block_turns)}").alias("number")
    turns = turns.withColumn("block", struct("conv_id", block_number))
    system_turn = when(col("role") == "system", struct("text", "tokens")).alias(
        "system"
    )
    conversation_window = Window.partitionBy("block.conv_id")
    running_window = conversation_window.orderBy("block.number")
    block_offsets = (
        turns.select(
            "block", "tokens", struct("turn", "role", system_turn).alias("first")
        )
        .groupBy("block")
        .agg(F.sum("tokens").alias("tokens"), F.min("first").alias("first"))
        .select(
            "block",
            (F.sum("tokens").over(running_window) - col("tokens")).alias("before"),
            F.sum("tokens").over(conversation_window).alias("total"),
            first("first.system").over(running_window).alias("system"),
        )
        .withColumn("system_tokens", coalesce("system.tokens", lit(0)))
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    cumulative_tokens = F.sum("tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        turns.join(block_offsets, "block")
        .withColumn("end", col("before") + cumulative_tokens - col("system_tokens"))
        .withColumn("start", col("end") - col("tokens"))
        .withColumn("total", col("total") - col("system_tokens"))
    )


def _group_turns_by_cell(
    turns_with_offsets: DataFrame, budget: int, history: int
) -> DataFrame:
    """Collect each cell's ``turns``, including history, bounded by the budget plus one turn."""
    start, end, total, role = (col(name) for name in ("start", "end", "total", "role"))
    capacity = greatest(budget - col("system_tokens"), lit(1))
    lookback = least(lit(history), floor(capacity / 2))
    stride = when(total <= capacity, capacity).otherwise(capacity - lookback)
    primary_cell = floor(greatest(start, lit(0)) / stride)
    cell_end = (primary_cell + 1) * stride
    is_history = (start >= cell_end - lookback) & (total > cell_end)
    is_last_in_cell = end >= least(cell_end, total)

    turn = struct(
        start,
        end,
        chat_template.render_turn(role, col("text")).alias("text"),
        (role == "assistant").alias("is_target"),
    )
    system_text = chat_template.render_turn(lit("system"), col("system.text"))
    exploded_turns = turns_with_offsets.select(
        "conv_id",
        "system_tokens",
        capacity.alias("room"),
        lookback.alias("lookback"),
        turn.alias("turn"),
        when(is_last_in_cell, system_text).alias("system"),
        primary_cell.alias("home"),
        explode(sequence(primary_cell, primary_cell + is_history.cast("long"))).alias(
            "cell"
        ),
    )
    new_turn_start = when(col("cell") == col("home"), col("turn.start"))
    return (
        exploded_turns.groupBy("conv_id", "cell", "system_tokens", "room", "lookback")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            F.max("system").alias("system"),
            F.min(new_turn_start).alias("first_start"),
        )
        .filter(col("first_start").isNotNull())
    )


def _render_windows(cells: DataFrame) -> DataFrame:
    first_start = col("first_start")
    last = element_at("turns", -1)
    capacity = col("room")
    origin = greatest(first_start, lit(0))
    overflows = (last["end"] - origin > capacity) & (last["start"] > origin)
    split_spans = array(
        span(first_start, last["start"]), span(last["start"], last["end"])
    )
    spans = when(overflows, split_spans).otherwise(
        array(span(first_start, last["end"]))
    )

    start, end = col("start"), col("end")
    history_start = least(
        start, greatest(lit(0), start - col("lookback"), end - capacity)
    )
    turns = F.filter(
        "turns", lambda turn: (turn["start"] >= history_start) & (turn["end"] <= end)
    )
    # The system turn has a negative offset: the first window already has it, later ones repeat it.
    repeated_system = when(start >= 0, col("system"))
    windows = cells.select("*", inline(spans)).withColumns(
        {"turns": turns, "system": repeated_system}
    )

    prefix = concat_ws("", lit(chat_template.BOS_TOKEN), "system")
    n_history = size(F.filter("turns", lambda turn: turn["start"] < start))
    return windows.select(
        "conv_id",
        (start + col("system_tokens")).alias("first_token"),
        concat_ws("", prefix, "turns.text").alias("text"),
        (
            end - col("turns")[0]["start"].cast("long") + _system_prefix_tokens(start)
        ).alias("n_tokens"),
        (n_history + col("system").isNotNull().cast("int")).alias("n_repeated"),
        _loss_spans(col("turns"), length(prefix), start).alias("loss_spans"),
    )


def _system_prefix_tokens(window_start: Column) -> Column:
    return when(window_start >= 0, col("system_tokens")).otherwise(0)


def _loss_spans(turns: Column, prefix_chars: Column, window_start: Column) -> Column:
    """Compute the text spans of a window's new assistant turns from a running code point count."""
    open_len, close_len = map(len, chat_template.ROLE_MARKERS["assistant"])

    def accumulate_turn(acc: Column, turn: Column) -> Column:
        turn_end = acc["chars"] + length(turn["text"])
        appended = array_append(
            acc["spans"], span(acc["chars"] + open_len, turn_end - close_len)
        )
        is_new_target = turn["is_target"] & (turn["start"] >= window_start)
        spans = when(is_new_target, appended).otherwise(acc["spans"])
        return struct(turn_end.alias("chars"), spans.alias("spans"))

    initial = struct(
        prefix_chars.alias("chars"), array().cast(SPANS_TYPE).alias("spans")
    )
    return aggregate(turns, initial, accumulate_turn, lambda acc: acc["spans"])
