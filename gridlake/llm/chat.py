"""Build training text from a chat service's event log using only Spark SQL.

`get_final_messages` reduces the log to the final state of each message. `render_conversations`
applies the chat template and builds a loss mask, and `parse_turns` and `extract_masked_text` parse
the result. A turn is rendered as

    ### role: text</turn>

followed by a newline. Control strings in roles and texts are escaped as a backslash and a name, so
a message cannot inject a turn and rendering is lossless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    get,
    isnull,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from gridlake.llm.batches import empty_if_null
from gridlake.operators.ordered import row_number, with_running_aggregates

START = "start"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

_OPEN, _COLON, _CLOSE = "### ", ": ", "</turn>\n"
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\hashes", "</turn>": r"\endturn"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, ":": r"\colon"}


def get_final_messages(events: DataFrame) -> DataFrame:
    """Reduce events to one row per non-deleted message: `conv_id`, `turn`, `role` and `text`.

    An event has a `conv_id`, a `message_id`, its `sequence` in the conversation, a `kind`, a `role`
    and a `text`; other columns are ignored. Events are applied in sequence order:

    - `start`, `edit` and `regenerate` replace the message's text, and `delta` appends to it;
    - `delete` removes the message, and any later deltas, until its text is replaced again.

    `turn` numbers the messages from 0 in order of their first event, and the first non-null role is
    used. Events are deduplicated, and those with an unknown or null kind are ignored. Null texts
    and roles become empty strings, a null id is a valid grouping key, and null sequences sort last.
    Sequence ties are broken by putting replacements before deltas, then by ascending text.

    The aggregation shuffles by message, so even a huge conversation is spread over the cluster.
    """
    message_keys = ["conv_id", "message_id"]
    valid_events = events.filter(
        col("kind").isin(START, DELTA, EDIT, REGENERATE, DELETE)
    )
    event_struct = struct(
        isnull("sequence").alias("unnumbered"),
        "sequence",
        (col("kind") == DELTA).alias("appends"),
        empty_if_null("text").alias("text"),
        "kind",
        "role",
    )
    message_logs = valid_events.groupBy(*message_keys).agg(
        sort_array(collect_set(event_struct)).alias("log")
    )

    log = col("log")
    last_reset_idx = array_max(
        transform(log, lambda event, i: when(event.appends, 0).otherwise(i))
    )
    with_current = message_logs.withColumn(
        "current", F.slice(log, last_reset_idx + 1, size(log))
    )
    messages = with_current.filter(col("current")[0].kind != DELETE).select(
        *message_keys,
        log[0].sequence.alias("began"),
        empty_if_null(get(array_compact("log.role"), 0)).alias("role"),
        array_join("current.text", "").alias("text"),
    )
    order_by = [asc_nulls_last("began"), "message_id"]
    ranked = with_running_aggregates(
        messages, ["conv_id"], order_by, {"turn": row_number()}
    )
    return ranked.select("conv_id", (col("turn") - 1).alias("turn"), "role", "text")


def render_conversations(
    messages: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = 256,
) -> DataFrame:
    """Render `get_final_messages` output as `conv_id`, `part`, `formatted` and `loss_mask`.

    Conversations are split into parts of at most `part_turns` turns, so no row or task holds an
    unbounded conversation; concatenating the parts in order gives the full text. The loss mask
    lists the spans of the escaped texts of `trained_roles`, as `start` and `end` code point offsets
    within the part. Empty input produces no rows.
    """
    header = concat(
        lit(_OPEN), _escape(empty_if_null("role"), _ROLE_ESCAPES), lit(_COLON)
    )
    turns = messages.select(
        "conv_id",
        "turn",
        floor(col("turn") / part_turns).alias("part"),
        col("role").isin(*trained_roles).alias("trained"),
        header.alias("header"),
        _escape(empty_if_null("text"), _TEXT_ESCAPES).alias("body"),
    )
    rendered_turn = concat("header", "body", lit(_CLOSE))
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "header", "body"
    )
    turn_end = F.sum(length(rendered_turn)).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = turns.withColumn("end", turn_end - len(_CLOSE))
    sorted_turns = sort_array(
        collect_list(struct("end", rendered_turn.alias("written")))
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    return with_offsets.groupBy("conv_id", "part").agg(
        array_join(sorted_turns["written"], "").alias("formatted"),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_mask"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            split(substr(turn, lit(len(_OPEN) + 1)), _COLON, 2)[i] for i in (0, 1)
        )
        return struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(text, _TEXT_ESCAPES).alias("text"),
        )

    return transform(array_remove(split(formatted, _CLOSE), ""), parse_turn)


def extract_masked_text(formatted: Column | str, loss_mask: Column | str) -> Column:
    """Return the text covered by the loss mask, concatenated without a separator and unescaped."""
    span_texts = transform(
        loss_mask, lambda span: substr(formatted, span.start + 1, span.end - span.start)
    )
    return _unescape(array_join(span_texts, ""), _TEXT_ESCAPES)


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for control, escape in escapes.items():
        text = replace(text, lit(control), lit(escape))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    for control, escape in reversed(escapes.items()):
        text = replace(text, lit(escape), lit(control))
    return text
