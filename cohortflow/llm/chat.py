"""Format conversations for training and parse them back, using only Spark expressions.

The template is ChatML. Consecutive turns with the same role are merged into one message, delimited
by a separator token::

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>

Roles and texts are escaped by inserting a backslash after every ``<`` followed by zero or more
backslashes and a ``|``. This keeps special tokens out of the content and is fully reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.corpus import sql_let, sql_literal, prefix_scan_sql
from cohortflow.operators.ordering import rank_within
from cohortflow.operators.skew import find_hot_keys

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# Encodes a newline inside a role, since a literal newline would terminate the role.
_BREAK = "<|im_break|>"
_NEWLINE = sql_literal("\n")


def format_conversations(
    turns_df: DataFrame, target_role: str = "assistant", turns_per_part: int = 10_000
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``part``, ``parts``, the formatted ``text``, and ``loss_spans``: the
    zero-based, end-exclusive code point ranges of the ``target_role`` turns. Most conversations
    have a single part, numbered 0. Those with more than ``turns_per_part`` turns are split into
    consecutive parts to bound per-task memory. Concatenating the parts in order reproduces the
    unsplit text, so a message may span a part boundary. ``continued_role`` is the role of the
    message continued from the previous part, or null if the part starts with a new message.

    Rows are ordered by turn (nulls last), then by role and text. Null roles and texts are treated
    as empty strings, duplicate rows are kept as separate turns, and null is a valid conversation
    ID. Other columns are ignored.
    """
    normalized_df = turns_df.selectExpr(
        "struct(conv_id) AS conversation",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    order_cols = ["unnumbered", "turn", "role", "text"]
    current_part_turn = F.when(F.col("step") == 0, F.struct(*order_cols))
    parts_df = (
        _split_into_parts(normalized_df, order_cols, turns_per_part)
        .groupBy("conversation", "part", "parts")
        .agg(
            F.sort_array(F.collect_list(current_part_turn)).alias("turns"),
            F.expr("max(IF(step = 1, role, NULL)) AS role_before"),
            F.expr("max(IF(step = -1, role, NULL)) AS role_after"),
        )
    )
    return parts_df.selectExpr(
        "conversation.conv_id",
        "part",
        "parts",
        f"inline(array({_render_sql(target_role)}))",
        "IF(role_before = turns[0].role, role_before, NULL) AS continued_role",
    )


def parse_conversations(formatted_df: DataFrame) -> DataFrame:
    """Invert :func:`format_conversations` using ``text``, ``loss_spans`` and ``continued_role``.

    Adds ``turns`` (the original ``role`` and ``text`` of each turn), ``messages`` (the number of
    merged messages) and ``trained`` (the original texts covered by the loss mask).
    """
    message_pattern = sql_literal(
        rf"(?s){re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}"
    )
    role = _unescape(f"replace(role, {sql_literal(_BREAK)}, {_NEWLINE})")
    # Restore the header and end token of messages that span parts. An extra end token is ignored.
    with_header = f"concat({_message_header_sql('continued_role')}, substr(text, {len(SEPARATOR) + 1}))"
    full_text = (
        f"concat(IF(continued_role IS NULL, text, {with_header}), {sql_literal(END)})"
    )
    turns = f"""flatten(zip_with(
        regexp_extract_all({full_text}, {message_pattern}, 1),
        regexp_extract_all({full_text}, {message_pattern}, 2),
        (role, body) -> transform(
            split(body, {sql_literal(re.escape(SEPARATOR))}, -1),
            said -> named_struct('role', {role}, 'text', {_unescape("said")}))))"""
    span_text = (
        "array_join(slice(characters, span.start + 1, span.end - span.start), '')"
    )
    target_texts = sql_let(
        f"transform(loss_spans, span -> {_unescape(span_text)})",
        characters="split(text, '')",
    )
    message_count = f"regexp_count(text, {sql_literal(re.escape(START))})"
    column_exprs = {"turns": turns, "messages": message_count, "trained": target_texts}
    return formatted_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


def _split_into_parts(
    df: DataFrame, order_cols: list[str], turns_per_part: int
) -> DataFrame:
    """Split long conversations into parts, adding ``part``, ``parts`` and ``step`` columns.

    ``step`` is 0 for a part's own rows. Boundary rows are also copied to the adjacent part, with
    step 1 for the next part and -1 for the previous one.
    """
    unsplit_df = df.selectExpr("*", "0L AS part", "1L AS parts", "0 AS step")
    hot_keys_df = find_hot_keys(df, ["conversation"], turns_per_part)
    if hot_keys_df.isEmpty():
        return unsplit_df
    ranked_df = rank_within(
        df.join(hot_keys_df, "conversation", "left_semi"), ["conversation"], order_cols
    )
    part_offsets = f"""filter(array(-1, 0, 1), step -> step = 0
        OR step = -1 AND rank_in_group > 1 AND (rank_in_group - 1) % {turns_per_part} = 0
        OR step = 1 AND rank_in_group < group_size AND rank_in_group % {turns_per_part} = 0)"""
    split_df = ranked_df.selectExpr("*", f"explode({part_offsets}) AS step").selectExpr(
        *df.columns,
        f"(rank_in_group - 1) DIV {turns_per_part} + step AS part",
        f"(group_size - 1) DIV {turns_per_part} + 1 AS parts",
        "step",
    )
    return unsplit_df.join(hot_keys_df, "conversation", "left_anti").unionByName(
        split_df
    )


def _render_sql(target_role: str) -> str:
    """Build the SQL expression for the ``text`` and ``loss_spans`` of the sorted ``turns``.

    A turn opens a message unless the previous turn has the same role, and closes it unless the
    next turn does. At part boundaries, those roles come from ``role_before`` and ``role_after``.
    """
    segments = f"""transform(turns, (turn, n) -> named_struct(
        'opening', IF(turn.role <=> coalesce(get(turns, n - 1).role, role_before),
            {sql_literal(SEPARATOR)}, {_message_header_sql("turn.role")}),
        'body', {_escape("turn.text")},
        'closing', IF(turn.role <=> coalesce(get(turns, n + 1).role, role_after),
            '', {sql_literal(END)})))"""
    loss_spans = f"""transform(
        filter(sequence(0, size(turns) - 1), n -> turns[n].role = {sql_literal(target_role)}),
        n -> named_struct(
            'start', ends[n] - length(pieces[n].closing) - length(pieces[n].body),
            'end', ends[n] - length(pieces[n].closing)))"""
    return sql_let(
        f"named_struct('text', array_join(texts, ''), 'loss_spans', {loss_spans})",
        pieces=segments,
        texts="transform(pieces, piece -> concat(piece.opening, piece.body, piece.closing))",
        ends=prefix_scan_sql("transform(texts, piece -> length(piece))", "{} + {}"),
    )


def _message_header_sql(role: str) -> str:
    escaped_role = f"replace({_escape(role)}, {_NEWLINE}, {sql_literal(_BREAK)})"
    return f"concat({sql_literal(START)}, {escaped_role}, {_NEWLINE})"


def _escape(text: str) -> str:
    pattern = sql_literal(r"<(?=\\*+\|)")
    replacement = sql_literal(r"<\\")
    return f"regexp_replace({text}, {pattern}, {replacement})"


def _unescape(text: str) -> str:
    pattern = sql_literal(r"<\\(?=\\*+\|)")
    return f"regexp_replace({text}, {pattern}, '<')"
