r"""Format conversations for supervised training, using only native Spark expressions.

Consecutive turns with the same role are merged into one message::

    <|im_start|>ROLE\nTEXT<|im_sep|>TEXT<|im_end|>\n

Text is escaped by inserting a backslash after every ``<`` that is followed by ``|`` or a backslash, so it cannot be
mistaken for a marker and the turns can be parsed back losslessly. Roles are URL-encoded, which leaves standard role
names unchanged.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.operators.lookup import Lookup
from closemark.operators.running import sum_before, with_running_aggregates

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
LOSS_ROLES = ("assistant",)
TURNS_PER_PART = 1_024
PART_BYTES = 16 * 1024 * 1024

_TURN_ORDER = ("unnumbered", "turn", "role", "text")


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = LOSS_ROLES,
    turns_per_part: int = TURNS_PER_PART,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Aggregate ``conv_id``, ``turn``, ``role``, ``text`` rows into ``formatted`` conversations with ``loss_spans``.

    Loss spans locate the texts of ``loss_roles`` by a zero-based ``start`` and a ``length``, in UTF-8 bytes to match
    byte-level tokenizers. A conversation within the size limits yields one row with ``part`` 0 and ``is_whole`` true,
    regardless of turn numbering. A larger one is split across tasks into parts of at most ``turns_per_part`` turns
    and ``part_bytes`` of text, not counting the bytes of each part's last turn. Each part is a valid chat, and
    parsing the parts in order reconstructs the conversation.

    A null role or text is treated as empty, and texts are never truncated. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < turns_per_part <= part_bytes:
        raise ValueError(
            "A part needs room for at least one turn, and at least one byte for each."
        )

    def encode_turn(turn: Column) -> Column:
        role = F.url_encode(turn.role).alias("role")
        text = escape(turn.text).alias("text")
        return F.struct(role, text, turn.role.isin(*loss_roles).alias("has_loss"))

    string_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", *string_cols
    )
    parts = _assign_parts(rows, turns_per_part, part_bytes // turns_per_part).groupBy(
        "conv_id", "part", "is_whole"
    )
    collected = parts.agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))), encode_turn
        ).alias("turns")
    )
    merged = collected.withColumn("messages", _group_turns_by_role(F.col("turns")))
    formatted = F.array_join(F.transform("messages", _format_message), "").alias(
        "formatted"
    )
    return merged.select(
        "conv_id",
        "part",
        "is_whole",
        formatted,
        _compute_loss_spans(F.col("turns")).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns, each with a ``role`` and ``text``."""

    def parse_message(header_and_body: Column) -> Column:
        role = F.url_decode(F.substr(header_and_body[0], F.lit(len(START) + 1)))
        texts = F.split(header_and_body[1], re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.array_remove(F.split(formatted, re.escape(END)), "")
    return F.flatten(
        F.transform(
            F.transform(messages, lambda message: F.split(message, "\n", 2)),
            parse_message,
        )
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""

    def slice_spans(data: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: unescape(
                data.substr(span.start + 1, span.length).cast("string")
            ),
        )

    return _evaluate_once(formatted.cast("binary"), slice_spans)


def _assign_parts(rows: DataFrame, turns_per_part: int, min_weight: int) -> DataFrame:
    """Add the ``part`` and ``is_whole`` columns.

    A turn's weight is the greater of its byte length and ``min_weight``, so one limit caps both size and turn count.
    """
    weight = F.greatest(F.octet_length("text"), F.lit(min_weight))
    limit = turns_per_part * min_weight
    weights = rows.groupBy("conv_id").agg(F.sum(weight).alias("weight"))
    oversized = Lookup(weights.filter(F.col("weight") > limit), ["conv_id"])
    single_part_cols = {"part": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    if not oversized.count:
        return rows.withColumns(single_part_cols)
    # The source partition id is only a tiebreaker, so that heavily duplicated rows can be split across tasks.
    split_rows = oversized.matching(rows).withColumn("origin", F.spark_partition_id())
    split_rows = with_running_aggregates(
        split_rows, ["conv_id"], [*_TURN_ORDER, "origin"], earlier=sum_before(weight)
    )
    split_rows = split_rows.selectExpr(
        *rows.columns, f"earlier div {limit} AS part", "false AS is_whole"
    )
    return oversized.missing(rows).withColumns(single_part_cols).unionByName(split_rows)


def _group_turns_by_role(turns: Column) -> Column:
    """Group the sorted turns into arrays of consecutive turns with the same role."""

    def append_run_start(run_starts: Column, i: Column) -> Column:
        return F.when(
            _is_message_start(turns, i), F.concat(run_starts, F.array(i))
        ).otherwise(run_starts)

    def split_into_runs(run_starts: Column) -> Column:
        def slice_run(start: Column, run_index: Column) -> Column:
            return F.slice(
                turns,
                start + 1,
                F.coalesce(F.get(run_starts, run_index + 1), F.size(turns)) - start,
            )

        return F.transform(run_starts, slice_run)

    return F.aggregate(
        _indices(turns), F.array().cast("array<int>"), append_run_start, split_into_runs
    )


def _format_message(message: Column) -> Column:
    return F.concat(
        F.lit(START),
        message[0].role,
        F.lit("\n"),
        F.array_join(message.text, SEPARATOR),
        F.lit(END),
    )


def _compute_loss_spans(turns: Column) -> Column:
    def append_end_offset(ends: Column, i: Column) -> Column:
        header_bytes = len(END) + len(START) + F.octet_length(turns[i].role) + 1
        gap = F.when(_is_message_start(turns, i), header_bytes).otherwise(
            len(SEPARATOR)
        )
        return F.concat(ends, F.array(ends[i] + gap + F.octet_length(turns[i].text)))

    def build_spans(ends: Column) -> Column:
        def build_span(i: Column) -> Column:
            length = F.octet_length(turns[i].text)
            return F.struct(
                (ends[i + 1] - length).alias("start"), length.alias("length")
            )

        return F.transform(
            F.filter(_indices(turns), lambda i: turns[i].has_loss), build_span
        )

    # Start at -len(END) because no end marker precedes the first message.
    return F.aggregate(
        _indices(turns), F.array(F.lit(-len(END))), append_end_offset, build_spans
    )


def _is_message_start(turns: Column, index: Column) -> Column:
    return ~turns[index].role.eqNullSafe(F.get(turns, index - 1).role)


def _indices(turns: Column) -> Column:
    return F.sequence(F.lit(0), F.size(turns) - 1)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would recompute it for every element."""
    return F.transform(F.array(value), func)[0]
