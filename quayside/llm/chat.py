"""Deduplicate cumulative chat log snapshots and format them as training text, using only DataFrame operations.

A service that logs the whole history with every request stores a conversation many times, each copy a prefix
of the next. A rolling hash over the turns identifies every prefix. An anti-join removes conversations whose full
hash matches a proper prefix of another, and only the remaining (maximal) conversations are rendered.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    length,
    lit,
    md5,
    replace,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from quayside.functions.arithmetic import null_to_zero
from quayside.llm.columns import null_to_empty
from quayside.operators.ordering import with_row_numbers, with_running_totals
from quayside.workspace import shuffle_cleanup, stage_as_parquet

UNKNOWN_ROLE = "unknown"

# The 128-bit rolling hash uses four running sums of 32-bit terms, which leaves ample headroom against long overflow.
_HASH_LANE_COLUMNS = ("lane_0", "lane_1", "lane_2", "lane_3")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering a turn, and the control markers that must be escaped in messages."""

    before_role: str
    after_role: str
    after_text: str
    markers: tuple[str, ...] = ()

    def defused(self, text: Column) -> Column:
        """Escape control markers by inserting a zero-width space, so that a message cannot inject a fake turn."""
        return reduce(
            lambda acc, marker: replace(
                acc, lit(marker), lit(f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}")
            ),
            self.markers,
            text,
        )


CHATML = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", markers=("<|im_start|>", "<|im_end|>")
)
PLAIN = ChatTemplate("", ": ", "\n\n")


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    """Select the four required columns and fill nulls in ``role`` and ``text``."""
    role = coalesce("role", lit(UNKNOWN_ROLE)).alias("role")
    return turns_df.select("conv_id", "turn", role, null_to_empty("text").alias("text"))


def _turn_digest(role: Column, text: Column) -> Column:
    return unhex(md5(concat_ws(":", length(role), role, text))).alias("digest")


def _turn_key() -> Column:
    """Build a non-null join key that is shared only by duplicate rows."""
    return struct("conv_id", "turn", _turn_digest(col("role"), col("text"))).alias(
        "turn_key"
    )


def compute_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Compute each distinct turn's 1-based ``position`` and the conversation hashes ``before`` and ``through`` it.

    Turn numbers are used only for ordering. Long conversations are split into ranges and summed across tasks.
    """
    distinct_df = (
        _normalize_turns(turns_df).select(_turn_key()).select("turn_key.*").distinct()
    )
    numbered_df = with_row_numbers(
        distinct_df, [asc_nulls_last("turn"), "digest"], by=["conv_id"]
    )
    hash_terms = {
        lane: shiftright(xxhash64(lit(lane), "position", "digest"), 32)
        for lane in _HASH_LANE_COLUMNS
    }
    return with_running_totals(
        numbered_df, ["position"], hash_terms, by=["conv_id"]
    ).select(
        struct("conv_id", "turn", "digest").alias("turn_key"),
        "position",
        col("group_size").alias("n_turns"),
        array(
            *[col(f"running_{lane}") - term for lane, term in hash_terms.items()]
        ).alias("before"),
        array(*[col(f"running_{lane}") for lane in hash_terms]).alias("through"),
    )


def find_maximal_conversations(hashes_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that are not a proper prefix of another.

    Takes the output of ``compute_prefix_hashes``. Identical conversations are deduplicated, keeping the smallest id.
    """
    # Reduce both sides to one row per hash before joining, so common greetings or duplicate chats cannot skew the join.
    # Including the length in the join key stops the optimizer from pushing the join below that aggregation.
    prefix_df = hashes_df.select(
        col("before").alias("through"), (col("position") - 1).alias("n_turns")
    ).distinct()
    return (
        hashes_df.filter(col("position") == col("n_turns"))
        .groupBy("through")
        .agg(
            F.min("turn_key.conv_id").alias("conv_id"),
            F.max("n_turns").alias("n_turns"),
            count("*").alias("n_copies"),
        )
        .join(prefix_df, ["through", "n_turns"], "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def _render_turns(turns: Column, template: ChatTemplate, trained_role: str) -> Column:
    """Render each turn as a ``header``, ``body`` and ``trained`` flag, sorted as in ``compute_prefix_hashes``."""

    def render_turn(turn: Column) -> Column:
        role, text = turn["role"], turn["text"]
        return struct(
            turn["turn"].isNull().alias("is_unnumbered"),
            turn["turn"].alias("turn"),
            _turn_digest(role, text),
            concat(
                lit(template.before_role),
                template.defused(role),
                lit(template.after_role),
            ).alias("header"),
            concat(template.defused(text), lit(template.after_text)).alias("body"),
            (role == trained_role).alias("trained"),
        )

    return sort_array(transform(turns, render_turn))


def _compute_loss_spans(rendered_turns: Column) -> Column:
    """Compute the character span of each ``trained`` turn's body within the concatenated ``rendered_turns``."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["header"])
        end = start + length(turn["body"])
        updated_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["trained"], updated_spans).otherwise(acc["spans"])
        return struct(end.alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return aggregate(rendered_turns, initial, accumulate_spans)["spans"]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render maximal conversations as ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``loss_spans``.

    ``loss_spans`` are the end-exclusive code point ranges of the ``trained_role`` messages, including end markers.
    Each conversation produces one row (part 0) unless it exceeds ``turns_per_part`` turns, in which case it is split
    into parts that concatenate in order to the full text. ``n_turns`` is the total across all parts.

    Duplicate rows are counted once. Distinct rows with the same turn number are all kept, ordered by content hash,
    and null turn numbers sort last. Null text is treated as empty and a null role as ``unknown``. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    """

    def get_part_index(position_col: str) -> Column:
        return floor((col(position_col) - 1) / turns_per_part).alias("part")

    with shuffle_cleanup(turns_df.sparkSession):
        hashes_df = stage_as_parquet(compute_prefix_hashes(turns_df), "turn-prefixes")
    # Few turns overflow part 0. Staging gives Spark their size, so it can broadcast them and avoid shuffling the text.
    overflow_df = stage_as_parquet(
        hashes_df.select("turn_key", get_part_index("position")).filter(
            col("part") > 0
        ),
        "later-parts",
    )

    part_key = struct("conv_id", null_to_zero("part").alias("part")).alias("part_key")
    maximal_parts_df = (
        find_maximal_conversations(hashes_df)
        .withColumn("part", explode(sequence(lit(0), get_part_index("n_turns"))))
        .select(part_key, "n_turns", "n_copies")
    )
    return (
        _normalize_turns(turns_df)
        .select("*", _turn_key())
        .join(overflow_df, "turn_key", "left")
        .groupBy(part_key)
        .agg(collect_set(struct("turn", "role", "text")).alias("said"))
        .join(maximal_parts_df, "part_key")
        .withColumn("written", _render_turns(col("said"), template, trained_role))
        .select(
            "part_key.*",
            "n_turns",
            "n_copies",
            array_join(
                transform("written", lambda turn: concat(turn["header"], turn["body"])),
                "",
            ).alias("text"),
            _compute_loss_spans(col("written")).alias("loss_spans"),
        )
    )
