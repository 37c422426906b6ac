"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions.

    <s><|turn|>user<|says|>Hi<|more|>Anyone there?<|done|><|turn|>assistant<|says|>Hello<|done|></s>

Consecutive turns with the same role are merged into one message. A control token inside a text or role is escaped
with a backslash after its first character, as in ``<\\/s>``, even if it already has backslashes there. Nothing else
is modified, so content cannot inject a turn and every turn round-trips exactly.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from fxloom.functions.arrays import let
from fxloom.llm.expressions import running_total, span, substrings
from fxloom.llm.lookups import Narrow
from fxloom.operators.ranking import with_position_within

MAX_TURNS = 2_000


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format's control tokens, additional ``reserved`` tokens to escape, and the roles to train on."""

    begin: str = "<s>"
    end: str = "</s>"
    before_role: str = "<|turn|>"
    after_role: str = "<|says|>"
    between_turns: str = "<|more|>"
    after_message: str = "<|done|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        tokens = self._controls
        first_chars = {token[:1] for token in tokens}
        for token in tokens:
            prefix_conflicts = sum(other.startswith(token) for other in tokens) - 1
            if (
                len(token) < 2
                or "\\" in token
                or first_chars & set(token[1:])
                or prefix_conflicts
            ):
                raise ValueError(
                    f"{token!r} could be confused with another control string or with an escaped one"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        delimiters = (
            self.before_role,
            self.after_role,
            self.between_turns,
            self.after_message,
        )
        return (self.begin, self.end, *delimiters, *self.reserved)

    @property
    def _opener(self) -> str:
        """Regex matching the first character of a control token, whether or not it is escaped."""
        return "|".join(
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self._controls
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, f"({self._opener})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._opener})\\", "$1")

    def render(
        self,
        turns: Column,
        open_role: Column | None = None,
        is_last: Column | bool = True,
    ) -> Column:
        """Render an ordered array of (``role``, ``text``) turns as a struct of ``text`` and ``loss_spans``.

        Each turn in ``trained_roles`` gets a span over its text, in zero-based, end-exclusive code point offsets.

        A conversation can be rendered in fragments and concatenated. ``open_role`` is then the role of the previous
        turn, or null for the first fragment. A fragment leaves its last message open unless ``is_last`` is true.
        """
        open_role, is_last = lit(open_role).cast("string"), lit(is_last)

        def to_segment(turn: Column, previous_role: Column) -> Column:
            prefix = when(previous_role.isNull(), self.begin).otherwise(
                self.after_message
            )
            header = concat(
                prefix,
                lit(self.before_role),
                self.escape(turn["role"]),
                lit(self.after_role),
            )
            return struct(
                when(turn["role"] == previous_role, self.between_turns)
                .otherwise(header)
                .alias("before"),
                self.escape(turn["text"]).alias("text"),
                turn["role"].isin(*self.trained_roles).alias("trained"),
            )

        def to_segments(turns: Column) -> Column:
            return transform(
                turns,
                lambda t, i: to_segment(
                    t, coalesce(get(turns, i - 1)["role"], open_role)
                ),
            )

        def assemble(segments: Column) -> Column:
            rendered = transform(
                segments, lambda segment: concat(segment["before"], segment["text"])
            )
            end_offsets = running_total(transform(rendered, lambda text: length(text)))

            def build_loss_span(segment: Column, end: Column) -> Column:
                return when(
                    segment["trained"], span(end - length(segment["text"]), end)
                )

            is_empty = open_role.isNull() & (size(segments) == 0)
            suffix = when(is_empty, self.begin + self.end).otherwise(
                self.after_message + self.end
            )
            return struct(
                concat(
                    array_join(rendered, ""), when(is_last, suffix).otherwise("")
                ).alias("text"),
                array_compact(zip_with(segments, end_offsets, build_loss_span)).alias(
                    "loss_spans"
                ),
            )

        return let(let(turns, to_segments), assemble)

    def parse(self, formatted: Column | str, open_role: Column | None = None) -> Column:
        """Parse formatted text, or a fragment following ``open_role``, into an array of (``role``, ``text``) turns."""

        def parse_message(message: Column, index: Column) -> Column:
            # Content before the first header can only be a continuation of the open message.
            is_continuation = index == 0
            header_role = self.unescape(substring_index(message, self.after_role, 1))
            role = when(is_continuation, lit(open_role)).otherwise(header_role)
            body = substring_index(
                substring_index(message, self.after_message, 1), self.after_role, -1
            )
            texts = F.filter(
                split(body, re.escape(self.between_turns)),
                lambda _, i: ~is_continuation | (i > 0),
            )
            return transform(
                texts,
                lambda text: struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        return flatten(
            transform(split(formatted, re.escape(self.before_role)), parse_message)
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by each loss span."""
        return transform(substrings(formatted, loss_spans), self.unescape)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``text`` and ``loss_spans`` per conversation.

    A conversation longer than ``max_turns`` is never collected into a single row. It is split into ``n_parts``
    fragments with a zero-based ``part`` index, whose concatenation does not depend on ``max_turns``. Spans are
    relative to their fragment, and ``open_role`` is the role of the turn preceding it.

    Duplicate rows are kept as separate turns. Null turn numbers sort last, ties are broken by role and text, and a
    null role or text is treated as empty. Rows with a null ``conv_id`` are dropped.
    """
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turns = turns.select(
        "conv_id", isnull("turn").alias("unnumbered"), "turn", *filled_cols
    ).dropna(subset="conv_id")
    sort_cols = ["unnumbered", "turn", "role", "text"]
    part_counts = turns.groupBy("conv_id").agg(
        ceil(count("*") / max_turns).alias("n_parts")
    )
    long_convs = Narrow.store(part_counts.filter("n_parts > 1"))
    parts = turns.withColumns(
        {"part": lit(0).cast("bigint"), "n_parts": lit(1).cast("bigint")}
    )
    parts = parts.withColumn("carried", lit(False))
    if long_convs.n_rows:
        numbered = with_position_within(
            turns.join(long_convs.lookup, "conv_id"), ["conv_id"], sort_cols, "position"
        )
        # Copy the last turn of each part into the next part to provide its open_role.
        carry_flags = when(
            col("position") % max_turns == 0, lit([False, True])
        ).otherwise(lit([False]))
        part = expr(f"(position - 1) div {max_turns} + int(carried)")
        split_turns = numbered.withColumn("carried", explode(carry_flags)).withColumn(
            "part", part
        )
        split_turns = split_turns.filter("part < n_parts").drop("position")
        parts = parts.join(long_convs.lookup, "conv_id", "left_anti").unionByName(
            split_turns
        )
    sorted_turns = sort_array(
        collect_list(when(~col("carried"), struct(sort_cols)))
    ).alias("turns")
    open_role = F.max(when(col("carried"), col("role"))).alias("open_role")
    grouped = parts.groupBy("conv_id", "part", "n_parts").agg(sorted_turns, open_role)
    rendered = template.render(
        col("turns"), col("open_role"), expr("part = n_parts - 1")
    )
    return grouped.withColumn("rendered", rendered).select(
        "conv_id", "part", "n_parts", "rendered.*", "open_role"
    )
