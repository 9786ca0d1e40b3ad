"""Format conversations for training from a declarative template, using built-in Spark functions.

Each turn consists of a header, text and a footer. A state machine over the roles validates turn
order, and the template defines which roles contribute to the loss. Control strings in the text are
escaped, which prevents turn injection and lets the output be parsed back losslessly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    flatten,
    floor,
    length,
    lit,
    max_by,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
)

from factorloom.operators.skew import SkewAwareGrouping

# Roles missing from the template are labelled with this prefix plus their hex-encoded name.
_UNKNOWN = "?"


class Role(NamedTuple):
    """A state in the role state machine: its label, allowed next roles and flags."""

    label: str
    followed_by: tuple[str, ...]
    opens: bool = False
    closes: bool = False
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``begin``, label, ``separator``, text, ``end`` and a newline.

    Within the text, ``escape``, ``begin`` and ``end`` are replaced by ``escape`` followed by 0, 1
    or 2 respectively. With ``loss_on_end``, turns included in the loss also include their footer,
    so the model learns to stop.
    """

    roles: Mapping[str, Role]
    begin: str = "### "
    separator: str = ": "
    end: str = "</turn>"
    escape: str = "\\"
    loss_on_end: bool = False

    def __post_init__(self) -> None:
        reserved = set(f"{self.escape}012")
        labels = [role.label for role in self.roles.values()]
        if (
            len(self.escape) != 1
            or len(reserved) != 4
            or reserved & set(self.begin + self.end)
        ):
            raise ValueError(
                "the escape is one character; it and 0, 1, 2 occur in no marker"
            )
        if any(self.end.startswith(self.end[i:]) for i in range(1, len(self.end))):
            raise ValueError("the end marker must not overlap itself")
        if not (
            self.begin and self.end and set(self.separator) - set("?0123456789ABCDEF")
        ):
            raise ValueError(
                "the markers and the separator must stand out from the labels"
            )
        forbidden = (self.separator, self.end, _UNKNOWN)
        if len(set(labels)) != len(labels) or any(
            c in label for c in forbidden for label in labels
        ):
            raise ValueError(f"labels must differ and hold none of {forbidden}")

    def escaped(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        for control, code in self._codes():
            text = replace(text, control, code)
        return text

    def unescaped(self, text: Column) -> Column:
        """Reverse :meth:`escaped` to restore the original text."""
        for control, code in reversed(self._codes()):
            text = replace(text, code, control)
        return text

    def allows(self, previous_role: Column, role: Column) -> Column:
        """Return whether ``role`` may follow ``previous_role`` (null for the first turn)."""
        allowed = when(previous_role.isNull(), self.has(role, "opens"))
        for name, state in self.roles.items():
            allowed = allowed.when(previous_role == name, role.isin(*state.followed_by))
        return allowed.otherwise(False)

    def has(self, role: Column, flag: str) -> Column:
        """Return whether ``role`` is in the template and has the given :class:`Role` flag set."""
        return role.isin(
            [name for name, state in self.roles.items() if getattr(state, flag)]
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's header, escaped text and footer, each with its loss flag."""
        known_label = _lookup(
            {name: state.label for name, state in self.roles.items()}, role
        )
        label = coalesce(known_label, concat(lit(_UNKNOWN), F.hex(role)))
        has_loss = self.has(role, "loss")
        parts = [
            (concat(lit(self.begin), label, lit(self.separator)), lit(False)),
            (self.escaped(text), has_loss),
            (lit(f"{self.end}\n"), has_loss & lit(self.loss_on_end)),
        ]
        return array(
            *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""
        role_by_label = {state.label: name for name, state in self.roles.items()}

        def parse_turn(raw_turn: Column) -> Column:
            body = substr(raw_turn, lit(len(self.begin) + 1))
            label = substring_index(body, self.separator, 1)
            unknown_role = unhex(substr(label, lit(2))).cast("string")
            role = coalesce(_lookup(role_by_label, label), unknown_role)
            text = substr(body, length(label) + len(self.separator) + 1)
            return struct(role.alias("role"), self.unescaped(text).alias("text"))

        raw_turns = split(
            formatted, "".join(f"\\x{{{ord(c):x}}}" for c in f"{self.end}\n")
        )
        return transform(
            F.filter(raw_turns, lambda raw_turn: raw_turn != ""), parse_turn
        )

    def _codes(self) -> list[tuple[Column, Column]]:
        controls = (self.escape, self.begin, self.end)
        return [(lit(c), lit(f"{self.escape}{i}")) for i, c in enumerate(controls)]


STANDARD_TEMPLATE = ChatTemplate(
    {
        "system": Role("System", ("user",), opens=True),
        "user": Role("User", ("assistant",), opens=True),
        "assistant": Role("Assistant", ("user", "tool"), closes=True, loss=True),
        "tool": Role("Tool", ("assistant", "tool")),
    }
)


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = STANDARD_TEMPLATE
) -> DataFrame:
    """Format each row of ``conv_id``, ``turn``, ``role`` and ``text`` into one output row.

    Returns ``conv_id``, a 1-based ``position``, ``role``, ``in_order`` (whether the transition from
    the previous role is valid) and ``segments``. Out-of-order turns are flagged, never dropped.
    A conversation too long for one task is distributed across several.

    A null text or role is treated as empty, and text is never truncated. Null ids are grouped into
    one conversation. Turns are sorted by turn number, nulls last, then by role and text; duplicate
    rows count as separate turns. Other columns are ignored, and empty input yields empty output.
    """
    string_cols = (
        coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("role", "text")
    )
    df = turns_df.select("conv_id", "turn", *string_cols)
    order_by = [asc_nulls_last("turn"), "role", "text"]
    grouping = SkewAwareGrouping.measure(df, ["conv_id"])
    df = grouping.with_row_number(df, order_by, "position")
    df = grouping.with_previous(df, ["position"], {"previous": "role"})
    return df.select(
        "conv_id",
        "position",
        "role",
        template.allows(col("previous"), col("role")).alias("in_order"),
        template.segments(col("role"), col("text")).alias("segments"),
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = STANDARD_TEMPLATE,
    page_turns: int | None = 1024,
) -> DataFrame:
    """Aggregate :func:`format_turns` output into training examples of up to ``page_turns`` turns.

    Returns ``conv_id``, a 0-based ``page``, ``segments``, their concatenation as ``text``,
    ``first_error`` (the position of the first out-of-order turn) and ``is_closed`` (whether the
    last role may end a conversation). If ``page_turns`` is None, each conversation becomes a single
    row and must be small enough to fit in one.
    """
    page = (
        floor((col("position") - 1) / page_turns) if page_turns else lit(0).cast("long")
    )
    sorted_turns = sort_array(collect_list(struct("position", "segments")))
    return (
        format_turns(turns_df, template)
        .groupBy("conv_id", page.alias("page"))
        .agg(
            flatten(sorted_turns["segments"]).alias("segments"),
            F.min(when(~col("in_order"), col("position"))).alias("first_error"),
            max_by(template.has(col("role"), "closes"), "position").alias("is_closed"),
        )
        .withColumn("text", array_join("segments.text", ""))
    )


def _lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        create_map(*(lit(x) for kv in mapping.items() for x in kv)), key
    )
