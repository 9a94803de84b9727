"""Format conversations for supervised fine-tuning using a declarative chat template.

A template defines each role's markers and whether its text contributes to the loss. It also
defines a finite-state machine whose state is the previous turn's role. Each turn is validated
against the state machine and emitted as three segments, each with a loss flag.

Turns are numbered using range partitioning and paginated, so no conversation has to fit in one task.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.common.ranking import range_partitioned_row_number
from wardbook.llm.expressions import bind, text_or_empty

# Initial state of the state machine, before the first turn.
START = None

TURNS_PER_PAGE = 256


@dataclass(frozen=True)
class Role:
    """A role's opening and closing markers, and whether its text contributes to the loss."""

    opening: str
    closing: str
    trained: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template defining the turn format and the allowed role order.

    ``transitions`` lists the roles allowed in each state, and a conversation must end in an
    ``accepting`` state. A role missing from ``roles`` uses the markers of ``other``, around its
    name, ``name_end`` and its text. ``train_on_closing`` also includes a trained turn's closing
    marker in the loss, which teaches the model to stop.
    """

    roles: Mapping[str, Role]
    other: Role
    name_end: str
    transitions: Mapping[str | None, tuple[str, ...]]
    accepting: tuple[str, ...]
    train_on_closing: bool = False

    def __post_init__(self) -> None:
        openings = [role.opening.strip() for role in self.every_role]
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a marker needs two visible characters and may hold no backslash"
            )
        if any(
            sum(marker.count(opening) for marker in self.markers) > 1
            for opening in openings
        ):
            raise ValueError("an opening marker may not occur in any other marker")
        for control, marker in product(self.controls, self.markers):
            split_points = range(1, len(control))
            if any(
                marker.startswith(control[n:]) or marker.endswith(control[:n])
                for n in split_points
            ):
                raise ValueError(f"text next to {marker!r} could spell {control!r}")

    @property
    def every_role(self) -> list[Role]:
        return [*self.roles.values(), self.other]

    @property
    def markers(self) -> list[str]:
        pairs = [(role.opening, role.closing) for role in self.every_role]
        return [self.name_end, *(marker for pair in pairs for marker in pair)]

    @property
    def controls(self) -> list[str]:
        """The control strings that must be escaped in text: the whitespace-stripped markers."""
        return sorted({marker.strip() for marker in self.markers})


BRACKETS = Template(
    roles={
        "system": Role("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": Role("[INST] ", " [/INST]"),
        "assistant": Role("[REPLY] ", "</s>", trained=True),
        "tool": Role("[TOOL] ", " [/TOOL]"),
    },
    other=Role("[ROLE] ", " [/ROLE]"),
    name_end=" [SAYS] ",
    transitions={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    accepting=("assistant",),
)


def segments(turns_df: DataFrame, template: Template = BRACKETS) -> DataFrame:
    """Explode each turn into its opening marker, escaped text and closing marker (``part`` 0 to 2).

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has ``conv_id``, ``page``, the turn's 1-based ``position``, ``part``, ``text``, ``loss``
    and ``fault``. ``fault`` is ``out of turn`` for an invalid transition, ``unfinished`` for a
    final turn that ends in a non-accepting state, and null otherwise.

    Invalid conversations are still formatted. A null role or text is treated as empty, and rows
    with a null ``conv_id`` form one conversation. Null turn numbers sort last, ties are broken by
    role and then text, and duplicate rows are kept.
    """
    role = F.col("role")
    escaped_text = escape(F.col("text"), template)
    fallback_opening = F.concat(
        F.lit(template.other.opening), escape(role, template), F.lit(template.name_end)
    )

    def build_segments(opening: Column, spec: Role) -> Column:
        parts = [
            (opening, False),
            (escaped_text, spec.trained),
            (F.lit(spec.closing), spec.trained and template.train_on_closing),
        ]
        return F.array(
            *(
                F.struct(text.alias("text"), F.lit(loss).alias("loss"))
                for text, loss in parts
            )
        )

    role_cases = (
        F.when(role == name, build_segments(F.lit(spec.opening), spec))
        for name, spec in template.roles.items()
    )
    exploded = F.posexplode(
        F.coalesce(*role_cases, build_segments(fallback_opening, template.other))
    )
    return (
        _validate_turns(turns_df, template)
        .select(
            "conv_id", "page", "position", "fault", exploded.alias("part", "segment")
        )
        .select("conv_id", "page", "position", "part", "segment.*", "fault")
    )


def render(turns_df: DataFrame, template: Template = BRACKETS) -> DataFrame:
    """Concatenate ``segments`` into one row per ``conv_id`` and ``page`` of ``TURNS_PER_PAGE`` turns.

    Each row has the ``formatted`` text, its ``loss_spans`` as 0-based, half-open code point ranges,
    and its turns' sorted ``faults``. Pages are 0-based and concatenate to the full conversation.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("position", "part", "text", "loss"))
    )
    pages_df = (
        segments(turns_df, template)
        .groupBy("conv_id", "page")
        .agg(
            sorted_segments.alias("segments"),
            F.sort_array(F.collect_set("fault")).alias("faults"),
        )
    )

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc.end + F.length(segment.text)
        appended = F.array_append(
            acc.spans, F.struct(acc.end.alias("start"), end.alias("end"))
        )
        spans = F.when(segment.loss, appended).otherwise(acc.spans)
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_value = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return pages_df.select(
        "conv_id",
        "page",
        F.array_join("segments.text", "").alias("formatted"),
        F.aggregate("segments", initial_value, accumulate_spans).spans.alias(
            "loss_spans"
        ),
        "faults",
    )


def escape(text: Column, template: Template = BRACKETS) -> Column:
    """Double each backslash and insert one after the first character of each control string."""
    control_pattern = "|".join(map(re.escape, template.controls))
    return F.regexp_replace(text, rf"(?=\\|{control_pattern}).", r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def read_turns(formatted: Column, template: Template = BRACKETS) -> Column:
    """Parse formatted text back into the ``role`` and ``text`` of each turn."""

    def parse_turn(formatted_turn: Column) -> Column:
        def strip_markers(spec: Role) -> Column:
            length = F.length(formatted_turn) - len(spec.opening) - len(spec.closing)
            return F.substr(formatted_turn, F.lit(len(spec.opening) + 1), length)

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), unescape(text).alias("text"))

        role_cases = (
            F.when(
                formatted_turn.startswith(spec.opening),
                build_turn(F.lit(name), strip_markers(spec)),
            )
            for name, spec in template.roles.items()
        )
        name_and_text = F.split(
            strip_markers(template.other), re.escape(template.name_end)
        )
        return F.coalesce(
            *role_cases,
            bind(name_and_text, lambda parts: build_turn(unescape(parts[0]), parts[1])),
        )

    opening_pattern = "|".join(re.escape(spec.opening) for spec in template.every_role)
    return F.transform(F.split(formatted, f"(?={opening_pattern})"), parse_turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, concatenated and unescaped."""
    substrings = F.transform(
        loss_spans,
        lambda span: F.substr(formatted, span.start + 1, span.end - span.start),
    )
    return unescape(F.array_join(substrings, ""))


def _validate_turns(turns_df: DataFrame, template: Template) -> DataFrame:
    """Number the turns and validate them against the template's state machine.

    Turns at a page boundary are temporarily copied to the adjacent page for ``lag`` and ``lead``.
    """
    normalised_df = turns_df.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty(turns_df).alias("text"),
    )
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    numbered_df = range_partitioned_row_number(
        normalised_df, ["conv_id"], order_by, "position"
    )
    prev_turn_page, turn_page, next_turn_page = (
        F.floor((F.col("position") + n) / TURNS_PER_PAGE) for n in (-2, -1, 0)
    )
    page_window = Window.partitionBy("conv_id", "page").orderBy("position")
    role = F.col("role")
    prev_role = F.lag("role").over(page_window)
    is_allowed = F.lit(False)
    for state, next_roles in template.transitions.items():
        is_allowed |= prev_role.eqNullSafe(state) & role.isin(*next_roles)
    is_unfinished = F.lead("role").over(page_window).isNull() & ~role.isin(
        *template.accepting
    )
    return (
        numbered_df.withColumn(
            "page",
            F.explode(
                F.array_distinct(F.array(prev_turn_page, turn_page, next_turn_page))
            ),
        )
        .filter("page >= 0")
        .withColumn(
            "fault",
            F.when(~is_allowed, "out of turn").when(is_unfinished, "unfinished"),
        )
        .filter(F.col("page") == turn_page)
    )
