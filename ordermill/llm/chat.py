"""Format chat turns as text segments with loss flags, and validate their order.

A template defines the turn markers, the roles whose text is trained on, and a finite-state machine
over roles. The state is the previous turn's role, so validating a turn needs only its predecessor
and even a very long conversation can be formatted in parallel across tasks.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.frames import materialize, text_or_empty
from ordermill.operators.skew import BROADCAST_LIMIT_BYTES, lookup_join

TURNS_PER_BLOCK = 1_024

_TURN_ORDER = ("unnumbered", "turn", "role")


@dataclass(frozen=True)
class TurnOrder:
    """The roles that may ``open`` a conversation, ``follow`` each role, and ``close`` it."""

    open: tuple[str, ...] = ("system", "user")
    follow: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("tool", "assistant"),
        }
    )
    close: tuple[str, ...] = ("assistant",)

    def allows(self, previous_role: Column, role: Column) -> Column:
        """Check whether ``role`` may follow ``previous_role``, where null is the start state."""
        allowed = F.when(previous_role.isNull(), role.isin(*self.open))
        for state, next_roles in self.follow.items():
            allowed = allowed.when(previous_role == state, role.isin(*next_roles))
        return allowed.otherwise(False)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    The markers and ``reserved`` strings, stripped of surrounding whitespace, are control strings.
    Within a role or text, each is escaped with a backslash after its first character, and existing
    backslashes are doubled. This prevents turn injection and is reversible.
    """

    opening: str = "<turn>"
    separator: str = "<text>\n"
    closing: str = "</turn>\n"
    reserved: tuple[str, ...] = ()
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False
    order: TurnOrder = field(default_factory=TurnOrder)

    def __post_init__(self) -> None:
        for control in self.controls:
            overlaps_itself = any(
                control.endswith(control[:n]) for n in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps_itself:
                raise ValueError(
                    f"Control string {control!r} must have two characters or more and no"
                    " backslash, and must not end as it begins"
                )

    @property
    def controls(self) -> list[str]:
        """The control strings, which never appear in escaped text."""
        markers = self.opening, self.separator, self.closing, *self.reserved
        return [marker.strip() for marker in markers]

    def escape(self, text: Column) -> Column:
        """Reversibly escape the control strings and backslashes in ``text``."""
        patterns = (
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def read_turns(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation, in arbitrary chunks, into ``(role, text)`` pairs."""
        buffer = ""
        for chunk in chunks:
            *turns, buffer = (buffer + chunk).split(self.closing)
            for turn in turns:
                role, separator, text = turn.removeprefix(self.opening).partition(
                    self.separator
                )
                if not (separator and turn.startswith(self.opening)):
                    raise ValueError("The text was not formatted with this template")
                yield self.unescape(role), self.unescape(text)
        if buffer:
            raise ValueError("The text ends inside a turn")


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_block: int = TURNS_PER_BLOCK,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Apply the chat template to each row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per turn with ``conv_id``, a zero-based ``position``, ``role``, ``segments``
    (structs of ``text`` and ``loss``) and two validation flags: ``in_order``, and ``may_close`` if
    the conversation can end here. Out-of-order turns are flagged but still formatted. Other input
    columns are ignored.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, and ties are broken by role and then text. Duplicate rows are kept.

    Texts are shuffled once, in blocks of turn numbers, or not at all if already partitioned by
    ``conv_id``. The block start states are broadcast if they total at most ``broadcast_limit``
    bytes, and use a regular join otherwise.
    """
    normalized = turns.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / turns_per_block), F.lit(2**63 - 1)).alias(
            "block"
        ),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(*_TURN_ORDER, "text")
    indexed = normalized.select(
        "*",
        _block_join_key(),
        (F.row_number().over(block_window) - 1).alias("place"),
        F.lag("role").over(block_window).alias("previous"),
    )
    states = _compute_block_start_states(normalized)
    keys = normalized.select(_block_join_key())
    joined = lookup_join(indexed, states, "block_name", broadcast_limit, keys_from=keys)

    role = F.col("role")
    is_trained_role = role.isin(*template.trained_roles)
    header = F.concat(
        F.lit(template.opening), template.escape(role), F.lit(template.separator)
    )
    segments = (
        (header, F.lit(False)),
        (template.escape(F.col("text")), is_trained_role),
        (F.lit(template.closing), is_trained_role & F.lit(template.train_on_closing)),
    )
    segment_structs = (
        F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments
    )
    return joined.select(
        "conv_id",
        (F.zeroifnull("turns_before") + F.col("place")).alias("position"),
        role,
        F.array(*segment_structs).alias("segments"),
        template.order.allows(F.coalesce("previous", "role_before"), role).alias(
            "in_order"
        ),
        role.isin(*template.order.close).alias("may_close"),
    )


def validate_conversations(formatted_turns: DataFrame) -> DataFrame:
    """Return ``n_turns``, ``first_misplaced`` and ``accepted`` for each ``conv_id``.

    Expects the output of ``format_turns``. A conversation is accepted if all its turns are in order
    and the last one has a valid closing role.
    """
    return formatted_turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.min(F.when(~F.col("in_order"), F.col("position"))).alias("first_misplaced"),
        (F.every("in_order") & F.max_by("may_close", "position")).alias("accepted"),
    )


def _block_join_key() -> Column:
    """Build a non-null join key from ``block`` and ``conv_id``."""
    return F.concat_ws(":", "block", F.col("conv_id").cast("string")).alias(
        "block_name"
    )


def _compute_block_start_states(turns: DataFrame) -> DataFrame:
    """Return the preceding turn count and role for each block except a conversation's first."""
    blocks = turns.groupBy("conv_id", "block").agg(
        F.count("*").alias("turns"),
        F.max(F.struct(*_TURN_ORDER))["role"].alias("last_role"),
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("block")
    states = blocks.select(
        _block_join_key(),
        (F.sum("turns").over(conversation_window) - F.col("turns")).alias(
            "turns_before"
        ),
        F.lag("last_role").over(conversation_window).alias("role_before"),
    )
    return materialize(states.filter("turns_before > 0"))
