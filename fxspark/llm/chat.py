"""Conversations as training text, with a mask of what the model learns to say."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written, and which turns may follow each other.

    ``follows`` is the transition table of a finite-state machine: the state is
    the role of the last turn, ``start`` before the first. Control strings
    begin with ``<|``.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    """Put one more backslash into everything that looks like the start of a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Write every conversation as text segments with loss flags.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Returns one row
    for each ``conv_id`` with ``valid`` (whether the roles follow each other as
    the template allows) and ``segments``, an array of ``text`` and ``loss``
    whose texts joined are the formatted conversation. Only the texts of learned
    roles carry loss, not the control strings around them.

    Turns are ordered by ``turn``, then role, then text; repeated rows are
    repeated turns. A null role or text is empty. Line breaks in a role become
    spaces. Rows with a null ``conv_id`` are one conversation. A conversation is
    one training example, so it must fit in one row.
    """
    allowed = F.array(*[F.lit(f"{a}>{b}") for a, followers in template.follows.items() for b in followers])
    role = F.regexp_replace(F.coalesce(F.col("role").cast("string"), F.lit("")), r"[\r\n]+", " ")
    ordered = turns.select(
        "conv_id",
        F.struct("turn", role.alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).alias("t"),
    )
    gathered = ordered.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    last = F.aggregate(
        "turns",
        F.lit("start"),
        lambda state, t: F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), t["role"])), t["role"]),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.opening), escape(t["role"]), F.lit("\n")), F.lit(False)),
                segment(escape(t["text"]), t["role"].isin(*template.learned)),
                segment(F.lit(template.closing), F.lit(False)),
            ),
        )
    )
    return gathered.select("conv_id", last.isNotNull().alias("valid"), segments.alias("segments"))


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"\Q" + template.closing + r"\E")
    written = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        role_end = F.locate("\n", part)
        start = len(template.opening)
        return F.struct(
            unescape(F.substring(part, F.lit(start + 1), role_end - start - 1)).alias("role"),
            unescape(F.substring(part, role_end + 1, F.length(part))).alias("text"),
        )

    return F.transform(written, turn)


def conversation_digests(formatted: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Digests of formatted conversations, read back from their segments.

    They let two runs or engines be compared without moving the texts: digests
    of all turns and of everything under the loss mask, with sizes.
    """
    read = formatted.select(
        "conv_id",
        "valid",
        F.array_join("segments.text", "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
    ).withColumn("turns", read_turns(F.col("formatted"), template))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
