"""Chat formatting: turns to one training text with a loss flag per segment.

A declarative template says how a turn is written, which roles are learnt and
which role may follow which.  A finite-state machine over the roles checks the
turn order; the text is emitted as segments, each marked as learnt or not.

Control strings open with ``<|``.  Where a message holds ``<|`` itself, a
backslash is put in between (and one more where backslashes already stand
there), so that a message can never end its own turn and every text can be
read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, learnt and ordered.

    A turn is ``turn_open``, the role, a line feed, the text, ``turn_close``.
    ``transitions`` maps a state to the roles allowed next; the state after a
    turn is its role.  ``final`` lists the states in which a conversation may end.
    """

    turn_open: str = "<|im_start|>"
    turn_close: str = "<|im_end|>\n"
    learnt_roles: tuple[str, ...] = ("assistant",)
    start: str = "(start)"
    final: tuple[str, ...] = ("assistant",)
    transitions: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "(start)": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    })

    def __post_init__(self) -> None:
        if not (self.turn_open.startswith("<|") and self.turn_close.startswith("<|")):
            raise ValueError("control strings must open with '<|', which messages cannot contain")


CHATML = ChatTemplate()


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    # A role must stay on its line: backslash becomes \s, line feed becomes \n.
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def _state_after(roles: Column, template: ChatTemplate) -> Column:
    """The machine's state after all roles; null once a role was not allowed."""
    allowed = F.array(*[F.lit(f"{state}\n{role}") for state, nexts in template.transitions.items()
                        for role in nexts])
    return F.aggregate(roles, F.lit(template.start), lambda state, role: F.when(
        F.array_contains(allowed, F.concat(state, F.lit("\n"), role)), role))


def format_chat(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid``, ``segments``, ``formatted``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  ``segments`` holds (text, loss) in order and ``formatted`` is
    their concatenation.  Every conversation is formatted; ``valid`` is false if
    the turn order breaks the template.  A null text or role counts as empty,
    a null ``turn`` comes first, equal turn numbers are ordered by role and text,
    repeated rows stay, and rows with a null ``conv_id`` form one conversation.

    A conversation becomes one training text, so its turns meet in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def emit(t: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(template.turn_open), _escape_role(t["role"]), F.lit("\n")), F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.learnt_roles)),
            segment(F.lit(template.turn_close), F.lit(False)))

    end = _state_after(F.transform("turns", lambda t: t["role"]), template)
    return (grouped
            .select("conv_id", F.coalesce(end.isin(*template.final), F.lit(False)).alias("valid"),
                    F.flatten(F.transform("turns", emit)).alias("segments"))
            .select("conv_id", "valid", "segments",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted")))


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The (role, text) turns of a formatted conversation, exactly as they were given."""
    pieces = F.split(formatted, r"\Q" + template.turn_close + r"\E")
    start = len(template.turn_open)

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substring(piece, start + 1, 2**31 - 1), "\n", 1)
        text = F.substring(piece, F.length(role) + start + 2, F.length(piece))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Per conversation, sizes and SHA-256 digests read back from the formatted text.

    They let a training run prove that no message was lost, altered or learnt
    by mistake: ``turns_sha256`` covers role, line feed, text, line feed of each
    turn, ``loss_sha256`` the text under the loss mask.
    """
    read = format_chat(turns, template).select(
        "conv_id", "valid", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("turns"), learnt_text(F.col("segments")).alias("learnt"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                 F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars", "valid")
