"""Chat formatting: turns become text segments with loss flags, after a declarative template.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, roles that are trained on, and which role may follow which.

    Every control string starts with `<|`; that pair of characters is escaped inside texts and roles.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    trained: tuple[str, ...] = ("assistant",)
    #: The state machine: from the start ("") or a role to the roles allowed next.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"), "tool": ("assistant",)})


def escape(text: Column) -> Column:
    """Put one more backslash between each `<` and `|` that only backslashes separate."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Return for each conversation its id, `valid_order`, `segments` and `formatted`.

    `segments` holds (`text`, `loss`); only the texts of trained roles have loss. `formatted` is all
    of it together. Turns go by number; where numbers repeat, by role and text. Null roles and texts are empty. A conversation whose roles break the template's order is
    formatted all the same and has `valid_order` false. A null id is a conversation too.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    grouped = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("__turns"))
    steps = F.array(*[F.lit(f"{a}\n{b}") for a, following in template.follows.items() for b in following])
    roles = F.transform("__turns", lambda t: t["role"])
    moves = F.zip_with(F.concat(F.array(F.lit("")), F.slice(roles, 1, F.size(roles) - 1)), roles,
                       lambda a, b: F.concat(a, F.lit("\n"), b))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("__turns", lambda t: F.array(
        segment(F.concat(F.lit(template.turn), escape(t["role"]), F.lit(template.text)), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(*template.trained)),
        segment(F.lit(template.end), F.lit(False)))))
    return (grouped.select(id_col, F.size(F.array_except(moves, steps)).alias("__bad"), segments.alias("segments"))
            .select(id_col, (F.col("__bad") == 0).alias("valid_order"), "segments",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted")))


def read_back(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns, an array of (`role`, `text`), that a formatted conversation was made from."""
    pieces = F.filter(F.split(formatted, f"\\Q{template.end}\\E", -1), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        parts = F.split(F.substring(piece, len(template.turn) + 1, 2_147_483_647), f"\\Q{template.text}\\E", 2)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(pieces, turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
