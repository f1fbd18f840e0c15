"""Chat formatting: conversations to training text with a loss mask, by a declarative template.

The template names the markers around each role's turns, the roles whose text
is trained on, and the state machine of allowed turn orders. Control strings
inside a text are escaped so that the output can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.llm.text import let

START, INVALID = "start", "invalid"


@dataclass(frozen=True)
class Turn:
    """Markers before and after a role's text."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Markers by role, and the roles that may follow each state (``start`` or the last role).

    Other roles are written with their name between the two ``named`` markers.
    """

    turns: dict[str, Turn] = field(default_factory=lambda: {
        "system": Turn("<<SYS>>", "<</SYS>>"), "user": Turn("[INST] ", " [/INST]"), "assistant": Turn("<s>", "</s>", loss=True)})
    named: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "</s>")
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def controls(self) -> list[str]:
        marks = [m.strip() for t in self.turns.values() for m in (t.opening, t.closing)]
        return sorted({*marks, *(m.strip() for m in self.named)})

    def escape(self, text: Column) -> Column:
        """Backslashes doubled, and one put after the first character of each control string."""
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for c in self.controls():
            text = F.replace(text, F.lit(c), F.lit(f"{c[0]}\\{c[1:]}"))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def _by_role(self, role: Column, value, other: Column) -> Column:
        out = None
        for name, turn in self.turns.items():
            out = F.when(role == name, F.lit(value(turn))) if out is None else out.when(role == name, F.lit(value(turn)))
        return other if out is None else out.otherwise(other)

    def segments(self, turn: Column) -> Column:
        """Opening, text and closing of a turn, each with its loss flag."""
        role = turn["role"]
        named = F.concat(F.lit(self.named[0]), self.escape(role), F.lit(self.named[1]))
        parts = ((self._by_role(role, lambda t: t.opening, named), F.lit(False)),
                 (self.escape(turn["text"]), self._by_role(role, lambda t: t.loss, F.lit(False))),
                 (self._by_role(role, lambda t: t.closing, F.lit(self.named[2])), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    def first_invalid(self, roles: Column) -> Column:
        """Index of the first turn that the state machine rejects; null if it accepts all."""
        allowed = F.array(*[F.lit(f"{state}\n{role}") for state, next_ in self.follows.items() for role in next_])
        begin = F.struct(F.lit(START).alias("state"), F.lit(0).alias("accepted"))
        end = F.aggregate(roles, begin, lambda s, role: F.when(
            (s["state"] != INVALID) & F.array_contains(allowed, F.concat(s["state"], F.lit("\n"), role)),
            F.struct(role.alias("state"), (s["accepted"] + 1).alias("accepted")))
            .otherwise(F.struct(F.lit(INVALID).alias("state"), s["accepted"].alias("accepted"))))
        return let(end, lambda s: F.when(s["state"] == INVALID, s["accepted"]))

    def read(self, formatted: Column) -> Column:
        """The turns (``role``, ``text``) of a formatted conversation."""
        def quoted(marks) -> str:
            return "|".join(f"\\Q{m}\\E" for m in marks)

        names = f"\\Q{self.named[0]}\\E(?:.*?)\\Q{self.named[1]}\\E"
        pattern = F.lit(f"(?s)({quoted(t.opening for t in self.turns.values())}|{names})(.*?)"
                        f"({quoted(dict.fromkeys([*(t.closing for t in self.turns.values()), self.named[2]]))})")
        inner = F.lit(len(self.named[0]) + 1)

        def role(mark: Column) -> Column:
            out = self.unescape(F.substring(mark, inner, F.length(mark) - len(self.named[0]) - len(self.named[1])))
            for name, turn in self.turns.items():
                out = F.when(mark == turn.opening, F.lit(name)).otherwise(out)
            return out

        return F.zip_with(F.regexp_extract_all(formatted, pattern, F.lit(1)), F.regexp_extract_all(formatted, pattern, F.lit(2)),
                          lambda mark, text: F.struct(role(mark).alias("role"), self.unescape(text).alias("text")))


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, loss flag), ``valid`` and ``first_invalid_turn``.

    Turns are ordered by ``turn``, ties by role and text. A null role or text is
    empty. Conversations in a wrong turn order are formatted all the same and
    marked.
    """
    template = template or Template()
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    bad = template.first_invalid(F.transform("turns", lambda t: t["role"]))
    return (whole.select("conv_id", F.flatten(F.transform("turns", template.segments)).alias("segments"), bad.alias("first_invalid_turn"))
            .withColumn("valid", F.col("first_invalid_turn").isNull()))


def digest_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """What the formatted conversations hold when read back: turns, text under the loss mask, length."""
    template = template or Template()
    out = format_conversations(turns, template).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")
    read = out.select("conv_id", "valid", "first_invalid_turn", template.read(F.col("formatted")).alias("turns"), trained.alias("trained"),
                      F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
        "valid", "first_invalid_turn")
