"""Repair of damaged conversations by the cheapest edits that give them a valid structure.

A valid conversation is empty, or a system turn at most and then pairs of a
user's and an assistant's turn. Blank and repeated turns must go; turns that
break off cost extra if they stay. The turns of a conversation pass from last to
first, with what the rest costs from each state as the only memory; the choices
made on the way, two bytes a turn, are then read back from first to last.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from tempfile import SpooledTemporaryFile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.group_streams import stream_groups

BLANKS = " \t\n\x0b\f\r"
EDITS = "DIKR"  # delete, insert, keep, change the role: the first of equally cheap ones is taken
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# States by the last turn that stays: none, the system's, the user's, the assistant's.
NONE, SYSTEM, USER, ASSISTANT = range(4)
AFTER_KEEPING = {"s": {NONE: SYSTEM}, "u": {NONE: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
AFTER_NEW = (USER, USER, ASSISTANT, USER)  # the only turn that can be inserted, or a turn be changed to
AT_END = (0, 2 * INSERT, INSERT, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 10**6


@lru_cache(maxsize=None)
def step_back(rest: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], int]:
    """What a turn and the rest cost from each state, less the least of them, and the edits chosen, two bits a state.

    ``rest`` is the same without the turn. A ninth bit tells a system turn.
    """
    must_go, extra = fault in ("blank", "duplicate"), TRUNCATED if fault == "truncated" else 0
    keeping = AFTER_KEEPING.get(initial, {})
    here = []
    for state in range(4):
        kept = NEVER if must_go or state not in keeping else extra + rest[keeping[state]]
        changed = NEVER if must_go else REROLE + extra + rest[AFTER_NEW[state]]
        here.append({"D": DELETE + rest[state], "K": kept, "R": changed})
    direct = [min(costs.values()) for costs in here]
    pair = {USER: min(direct[USER], INSERT + direct[ASSISTANT]), ASSISTANT: min(direct[ASSISTANT], INSERT + direct[USER])}
    for state in range(4):
        here[state]["I"] = INSERT + pair[AFTER_NEW[state]]
    totals = [min(costs.values()) for costs in here]
    chosen = sum(next(i for i, edit in enumerate(EDITS) if costs[edit] == total) << 2 * state
                 for state, (costs, total) in enumerate(zip(here, totals)))
    return tuple(total - min(totals) for total in totals), chosen | (initial == "s") << 8


class Repair:
    """The cheapest edits of one conversation, whose turns come from last to first."""

    BLOCK = 1 << 16

    def __init__(self):
        self.rest, self.choices = AT_END, SpooledTemporaryFile(max_size=1 << 24)

    def add(self, initials: list[str], faults: list[str]) -> None:
        chosen = array("H")
        for initial, fault in zip(initials, faults):
            self.rest, choice = step_back(self.rest, initial, fault)
            chosen.append(choice)
        self.choices.write(chosen.tobytes())

    def read_back(self):
        """The choices, from the first turn's to the last's."""
        end = self.choices.tell()
        while end:
            start = max(end - self.BLOCK, 0)
            self.choices.seek(start)
            yield from reversed(array("H", self.choices.read(end - start)))
            end = start

    def results(self):
        """``step``, ``place`` of the turn (0: none), ``edit`` and the new role."""
        state, step = NONE, 0
        with self.choices:
            for place, choice in enumerate(self.read_back(), start=1):
                edit = "I"
                while edit == "I":
                    edit, step = EDITS[choice >> 2 * state & 3], step + 1
                    if edit in "IR":
                        state = AFTER_NEW[state]
                    elif edit == "K":
                        state = SYSTEM if choice >> 8 else AFTER_NEW[state]
                    yield step, 0 if edit == "I" else place, edit, ROLES[state] if edit in "IR" else ""
        while AT_END[state]:
            state, step = AFTER_NEW[state], step + 1
            yield step, 0, "I", ROLES[state]


def fault_of(text: Column, earlier: Column) -> Column:
    """``blank``, ``duplicate``, ``truncated`` or empty: the first that holds."""
    end = F.rtrim(text, F.lit(BLANKS))
    return (F.when(end == "", "blank").when(earlier > 0, "duplicate")
            .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``place`` in the conversation, from 1, and their ``fault``."""
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = said.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    return placed.withColumn("fault", fault_of(F.col("text"), F.row_number().over(same) - 1))


def repair_conversations(numbered: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, in order: ``conv_id``, ``step``, ``edit``, ``cost``, ``place``, ``role`` and ``text``.

    ``numbered`` is a stored table of ``numbered_turns``. Turns follow each
    other by number, null first, those with equal numbers by role and text; all
    count. A role is known by its first letter; others than s, u and a can't be
    kept. Null roles and texts are empty; turns without a conversation are left
    out. Of equally cheap repairs, the one whose edits are first in the alphabet
    is taken. Leaving out the deleted turns (``edit`` D) gives the repaired
    conversation. ``place`` is 0 for inserted turns, whose text is empty.
    """
    kinds = numbered.select("conv_id", "place", F.left("role", F.lit(1)).alias("initial"), "fault")
    edits = stream_groups(kinds, Repair, [
        ("step", T.LongType()), ("place", T.LongType()), ("edit", T.StringType()), ("new_role", T.StringType())], backwards=True)
    done = edits.join(numbered.select("conv_id", "place", "role", "text", "fault"), ["conv_id", "place"], "left")
    extra = F.when((F.col("edit") != "D") & (F.col("fault") == "truncated"), TRUNCATED).otherwise(0)
    price = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT).when(F.col("edit") == "R", REROLE).otherwise(0)
    return done.select("conv_id", "step", "edit", (price + extra).cast("long").alias("cost"), "place",
                       F.when(F.col("new_role") != "", F.col("new_role")).otherwise(F.col("role")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
