"""Repairing the turn structure of chat conversations at least cost.

A sound conversation is an optional system turn and then user and assistant
turns in pairs, each with a text of its own.  Faults are blank turns, turns
said before in the same conversation, texts that stop before the end of a
sentence, and roles out of order.  Blank and repeated turns are deleted; any
other turn is kept, given another role or deleted, and empty turns may be
inserted.  Of the cheapest repairs, the one whose audit comes first counts.

The audit spells a repair in the order of the turns: D deleted, I inserted,
K kept, R given another role.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)

RETYPE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# Where a conversation stands: nothing yet, after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLE = {SYSTEM: b"system", USER: b"user", ASSISTANT: b"assistant"}

# Audit letters as digits in their own order; 0 pads a turn's letters at their end.
DIGIT = {"": 0, "D": 1, "I": 2, "K": 3, "R": 4}
SPELL = {ord(str(value)): letter or None for letter, value in DIGIT.items()}
DIGIT_BITS = 3
TURN_BITS = 2 * DIGIT_BITS
# Turns whose letters one integer holds; longer conversations go on from the order reached.
BLOCK = 64
RANK_AT = BLOCK * TURN_BITS
COST_AT = RANK_AT + DIGIT_BITS


def _digits(letters: str) -> int:
    first, second = letters[:1], letters[1:]
    return (DIGIT[first] << DIGIT_BITS) + DIGIT[second]


def _edits(initial: str, fault: str) -> list[tuple[int, int, int, str]]:
    """What may be done to a turn: state before, state after, cost and letters.

    One insertion before a turn is enough: two lead back to where they began.
    """
    edits = []
    for before in range(4):
        for inserted in ("", "I"):
            state, cost = before, 0
            if inserted:
                state, cost = (ASSISTANT if before == USER else USER), INSERT_COST
            edits.append((before, state, cost + DELETE_COST, inserted + "D"))
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED_COST if fault == "truncated" else 0
            if (state, initial) in NEXT:
                edits.append((before, NEXT[state, initial], cost, inserted + "K"))
            edits.append((before, ASSISTANT if state == USER else USER, cost + RETYPE_COST, inserted + "R"))
    return edits


FAULTS = ("", "blank", "duplicate", "truncated")
# Every edit's whole weight, by role initial, fault and place in the block.
WEIGHTS = {
    (initial, fault): [
        [
            (before, after, (cost << COST_AT) + (_digits(letters) << (BLOCK - 1 - place) * TURN_BITS), letters)
            for before, after, cost, letters in _edits(initial, fault)
        ]
        for place in range(BLOCK)
    ]
    for initial in ("s", "u", "a", "")
    for fault in FAULTS
}


class Repair:
    """The cheapest repair of one conversation, found turn by turn.

    For each state it keeps one integer: the cost in the high digits, the
    audit's letters in fixed places of the low ones.  The least integer is the
    cheapest repair, and among equals the one whose audit comes first.  When a
    block's places are used up, the states' order among themselves takes the
    letters' place, so integers stay short in conversations of any length.  A
    running digest per state covers the repaired text, so no text is kept.
    """

    def __init__(self):
        self.best = {START: 0}
        self.digests = {START: hashlib.sha256()}
        self.letters = {START: None}
        self.origins = [START]
        self.place = 0

    def _settle(self) -> None:
        """Replace the letters of the finished block by the order that they give."""
        low = (1 << COST_AT) - 1
        order = sorted(self.best, key=lambda state: self.best[state] & low)
        letters, best = {}, {}
        for rank, state in enumerate(order):
            cost, digits = self.best[state] >> COST_AT, self.best[state] & low
            origin, digits = digits >> RANK_AT, digits & ((1 << RANK_AT) - 1)
            letters[state] = self.letters[self.origins[origin]], f"{digits:0{2 * BLOCK}o}".translate(SPELL)
            best[state] = (cost << COST_AT) + (rank << RANK_AT)
        self.best, self.origins = best, order
        self.letters = letters
        self.place = 0

    def add(self, initial: str, fault: str, role: bytes, text: bytes) -> None:
        if self.place == BLOCK:
            self._settle()
        found = {}
        for before, after, weight, letters in WEIGHTS[initial if initial in ("s", "u", "a") else "", fault][self.place]:
            if before in self.best:
                value = self.best[before] + weight
                if after not in found or value < found[after][0]:
                    found[after] = value, before, letters
        digests = {}
        for after, (_, before, letters) in found.items():
            digest, state = self.digests[before], before
            if letters[0] == "I":
                state = ASSISTANT if before == USER else USER
                digest = self._with_turn(digest, before, ROLE[state], b"")
            if letters[-1] != "D":
                digest = self._with_turn(digest, state, role if letters[-1] == "K" else ROLE[after], text)
            digests[after] = digest
        self.best = {after: value for after, (value, _, _) in found.items()}
        self.digests = digests
        self.place += 1

    @staticmethod
    def _with_turn(digest, before: int, role: bytes, text: bytes):
        digest = digest.copy()
        digest.update((b"" if before == START else b"\n") + role + b":")
        digest.update(text)
        return digest

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and digest of the repaired conversation, an assistant turn added where it ends on a user's."""
        if self.place:
            self._settle()
        ends = []
        for state, value in self.best.items():
            if state == USER:
                digest = self._with_turn(self.digests[state], state, ROLE[ASSISTANT], b"")
                ends.append((value + (INSERT_COST << COST_AT), state, "I", digest))
            elif state != SYSTEM:
                ends.append((value, state, "", self.digests[state]))
        value, state, last, digest = min(ends, key=lambda end: end[0])
        parts, node = [last], self.letters[state]
        while node:
            parts.append(node[1])
            node = node[0]
        return value >> COST_AT, "".join(reversed(parts)), digest.hexdigest()


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from turns that arrive in order."""
    names = [field.split()[0] for field in RESULT.split(", ")]
    current, repair, counts, turns, before = None, None, None, None, None

    def finished():
        cost, audit, digest = repair.result()
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return (current, gaps, counts["blank"], counts["duplicate"], counts["truncated"], counts["illegal"], cost, audit, digest)

    for batch in batches:
        rows = []
        columns = [batch.column(c) for c in ("conversation", "turn", "role", "text", "fault")]
        texts = columns[3].cast(pa.large_binary())
        ids, numbers, roles, faults = (columns[k].to_pylist() for k in (0, 1, 2, 4))
        for i, conversation in enumerate(ids):
            if repair is None or conversation != current:
                if repair is not None:
                    rows.append(finished())
                current, repair, turns, before = conversation, Repair(), None, None
                counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", ""), 0)
            number, role, fault = numbers[i], roles[i], faults[i]
            counts[fault] += 1
            initial = role[:1]
            if before is not None and before + initial not in ("su", "ua", "au"):
                counts["illegal"] += 1
            before = initial
            if number is not None:
                turns = (number, number, 1) if turns is None else (turns[0], number, turns[2] + (number != turns[1]))
            repair.add(initial, fault, role.encode(), texts[i].as_py())
        yield _batch(rows, names, batch.schema.field("conversation").type)
    if repair is not None:
        yield _batch([finished()], names, batch.schema.field("conversation").type)


def _batch(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type] + [pa.string() if n in ("audit", "repaired_sha256") else pa.int64() for n in names]
    columns = list(zip(*rows)) if rows else [[]] * len(types)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["conversation", *names])


def turn_fault(first: Column) -> Column:
    """A turn's first fault: blank, duplicate, truncated or none (an empty text)."""
    spoken = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r"))
    return (
        F.when(spoken == "", "blank")
        .when(~first, "duplicate")
        .when(~F.substring(spoken, -1, 1).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )


def _ordered_turns(turns: DataFrame, conversation: str) -> DataFrame:
    """Turns with their faults, each conversation whole and in order within one partition."""
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conversation")
    said = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("fault", turn_fault(F.row_number().over(said) == 1))
    return rows.sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "role", "text")


def audit_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` has the columns ``conversation`` names, ``turn``, ``role`` and
    ``text``; others are ignored.  Turns are taken by number, those without
    one first, and equal numbers by role, then text.  A NULL role or text
    counts as one space, and NULL is a conversation of its own.  An empty
    table gives no rows.

    ``gaps`` counts the turn numbers missing between first and last,
    ``illegal`` the neighbouring turns whose roles do not follow each other,
    ``blank``, ``duplicate`` and ``truncated`` the turns by their first fault.
    ``cost`` and ``audit`` tell the repair, ``repaired_sha256`` is the digest
    of the repaired ``role:text`` lines.

    Turns are read in a stream, one at a time, so long conversations need no
    more memory than short ones.  A digest has to be taken in order: that is
    why one task reads a whole conversation.
    """
    rows = _ordered_turns(turns, conversation)
    id_type = turns.schema[conversation].dataType.simpleString()
    audited = rows.mapInArrow(_audited, f"conversation {id_type}, {RESULT}")
    return audited.withColumnRenamed("conversation", conversation)


def repair_conversations(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The turns of every repaired conversation: its id, ``position`` from 0, ``role``, ``text`` and ``edit``.

    Deleted turns are gone, inserted ones have an empty text.  Conversations
    of which nothing is left have no rows.
    """
    in_order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = _ordered_turns(turns, conversation).withColumn("place", F.row_number().over(in_order) - 1)
    audits = audit_conversations(turns, conversation).select(
        F.col(conversation).alias("of"),
        F.posexplode(F.regexp_extract_all("audit", F.lit("I*[DKR]|I$"), 0)).alias("at", "letters"),
    )
    joined = audits.join(rows, F.col("of").eqNullSafe(F.col("conversation")) & (F.col("at") == F.col("place")), "left")
    edits = joined.select(
        "of", "at", "role", "text", F.posexplode(F.split("letters", "(?<=.)(?=.)")).alias("step", "edit")
    ).where("edit <> 'D'")
    so_far = Window.partitionBy("of").orderBy("at", "step")
    edits = edits.withColumn("position", F.row_number().over(so_far) - 1)
    # After an optional system turn, users and assistants speak in turns.
    led = F.max(((F.col("edit") == "K") & F.col("role").startswith("s")).cast("int")).over(so_far)
    speaker = F.when((F.col("position") - led) % 2 == 0, "user").otherwise("assistant")
    return edits.select(
        F.col("of").alias(conversation), "position",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(speaker).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"), "edit",
    )
