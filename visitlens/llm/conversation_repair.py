"""Cheapest repair of conversations whose turns are lost, blank, doubled, cut short or given to the wrong role.

A sound conversation is empty or goes ``system? (user assistant)+``. Turns may be kept, deleted or
given another role, and empty turns inserted. Iterative-deepening A* finds the cheapest
edits: a depth-first search takes edits in ASCII order of their letters and gives up what
would cost more than a bound, which rises until a path ends well. That first path is the answer. A lower
bound of what the remaining turns cost, and the budgets with which a state has already
failed, keep the search short.

Texts stay where they are: the search sees a letter per turn. Long conversations are searched in
blocks of turns, each from every role before it to every role after it.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.llm.shared import saved

DELETE, INSERT, RELABEL, CUT_SHORT = 3, 2, 2, 1
BLOCK = 32

#: Which role may come after which; 0 is the beginning.
NEXT = {"0": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
#: The role that an inserted or relabelled turn gets after each.
MADE = {"0": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
ENDS = "0a"

_WORD, _END = r"[^\x20\x09-\x0D]", r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*$)"


def _least(turns: str) -> list[int]:
    """What the turns from each place on cost at least.

    Turns are letters: their role's initial (x: any other role), a capital if the text is cut
    short, or - for a turn that must go. Neighbours in a wrong order cost an edit at least; such pairs
    are counted if they share no turn.
    """
    least, later = [0] * (len(turns) + 1), None
    for i in range(len(turns) - 1, -1, -1):
        turn = turns[i]
        if turn == "-":
            least[i] = DELETE + least[i + 1]
            continue
        own = min(RELABEL * (turn in "xX") + CUT_SHORT * turn.isupper(), DELETE)
        least[i] = own + least[i + 1]
        if later is not None and turn not in "xX" and turns[later] not in "xX" and turns[later].lower() not in NEXT[turn.lower()]:
            pair = own + (later - i - 1) * DELETE + CUT_SHORT * turns[later].isupper() + min(INSERT, RELABEL, DELETE - CUT_SHORT)
            least[i] = max(least[i], pair + least[later + 1])
        later = i
    return least


@lru_cache(maxsize=1 << 16)
def search(turns: str, start: str, goals: str, last: bool) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits of ``turns`` that lead from the role ``start`` to one of ``goals``.

    Only the conversation's ``last`` turns may have insertions after them. None if no edits lead there.
    """
    n, least = len(turns), _least(turns)
    failed: dict[tuple[int, str], int] = {}

    def path(i: int, role: str, left: int) -> str | None:
        if least[i] > left or failed.get((i, role), -1) >= left:
            return None
        if i == n and role in goals:
            return ""
        moves = []
        if i < n:
            moves.append(("D", DELETE, 1, role))
        if i < n or last:
            moves.append(("I", INSERT, 0, MADE[role]))
        if i < n and turns[i] != "-":
            short = CUT_SHORT * turns[i].isupper()
            if (kept := turns[i].lower()) in NEXT[role]:
                moves.append(("K", short, 1, kept))
            moves.append(("R", RELABEL + short, 1, MADE[role]))
        for edit, cost, step, after in moves:
            if (rest := path(i + step, after, left - cost)) is not None:
                return edit + rest
        failed[i, role] = left
        return None

    # Deleting all turns and inserting two leads to any role that can be reached at all.
    for bound in range(least[0], DELETE * n + 2 * INSERT + 1):
        if (found := path(0, start, bound)) is not None:
            return bound, found
    return None


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and letters of a whole conversation's cheapest edits; of equally cheap ones, the least in ASCII order."""
    blocks = [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)] or [""]
    ahead, ways = {ENDS: 0}, []
    for i in range(len(blocks) - 1, -1, -1):
        options = {}
        for start in NEXT if i else "0":
            found = [(done[0] + cost, done[1], goal) for goal, cost in ahead.items() if (done := search(blocks[i], start, goal, i == len(blocks) - 1))]
            if found:
                options[start] = min(found)
        ways.append(options)
        ahead = {start: cost for start, (cost, _, _) in options.items()}
    role, edits = "0", []
    for options in reversed(ways):
        _, part, role = options[role]
        edits.append(part)
    return ahead["0"], "".join(edits)


def steps(initials: str, edits: str) -> list[dict]:
    """The repaired conversation's turns: which turn each was (null: inserted), and its new role, if any."""
    out, at, role = [], 0, "0"
    for edit in edits:
        if edit in "IR":
            role = MADE[role]
            out.append({"turn": None if edit == "I" else at, "role": NAMES[role]})
        elif edit == "K":
            role = initials[at]
            out.append({"turn": at, "role": None})
        at += edit != "I"
    return out


_STEP = T.StructType([T.StructField("turn", T.IntegerType()), T.StructField("role", T.StringType())])
_REPAIR = T.StructType(
    [T.StructField("illegal", T.LongType()), T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()), T.StructField("steps", T.ArrayType(_STEP))]
)


@F.arrow_udf(_REPAIR)
def _repairs(initials: pa.Array, faults: pa.Array) -> pa.Array:
    out = []
    for roles, marks in zip(initials.to_pylist(), faults.to_pylist(), strict=True):
        turns = "".join("-" if m in "bd" else r.upper() if m == "t" else r for r, m in zip(roles, marks, strict=True))
        cost, edits = cheapest(turns)
        wrong = sum(b not in NEXT.get(a, ()) for a, b in pairwise(roles))
        out.append({"illegal": wrong, "cost": cost, "audit": edits, "steps": steps(roles, edits)})
    kind = pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())]))
    return pa.array(out, pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("steps", kind)]))


def _fault(text: Column, repeated: Column) -> Column:
    """b: blank, d: role and text occurred before, t: the last sign ends no sentence, -: sound."""
    return F.when(~text.rlike(_WORD), "b").when(repeated, "d").when(~F.regexp_extract(text, _END, 0).isin(".", "!", "?"), "t").otherwise("-")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports on all conversations (conv_id, turn, role, text), and their repaired turns.

    A report has conv_id, how many numbers are missing between the turns (gaps), how many
    turns are blank, duplicate or truncated (the first that holds), how many neighbours have
    an illegal order of roles, and cost and letters (audit) of the cheapest edits: K keep, D delete, R
    relabel, I insert. Repaired turns have conv_id, place (from 0), role and text.

    Turns are taken in order of their number, nulls first, and equal ones by role and text.
    A null role or text is empty. A null conv_id is a conversation of its own. Other columns are ignored.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in order[2:]))
    # Sorting by all columns spreads a long conversation over several tasks.
    rows = saved(rows.orderBy(*order).withColumn("id", F.monotonically_increasing_id()), "turns")
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("id").alias("id")).select("id", F.lit(True).alias("first"))
    initial = F.substring("role", 1, 1)
    marked = rows.join(first, "id", "left").select(
        "conv_id", "turn", "id", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), _fault(F.col("text"), F.col("first").isNull()).alias("fault")
    )
    thin = F.array_sort(F.collect_list(F.struct("id", "initial", "fault")))
    kinds = [F.count_if(F.col("fault") == mark).alias(name) for mark, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long")
    found = marked.groupBy("conv_id").agg(thin.alias("turns"), gaps.alias("gaps"), *kinds)
    found = found.withColumn("repair", _repairs(F.array_join("turns.initial", ""), F.array_join("turns.fault", "")))
    found = saved(found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "repair", F.col("turns.id").alias("ids")), "repairs")

    place = found.select("conv_id", "ids", F.posexplode("repair.steps").alias("place", "step"))
    place = place.select("conv_id", "place", F.get("ids", F.col("step.turn")).alias("id"), F.col("step.role").alias("new"))
    kept = place.where("id is not null").join(rows.select("id", "role", "text"), "id").select("conv_id", "place", F.coalesce("new", "role").alias("role"), "text")
    made = place.where("id is null").select("conv_id", "place", F.col("new").alias("role"), F.lit("").alias("text"))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "repair.illegal", "repair.cost", "repair.audit"), kept.unionByName(made)
