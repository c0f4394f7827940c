"""Repairs of made-up conversations against a plain shortest-path search."""

from __future__ import annotations

import heapq
import random

import pytest

from visitlens.llm.conversation_repair import BLOCK, cheapest, repair


def _plain(turns):
    """Cheapest edits by Dijkstra's algorithm, whose queue is ordered by cost and then by the letters so far."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, role = heapq.heappop(queue)
        if i == len(turns) and role in ("", "a"):
            return cost, edits
        if (i, role) in done:
            continue
        done.add((i, role))
        made = "a" if role == "u" else "u"
        heapq.heappush(queue, (cost + 2, edits + "I", i, made))
        if i < len(turns):
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, role))
            short = turns[i].isupper()
            if turns[i] != "-":
                heapq.heappush(queue, (cost + 2 + short, edits + "R", i + 1, made))
                if role + turns[i].lower() in ("s", "u", "su", "ua", "au"):
                    heapq.heappush(queue, (cost + short, edits + "K", i + 1, turns[i].lower()))


def test_cheapest_edits_equal_a_shortest_path():
    draw = random.Random(5)
    turns = ["".join(draw.choices("suaxSUAX-", [2, 9, 9, 1, 1, 3, 3, 1, 2], k=draw.randrange(12))) for _ in range(1500)]
    turns += ["".join(draw.choices("uaUA-s", k=BLOCK * 3 + draw.randrange(9))) for _ in range(12)] + ["u" * 100, "-" * 70, "s" * 40]
    for t in turns:
        assert cheapest(t) == _plain(t), t


@pytest.fixture()
def conversations(spark):
    def build(*rows):
        return spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn long, role string, text string, place int").repartition(3)

    return build


def test_reports_and_repaired_turns(conversations):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 1, "user", " \n"), (2, 5, "user", "Cut sh"), (2, 5, "user", "Cut sh"), (2, None, "user", "First."),
        (3, 0, None, None), (None, 3, "assistant", "Alone."),
    ]
    reports, turns = repair(conversations(*rows))
    found = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 4, 11, "KIKDRD"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    texts = {}
    for r in sorted(turns.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    assert texts[1] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hello!")]
    assert texts[None] == [("user", ""), ("assistant", "Alone.")] and 3 not in texts
    assert texts[2] == [("user", "First."), ("assistant", ""), ("user", "One."), ("assistant", "Cut sh")]


def test_no_conversations(conversations):
    reports, turns = repair(conversations().limit(0))
    assert reports.collect() == [] and turns.collect() == []
