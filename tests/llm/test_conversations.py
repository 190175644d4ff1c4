"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from cohortlab.llm.conversations import BLOCK, Repair, repair_conversations, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """Costs and audits in order, until a path has used all turns and its roles are sound."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        if (at, roles, audit) in seen or len(roles) > len(turns) + 3:
            continue
        seen.add((at, roles, audit))
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", at + 1, roles + role))


@pytest.mark.parametrize("seed", range(60))
def test_repair_is_the_cheapest_and_first_of_its_cost(seed, monkeypatch):
    rng = random.Random(seed)
    turns = [(rng.choice(["s", "u", "u", "a", "a", " ", ""]), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(6))]
    want = cheapest(turns)
    for block in (1, 2, BLOCK):
        monkeypatch.setattr("cohortlab.llm.conversations.BLOCK", block)
        repair = Repair()
        for turn in turns:
            repair.add(*turn)
        assert repair.finish() == want


def test_long_conversations_take_blocks():
    repair = Repair()
    for k in range(5000):
        repair.add("ua"[k % 2], "")
    repair.add("u", "")
    assert repair.finish() == (3, "K" * 5001 + "I")


def test_conversations_are_counted_and_repaired(spark):
    rows = [
        (1, 3, "assistant", "Fine.", 0), (1, 1, "user", "How are you?", 0), (1, 1, "user", "How are you?", 0), (1, 6, "user", "And no", 0),
        (2, None, None, None, 0), (2, 4, "user", "\xa0 \n", 0), (3, 0, "system", "Be brief.", 0), (None, 5, "assistant", "Hello!", 0),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(frame).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1] == (3, 0, 1, 1, 1, 8, "KDKD", sha("user:How are you?\nassistant:Fine."))
    assert got[2] == (0, 1, 0, 1, 1, 8, "DD", sha(""))
    assert got[3] == (0, 0, 0, 0, 0, 4, "D", sha(""))
    assert got[None] == (0, 0, 0, 0, 0, 3, "IK", sha("user:\nassistant:Hello!"))
    assert repair_conversations(frame.limit(0)).count() == 0


def test_inserted_and_renamed_turns_take_the_role_that_fits():
    turns = [("user", "a"), ("user", "b"), ("user", "c")]
    assert list(repaired_turns("KRKI", iter(turns))) == ["user:a", "assistant:b", "user:c", "assistant:"]
