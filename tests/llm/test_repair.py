"""Repair of conversations against a search of all edits. The turns are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from snapmart.llm import repair
from snapmart.llm.repair import repair_report

SCHEMA = "conv_id long, turn long, role string, text string, step string, fault int"  # the last two clash with names used inside


def cheapest(rows):
    """Faults, cost, letters and repaired lines, by trying edits in the order of their cost and letters."""
    seen, faults = set(), []
    for _, role, text in rows:
        said = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, last, out = heapq.heappop(waiting)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return faults, cost, letters, "\n".join(out)
        role = "assistant" if last == "u" else "user"
        heapq.heappush(waiting, (cost + 2, letters + "I", at, role[0], (*out, f"{role}:")))
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(waiting, (cost + 3, letters + "D", at + 1, last, out))
            if faults[at] in (None, "truncated"):
                late = cost + (faults[at] is not None)
                heapq.heappush(waiting, (late + 2, letters + "R", at + 1, role[0], (*out, f"{role}:{text}")))
                if own[:1] == role[0] or (own[:1] == "s" and not last):
                    heapq.heappush(waiting, (late, letters + "K", at + 1, own[:1], (*out, f"{own}:{text}")))


def expected(rows):
    conversations = {}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    want = {}
    for conv_id, own in conversations.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        faults, cost, letters, out = cheapest(own)
        turns = {t for t, *_ in own if t is not None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:], strict=False))
        numbers = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        want[conv_id] = (conv_id, gaps, *numbers, illegal, cost, letters, hashlib.sha256(out.encode()).hexdigest())
    return want


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No", "Whÿ? ", " \n", "", None, "Well!", "a.b"]
    out = []
    for conv_id in range(250):
        for turn in range(rng.randint(1, 9)):
            role = roles[turn % 2] if rng.random() < 0.6 else rng.choice(roles)
            text = f"Text {turn}." if rng.random() < 0.5 else rng.choice(texts)
            out.append((conv_id, rng.choice([turn, turn, turn, turn + 3, None]), role, text, "s", 1))
    out += [(900, t, rng.choice(roles[:3]), f"{t}{rng.choice('.!,')}", None, None) for t in range(400)]
    return [*out, *out[:20], (None, 1, "user", "Hi.", None, None)]


@pytest.mark.parametrize("block", [repair.BLOCK, 3])
def test_repairs_are_the_cheapest(spark, rows, block):
    found = repair_report(spark.createDataFrame(rows, SCHEMA), block_rows=block)
    assert {r.conv_id: tuple(r) for r in found.collect()} == expected(rows)


def test_conversations_without_rows_are_empty(spark, rows):
    known = spark.createDataFrame([(5,), (1000,), (1000,), (None,)], "conv_id long")
    nothing = (1000, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    found = sorted(map(tuple, repair_report(spark.createDataFrame(rows, SCHEMA), known).collect()))
    assert found == [expected(rows)[5], nothing]
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
