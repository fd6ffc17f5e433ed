"""Repairs of small conversations against every possible edit sequence; all turns are made up for the test."""

import hashlib
import heapq
import random
import re

from provena.llm import turn_repair
from provena.llm.turn_repair import repair_edits, repair_report

GRAMMAR = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, edit string, fault string"


def cheapest(rows):
    """(cost, audit, repaired lines) by a best-first search over all edit sequences; no turn order is assumed."""
    seen, kinds = set(), []
    for role, text in rows:
        body = text.rstrip(" \t\n\v\f\r")
        gone = not body or (role, text) in seen
        kinds.append((gone, not gone and body[-1] not in ".!?"))
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if i == len(rows) and GRAMMAR.fullmatch(roles):
            return cost, audit, lines
        state = (i, roles[-1:], len(roles) > 0)
        if state in done and i < len(rows):
            continue
        done.add(state)
        steps = [("I", 5, i, r, f"{r}:") for r in ("user", "assistant")]
        if i < len(rows):
            (role, text), (gone, cut) = rows[i], kinds[i]
            steps.append(("D", 2, i + 1, None, None))
            if not gone:
                steps.append(("K", 5 * cut, i + 1, role, f"{role}:{text}"))
                steps += [("R", 1 + 5 * cut, i + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for letter, more, to, role, line in steps:
            new = roles if role is None else roles + (role[:1] or "?")
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(heap, (cost + more, audit + letter, to, new, lines if line is None else (*lines, line)))


def conversation(rng, n):
    texts = ["Yes.", "No!", "Why?", "And then", "", " \n", "So it is.\n", "one", "Ok.", "Fine.", "Well.", "Hm."]
    roles = ["user", "assistant"] * 3 + ["system", "tool", ""]
    turns = [(rng.choice(roles) if rng.random() < 0.4 else roles[i % 2], rng.choice(texts)) for i in range(n)]
    return [("system", "Be kind.")] + turns if rng.random() < 0.3 else turns


def report(spark, rows):
    return {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    rng = random.Random(5)
    given = {c: conversation(rng, rng.randrange(1, 8)) for c in range(400)}
    rows = [(c, t, role, text, "x", "y") for c, turns in given.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    got = report(spark, rows)
    assert len(got) == len(given)
    for c, turns in given.items():
        cost, audit, lines = cheapest(turns)
        assert (got[c].cost, got[c].audit) == (cost, audit), turns
        assert got[c].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest(), turns


def test_pieces_give_what_the_whole_conversation_gives(monkeypatch):
    rng = random.Random(6)

    def edits(turns):
        repair = turn_repair.Repair()
        return [e for t, (role, text) in enumerate(turns) for e in repair.add(t, role, text)] + list(repair.end())

    for _ in range(150):
        turns = [(r, f"{i} {t}" if t.strip() else t) for i, (r, t) in enumerate(conversation(rng, rng.randrange(1, 40)))]
        monkeypatch.setattr(turn_repair, "PIECE", 1000)
        whole = edits(turns)
        for piece in (1, 2, 7):
            monkeypatch.setattr(turn_repair, "PIECE", piece)
            assert edits(turns) == whole, (piece, turns)


def test_a_very_long_conversation_holds_few_open_turns():
    repair, most, out = turn_repair.Repair(), 0, 0
    for t in range(20_000):
        role = ("user", "assistant")[t % 2] if t % 11 else "user"
        out += sum(1 for _ in repair.add(t, role, f"Made-up turn {t}" + "." * (t % 17 > 0)))
        most = max(most, len(repair.turns))
    out += sum(1 for _ in repair.end())
    assert out >= 20_000 and most < 5 * turn_repair.PIECE


def test_counts_of_odd_rows(spark):
    rows = [
        (1, None, "user", "First.", "", ""), (1, 3, "assistant", "Second", "", ""), (1, 3, "assistant", "Second", "", ""),
        (1, 9, None, None, "", ""), (2, None, None, "Who?", "", ""), (None, 1, "user", "Null id.", "", ""),
    ]
    got = report(spark, rows)
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].truncated, got[1].illegal) == (5, 1, 1, 1, 2)
    assert (got[1].cost, got[1].audit) == (2 + 2 + 2 + 2, "DDDD")
    assert (got[2].gaps, got[2].cost, got[2].audit) == (0, 2, "D")
    assert got[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[None].audit == "D"
    assert report(spark, []) == {}


def test_edits_hold_the_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello.", "", ""), (1, 1, "user", "Hello there.", "", ""), (1, 2, "user", "Bye.", "", ""),
            (1, 3, "assistant", "Good bye.", "", "")]
    edits = repair_edits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(e.edit, e.role, e.text) for e in edits] == [
        ("K", "user", "Hello."), ("R", "assistant", "Hello there."), ("K", "user", "Bye."),
        ("K", "assistant", "Good bye.")]
