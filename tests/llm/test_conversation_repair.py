"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import itertools
import random
import re

import pytest

from ledgerlens.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, audit int"
LEGAL = re.compile(r"(s?(ua)+)?")
WHITE = " \t\n\v\f\r"


def plain_faults(rows):
    """(initial, fault) of every turn, turns in order."""
    seen, out = set(), []
    for _, role, text in rows:
        end = text.rstrip(WHITE)
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
        out.append((role[:1], fault))
    return out


def plain_repair(turns, extra=3):
    """The cheapest edits by trying all of them, with up to `extra` inserted turns."""
    best = None
    for inserted in range(extra + 1):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), inserted):
            options = []
            for i in range(len(turns) + 1):
                options += [[("I", "u", 3), ("I", "a", 3)]] * places.count(i)
                if i < len(turns):
                    initial, fault = turns[i]
                    add = 3 if fault == "truncated" else 0
                    stay = [] if fault in ("blank", "duplicate") else [("K", initial, add), ("R", "u", 3 + add), ("R", "a", 3 + add)]
                    options.append([("D", "", 4), *stay])
            for edits in itertools.product(*options):
                if LEGAL.fullmatch("".join(e[1] for e in edits)):
                    found = sum(e[2] for e in edits), "".join(e[0] for e in edits)
                    best = min(best or found, found)
    return best


def make_conversations():
    draw = random.Random(11)
    texts = ["Hello there.", "And then", "Why?", "", " \t", "Fine!", "One more line.", "No end"]
    for conv in range(60):
        for turn in range(draw.randint(1, 4)):
            yield conv, turn * draw.choice([1, 1, 2]), draw.choice(["user", "assistant", "system", "tool"]), draw.choice(texts)


def test_repairs_equal_a_search_over_all_edits(spark):
    rows = list(make_conversations())
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert len(found) == len({r[0] for r in rows})
    for conv, result in found.items():
        turns = sorted((r[1:] for r in rows if r[0] == conv))
        classes = plain_faults(turns)
        assert (result.cost, result.audit) == plain_repair(classes), turns
        faults = [f for _, f in classes]
        assert [result.blank, result.duplicate, result.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [c for c, _ in classes]
        assert result.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t[0] for t in turns}
        assert result.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        kept = iter(t for t, edit in zip(turns, result.audit.replace("I", "")) if edit != "D")
        for turn, edit in zip(result.repaired, result.audit.replace("D", "")):
            assert turn.text == ("" if edit == "I" else next(kept)[2])
        assert LEGAL.fullmatch("".join(t.role[:1] for t in result.repaired))


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, None, "user", "Hi."), (1, 5, "assistant", None), (1, 5, "assistant", None),
            (2, 3, "user", "Same."), (2, 3, "user", "Same."), (2, 4, "assistant", "Yes.")]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).collect()}
    assert (found[None].blank, found[None].audit, found[None].gaps) == (1, "D", 0)
    assert (found[1].blank, found[1].audit, found[1].gaps) == (2, "DDD", 0) or found[1].audit == plain_repair([("u", None), ("a", "blank"), ("a", "blank")])[1]
    assert (found[2].duplicate, found[2].audit, found[2].cost) == (1, "KDK", 4)
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("length", [5000])
def test_a_long_conversation_is_settled_on_the_way(spark, length):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Line {i}." if i % 1000 else "") for i in range(length)]
    result = repair_conversations(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).first()
    assert result.blank == length // 1000 and len(result.audit.replace("I", "")) == length
    assert result.cost == 7 * (length // 1000)  # each empty turn goes and an inserted one takes its place
