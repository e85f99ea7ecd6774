"""Conversation repair against a search of all edits. All chats are made up for the tests."""

import heapq
import itertools
import random
import re

from timeledger.llm import conversation_repair as repair

ROWS = "conv_id long, turn long, role string, text string, cost int, place string"
SOUND = re.compile("(s?(ua)+)?")


def plain_edits(rows):
    """The cheapest edits by trying them in order of cost, then of their initials."""
    waiting = [(0, "", 0, "", ())]
    while waiting:
        cost, audit, n, roles, result = heapq.heappop(waiting)
        if n == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, list(result)
        if not any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        for new in ("user", "assistant"):
            if len(roles) < len(rows) + 2:
                heapq.heappush(waiting, (cost + 5, audit + "I", n, roles + new[0], (*result, (new, ""))))
        if n < len(rows):
            role, text, fault = rows[n]
            heapq.heappush(waiting, (cost + 2, audit + "D", n + 1, roles, result))
            if fault not in ("blank", "duplicate"):
                late = 5 * (fault == "truncated")
                heapq.heappush(waiting, (cost + late, audit + "K", n + 1, roles + role[:1], (*result, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + late + 1, audit + "R", n + 1, roles + new[0], (*result, (new, text))))


def with_faults(rows):
    seen, found = set(), []
    for role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def test_every_short_signature_has_the_cheapest_edits():
    letters = {"s": ("system", None), "u": ("user", None), "a": ("assistant", None), "o": ("tool", None), "U": ("user", "truncated"), "x": ("user", "blank")}
    for n in range(5):
        for signature in map("".join, itertools.product(letters, repeat=n)):
            node = repair.END
            for letter in reversed(signature):
                node = repair.suffix(letter, node)
            audit, _ = repair.follow(node)
            rows = [(letters[c][0], "t", letters[c][1]) for c in signature]
            assert (node.best[""][0], audit) == plain_edits(rows)[:2], signature


def test_conversations_equal_a_plain_repair(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "cut off", " \t\n", "", "Ünï 日本。", "Done. \n", "a.b"]
    rows, conversations = [], {}
    for c in range(60):
        turns = sorted(rng.sample(range(-3, 12), rng.randint(1, 6)))
        conversations[c] = [(t, rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), rng.choice(texts)) for t in turns]
        rows += [(c, *r, 1, "x") for r in conversations[c]]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in repair.repair_conversations(spark.createDataFrame(rows, ROWS)).collect()}
    assert set(found) == set(conversations)
    for c, given in conversations.items():
        judged = with_faults([r[1:] for r in given])
        cost, audit, messages = plain_edits(judged)
        r = found[c]
        assert (r.cost, r.audit, [tuple(m) for m in r.messages]) == (cost, audit, messages)
        assert [r.blank, r.duplicate, r.truncated] == [sum(j[2] == f for j in judged) for f in ("blank", "duplicate", "truncated")]
        initials = [j[0][0] for j in judged]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == given[-1][0] - given[0][0] + 1 - len(given)


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "assistant", None), (1, 5, None, "So."), (None, 1, "user", "Hi."), (None, 2, "assistant", "Ho."), (2, None, None, None)]
    table = spark.createDataFrame([(*r, None, None) for r in rows], ROWS)
    found = {r.conv_id: r for r in repair.repair_conversations(table).collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].audit) == (1, 1, 1, "KDDR")
    assert [tuple(m) for m in found[1].messages] == [("user", "Hi."), ("assistant", "So.")]
    assert (found[None].audit, found[None].cost) == ("KK", 0)
    assert (found[2].gaps, found[2].audit, found[2].messages) == (0, "D", [])
    assert repair.repair_conversations(table.limit(0)).collect() == []


def test_a_very_long_conversation(spark):
    rows = [(1, n, "user" if n % 2 else "assistant", f"{n}.", None, None) for n in range(20001)]
    found = repair.repair_conversations(spark.createDataFrame(rows, ROWS)).first()
    assert (found.cost, len(found.messages), found.audit[0]) == (2, 20000, "D")
