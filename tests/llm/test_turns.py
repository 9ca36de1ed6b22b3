"""Conversation repair against an exhaustive search. All conversations are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from claimrisk.llm import turns as C


def _every_repair(turns, inserts=2):
    """(cost, edits, roles) of all ways to edit a short conversation into a sound one."""
    def ways(k):
        for some in range(inserts + 1):
            for roles in itertools.product("ua", repeat=some):
                yield "I" * some, 2 * some, "".join(roles)

    def after(k):
        if k == len(turns):
            yield from ways(k)
            return
        role, fault = turns[k]
        own = [("D", 3, "")]
        if fault < C.BLANK:
            own += [("K", fault, role), ("R", 2 + fault, "u"), ("R", 2 + fault, "a")]
        for (e1, c1, r1), (e2, c2, r2) in itertools.product(ways(k), own):
            for e3, c3, r3 in after(k + 1):
                yield e1 + e2 + e3, c1 + c2 + c3, r1 + r2 + r3
    return min((cost, edits) for edits, cost, roles in after(0) if re.fullmatch("(s?(ua)+)?", roles))


def _code(turns):
    return "".join(chr(97 + " sua".index(role) + 4 * fault) for role, fault in turns)


def test_cheapest_edits_equal_exhaustive_search():
    rng = random.Random(3)
    for _ in range(60):
        turns = [(rng.choice("sua ua"), rng.choice((0, 0, 0, 1, 2, 3))) for _ in range(rng.randint(1, 3))]
        assert min(C.align(_code(turns)).values()) == _every_repair(turns), turns


def test_blocks_chain_to_the_same_edits():
    rng = random.Random(5)
    for _ in range(40):
        codes = _code([(rng.choice("suauaua "), rng.choice((0, 0, 0, 0, 1, 2))) for _ in range(rng.randint(4, 14))])
        blocks = [codes[i:i + 3] for i in range(0, len(codes), 3)]
        parts = [C.align(b, start, k == len(blocks) - 1)[end] for k, (b, (start, end)) in enumerate(zip(blocks, C.chain(blocks)))]
        assert (sum(c for c, _ in parts), "".join(e for _, e in parts)) == min(C.align(codes).values())


def _expected(rows):
    """Report of one conversation's sorted (turn, role, text) rows, step by step."""
    seen, turns = set(), []
    for _, role, text in rows:
        bare = text.strip(C.SPACES)
        fault = 2 if not bare else 3 if (role, text) in seen else 0 if bare[-1] in ".!?" else 1
        seen.add((role, text))
        turns.append((role[:1] if role[:1] and role[:1] in "sua" else " ", fault))
    cost, audit = min(C.align(_code(turns)).values())
    out, k = [], 0
    for edit in audit:
        role = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit in "KR":
            out.append((rows[k][1] if edit == "K" else role, rows[k][2]))
        elif edit == "I":
            out.append((role, ""))
        k += edit != "I"
    known = {t for t, _, _ in rows if t is not None}
    faults = [f for _, f in turns]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return ((max(known) - min(known) + 1 - len(known)) if known else 0, faults.count(2), faults.count(3), faults.count(1),
            illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.mark.parametrize("block", [C.BLOCK, 5])
def test_report_of_short_long_and_odd_conversations(spark, monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK", block)
    rng = random.Random(11)
    rows = []
    for conv in range(40):
        for turn in range(300 if conv == 7 else rng.randint(1, 9)):
            if rng.random() < 0.1:
                continue
            role = rng.choice(["user", "assistant"][turn % 2:] + ["assistant", "user"][turn % 2:turn % 2 + 1] + ["tool"] * (rng.random() < .1))
            text = rng.choice([f"Line {turn}.", f"Line {turn}. ", "Yes!", "", " \n", f"cut {turn}", None])
            rows += [(conv, rng.choice([turn, turn, turn, None]), rng.choice([role, role, None]), text, "x")] * rng.choice([1, 1, 1, 2])
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string")
    ids = spark.range(41).withColumnRenamed("id", "conv_id")
    got = {r[0]: tuple(r)[1:] for r in C.repair_report(C.repair_conversations(df.repartition(5)), ids).collect()}
    assert len(got) == 41 and got[40] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for conv in {r[0] for r in rows}:
        own = sorted(((t, role or "", text or "") for c, t, role, text, _ in rows if c == conv),
                     key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        assert got[conv] == _expected(own), conv
    assert C.repair_report(C.repair_conversations(df.limit(0)), ids.limit(0)).count() == 0
