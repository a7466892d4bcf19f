"""Conversation repair, ranked search and toxicity scores on small tables with odd rows.

All texts, conversations and labels are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from functools import lru_cache

import pytest

from costpulse.llm import conversation_repair as repair
from costpulse.llm import lexical_search, toxicity


def cheapest_by_recursion(letters: str) -> tuple[int, str]:
    """Try all edits at every turn, with two inserts in a row at most."""

    @lru_cache(maxsize=None)
    def best(at: int, last: str, inserts: int) -> tuple[float, str]:
        ways = [(0, "")] if at == len(letters) and last in ("", "a") else []

        def then(cost, edit, *state):
            more = best(*state)
            ways.append((cost + more[0], edit + more[1]))

        follows = "a" if last == "u" else "u"
        if inserts < 2:
            then(3, "I", at, follows, inserts + 1)
        if at < len(letters):
            then(4, "D", at + 1, last, 0)
            letter = letters[at]
            if letter != "x":
                extra = 3 * letter.isupper()
                then(3 + extra, "R", at + 1, follows, 0)
                if letter.lower() == follows or (letter.lower() == "s" and last == "" ):
                    then(extra, "K", at + 1, letter.lower(), 0)
        return min(ways, default=(math.inf, ""))

    return best(0, "", 0)


def test_repairs_are_cheapest_and_first_of_equals():
    rng = random.Random(5)
    for n in [*range(0, 12), *[rng.randint(0, 40) for _ in range(150)]]:
        letters = "".join(rng.choice("ssuuuuaaaaUAxxoO") for _ in range(n))
        assert repair.repair_plan(letters) == cheapest_by_recursion(letters), letters


def test_conversations_with_odd_rows(spark):
    rows = [
        ("good", 1, "user", "Hi."), ("good", 2, "assistant", "Yes?"),
        ("twice", 1, "user", "Hi."), ("twice", 1, "user", "Hi."), ("twice", 4, "assistant", "Yes."),
        ("nulls", None, None, None), (None, 1, "user", "cut"), (None, 2, "assistant", "Done!"),
    ]
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id string, turn int, role string, text string, digest int, audit string")
    plans = repair.plan_repairs(turns)
    got = {r["conv_id"]: r.asDict() for r in plans.collect()}
    assert {c: r["audit"] for c, r in got.items()} == {"good": "KK", "twice": "KDK", "nulls": "D", None: "KK"}
    assert (got["twice"]["gaps"], got["twice"]["duplicate"], got["twice"]["illegal"], got["twice"]["cost"]) == (2, 1, 1, 4)
    assert (got["nulls"]["gaps"], got["nulls"]["blank"], got[None]["truncated"], got[None]["cost"]) == (0, 1, 1, 3)
    digests = {r["conv_id"]: r["sha256"] for r in repair.transcript_digests(repair.repaired_turns(turns, plans)).collect()}
    assert digests["twice"] == hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()
    assert repair.plan_repairs(turns.limit(0)).count() == 0


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in found]


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(3)
    words = ["stone", "River", "Élan", "42", "quiet", "bridge", *[f"w{i}" for i in range(60)]]
    texts = [" ".join(rng.choices(words, [60 / (i + 1) for i in range(len(words))], k=rng.randint(1, 80))) for _ in range(400)]
    texts += [None, "", " ?! ", texts[0], texts[0], "stone " * 5000]
    queries = {"a": "STONE, élan Élan w7", "b": "w50 w51 quiet", "none": "absent", "empty": None}
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, score int").repartition(5)
    items = spark.createDataFrame(list(queries.items()), "item_id string, text string")
    counts = [Counter(terms(t)) for t in texts]
    n_docs, total = sum(1 for c in counts if c), sum(sum(c.values()) for c in counts)
    df = Counter(t for c in counts for t in c)
    expected = set()
    for item, text in queries.items():
        scored = []
        for doc, c in enumerate(counts):
            norm = 50 + 50 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, doc))
        expected |= {(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scored)[:20])}
    got = lexical_search.rank(lexical_search.build_index(docs), items, k=20)
    assert {tuple(r) for r in got.collect()} == expected


def test_toxic_texts_score_higher(spark):
    rng = random.Random(8)
    plain = "river stone walks under bright grey evening market letters quiet garden window".split()
    rude = "grobbish snarkle vilefop dungwit".split()    # made-up insults

    def text(toxic: int) -> str:
        said = rng.choices(plain, k=40)
        return " ".join(said[:20] + rng.choices(rude, k=6 * toxic) + said[20:])

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    labels = spark.createDataFrame([(i, t) for i, _, t in rows[:600]] + [(700, None)], "doc_id bigint, toxic int")
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id bigint, text string")
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.with_toxicity(docs, toxicity.learn(docs, labels)).collect()}
    assert len(scores) == 802 and all(0 <= s <= 1 for s in scores.values())
    assert scores[900] == pytest.approx(scores[901])
    held_out = [(scores[i], toxic) for i, _, toxic in rows[600:]]
    assert min(s for s, t in held_out if t) > max(s for s, t in held_out if not t)
