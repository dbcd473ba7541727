"""Lexical search, linked vectors and repaired conversations against plain versions, with odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableprep.llm import conversations, lexical_search, near_vectors

WORDS = ["the", "of", "amber", "birch", "cedar", "delta", "échelle", "Zebra", "x9", "a_b"]


def ranking(documents, items, top):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    terms = lambda text: Counter(pattern.findall((text or "").translate(lower)))
    docs = [(doc_id, terms(text)) for doc_id, text in documents]
    count, total = sum(1 for _, t in docs if t), sum(t.total() for _, t in docs)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, held in docs:
            score = 0
            for term, repeats in terms(text).items():
                if held[term]:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(1 for _, t in docs if t[term]) + 1)))
                    longer = 100 - 75 + 75 * held.total() * count // total
                    score += repeats * weight * (1_000_000_000 * held[term] // (1000 * held[term] + 8 * longer))
            if score:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


def test_search_ranks_like_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE", 40)
    monkeypatch.setattr(lexical_search, "BUNDLE", 3)
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choices(WORDS, [9, 8, 3, 3, 2, 2, 1, 1, 1, 1], k=n))
    documents = [(i, text(rng.randint(1, 30))) for i in range(160)]
    documents += [(200 + i, "amber amber birch") for i in range(30)]  # equal scores
    documents += [(300, None), (301, ""), (302, "!?"), (303, "amber " * 60_000), (304, "ÉCHELLE")]
    items = [(i, text(6)) for i in range(8)] + [(8, None), (9, "nowhere"), (10, "amber amber zebra"), (10, "delta")]
    frame = lambda rows, key: spark.createDataFrame(rows, f"{key} long, text string").withColumn("term", F.lit("extra")).withColumn("found", F.lit(1))
    found = lexical_search.search(frame(documents, "doc_id"), frame(items, "item_id"), top=5)
    assert sorted(tuple(r) for r in found.collect()) == ranking(documents, items, 5)


def test_search_without_documents_or_items_finds_nothing(spark):
    rows = lambda key, *values: spark.createDataFrame(list(values), f"{key} long, text string")
    assert lexical_search.search(rows("doc_id"), rows("item_id", (1, "amber"))).count() == 0
    assert lexical_search.search(rows("doc_id", (1, "amber"), (2, "birch")), rows("item_id")).count() == 0


def groups(rows, cosine):
    """Links and the smallest linked id of each vector, by comparing all pairs."""
    good = [bool(v) and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, label, v in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, (_, label, v) in enumerate(rows):
        for j in range(i):
            if good[i] and good[j] and rows[j][1] == label and len(rows[j][2]) == len(v):
                a, b = np.array(v), np.array(rows[j][2])
                if a @ b / math.sqrt(a @ a) / math.sqrt(b @ b) >= cosine:
                    links[i], links[j] = links[i] + 1, links[j] + 1
                    group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], links[i], least[group[i]], rows[i][0] == least[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("certain", [False, True])
def test_vectors_are_linked_over_cells_and_blocks(spark, monkeypatch, certain):
    monkeypatch.setattr(near_vectors, "BLOCK", 50)
    rng = np.random.default_rng(2)
    rows = []
    for i in range(500):  # points on a circle and in a ball: chains of links cross every border
        angle = rng.uniform(0, 2 * math.pi)
        v = [math.cos(angle), math.sin(angle), 0.0] if i % 2 else rng.normal(size=3)
        rows.append((i, i % 3, [float(x) for x in v]))
    rows += [(600, 0, None), (601, 0, []), (602, 0, [0.0, 0.0, 0.0]), (603, 0, [1.0, None, 0.0]), (604, 0, [1.0, float("nan"), 0.0])]
    rows += [(605, None, [1.0, 0.0, 0.0]), (606, 0, [1.0, 0.0]), (607, 0, [2.0, 0.0]), (608, 1, [1e-30, 0.0]), (609, 1, [1e30, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("cell", F.lit("extra"))
    found = near_vectors.linked_vectors(vectors, 0.995, certain)
    assert sorted(tuple(r) for r in found.collect()) == groups(rows, 0.995)
    assert near_vectors.linked_vectors(vectors.limit(0)).count() == 0


def cheapest(roles, faults):
    """The cost and edits by trying all of them, for few turns."""
    sound = re.compile(r"(s?(ua)+)?\Z")

    def better(known, roles, edits):
        if roles not in known or edits < known[roles]:
            known[roles] = edits

    def inserted(known):
        front = known = dict(known)
        for _ in range(2):
            following = {}
            for kept, (cost, edits) in front.items():
                for role in "ua":
                    better(following, kept + role, (cost + 5, edits + "I"))
            for kept, edits in following.items():
                better(known, kept, edits)
            front = following
        return known

    known = {"": (0, "")}
    for role, fault in zip(roles, faults):
        following = {}
        for kept, (cost, edits) in inserted(known).items():
            better(following, kept, (cost + 2, edits + "D"))
            if fault not in "bd":
                cost += 5 * (fault == "t")
                better(following, kept + role, (cost, edits + "K"))
                for other in "ua":
                    better(following, kept + other, (cost + 1, edits + "R"))
        known = following
    return min(edits for kept, edits in inserted(known).items() if sound.match(kept))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(1)
    for _ in range(150):
        length = rng.randint(0, 5)
        roles, faults = ("".join(rng.choices(letters, k=length)) for letters in ("suuaaax", "....tbd"))
        assert conversations.cheapest_edits(roles, faults) == cheapest(roles, faults)


def test_conversations_are_repaired(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 4, "assistant", "Hello."),
        (2, None, "assistant", "So?"), (2, 3, "assistant", "Well, "), (2, 3, "user", " \t"),
        (3, 1, None, None), (None, 1, "user", "a\nb!"), (None, 2, "", "Odd."),
        (4, 1, "system", "Be brief."), (4, 2, "user", "amber " * 50_000 + "?"), (4, 3, "assistant", "No"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("at", F.lit("extra"))
    plans = conversations.repair_plans(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (2, 0, 1, 0, 1, 2, "KKD"),
        2: (0, 1, 0, 1, 1, 6, "DDD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "KR"),
        4: (0, 0, 0, 1, 0, 4, "RRD"),
    }
    texts = {}
    for r in conversations.repaired(turns, plans).collect():
        texts.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert texts[1] == [(1, "user", "Hi."), (2, "assistant", "Hello.")]
    assert texts[None] == [(1, "user", "a\nb!"), (2, "assistant", "Odd.")]
    assert [role for _, role, _ in texts[4]] == ["user", "assistant"] and not {2, 3} & set(texts)
    assert {r.conv_id for r in conversations.digests(conversations.repaired(turns, plans)).collect()} == set(texts)
    assert conversations.repair_plans(turns.limit(0)).count() == 0
