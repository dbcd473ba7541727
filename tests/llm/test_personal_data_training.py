"""How the judge of personal data is trained: its examples, and its cuts."""

import math

from tableprep.llm import personal_data


def test_rare_kinds_are_in_the_sample(spark):
    # Invented texts: many with a number, few with an address, copies of one, and none at all.
    texts = [f"number 555 01 {i:04}" for i in range(4000)] + [f"x{i}@example.com" for i in range(20)] + ["copy 555 010 001"] * 3000 + ["plain", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r for r in personal_data.training_examples(rows).collect() if r["features"][0] == 3 or not r["new"]]
    count = lambda kind: sum(r["n"] for r in found if personal_data.KINDS[int(r["features"][0])] == kind)
    assert count("email") == 20
    assert count("phone") == 4001  # every text counts, and copies once
    assert {r["held"] for r in found} == {True, False}


def test_cuts_rest_on_all_texts(spark, monkeypatch):
    # Invented addresses and numbers; a plain find in a new form is one example of a text.
    texts = [f"write to x{i}@example.com or call 555 010 {i:04}" for i in range(400)]
    rows, seen = spark.createDataFrame([(t,) for t in texts], "text string"), {}
    monkeypatch.setattr(personal_data, "lowest_cut", lambda kind, steps: seen.update({kind: sum(x[2] for x in steps.values())}) or 0.5)
    judge = personal_data.train(rows)
    new = [r for r in personal_data.training_examples(rows).collect() if r["new"]]
    for i, kind in enumerate(personal_data.KINDS):
        assert seen[kind] == sum(r["n"] for r in new if r["features"][0] == i)
    assert seen["email"] >= 400 and judge.trees


def test_a_cut_needs_examples_and_precision():
    few, many = personal_data.LEAST_EXAMPLES - 1, personal_data.LEAST_EXAMPLES
    assert personal_data.lowest_cut("ip", {99: (few, few, few)}) == math.inf
    assert personal_data.lowest_cut("ip", {99: (many, many, many)}) == 0.5
    assert personal_data.lowest_cut("ip", {99: (many, many, many), 70: (0, many, many)}) == 0.71
    assert personal_data.lowest_cut("ip", {99: (0, 1, 1), 80: (many, many, many)}) == math.inf
    # One wrong example that stands for many texts outweighs many right ones.
    assert personal_data.lowest_cut("ip", {99: (many, many, many), 60: (0, 1000, 1)}) == 0.61
    assert personal_data.lowest_cut("ip", {}) == math.inf
