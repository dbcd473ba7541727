"""The document operators against plain Python on small invented rows, odd ones included."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
import tiktoken
from pyspark.sql import functions as F

from tableprep.llm import byte_bpe, fingerprints, mixing, near_duplicates, personal_data, quality_classifier, quality_rules, sharding, url_filter, warc

WORDS = "amber birch cedar delta ember flint grove haven inlet jetty knoll larch maple north ocean petal quill ridge stone thorn".split()


def prose(n, seed):
    return " ".join(WORDS[int.from_bytes(hashlib.md5(f"{seed}:{i}".encode()).digest()[:4]) % 20] + str(i % 7) for i in range(n))


TEXTS = [None, "", " \n\t ", "one", "a a a a a", "x y z\nx y z\n\nq", "Ünïcode 字 😀 words", "\x0b\x0c# $ |", prose(300, 1), prose(80, 2) + "\n" + prose(80, 2)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en" if i % 2 else None, None if i % 3 else "s", 0) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, lang string, source string, n_chars long")


def test_text_statistics_match_plain_python(documents):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = {g for g, n in Counter(grams).items() if n > 1}
        covered = {i + j for i, g in enumerate(grams) if g in twice for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    for row in documents.select("text", quality_rules.text_statistics(F.col("text")).alias("s")).collect():
        assert tuple(row.s)[:5] == expected(row.text)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 50, 0.02), (3, 400, 0.02), (70, 5000, 0.02), (180, 10000, 0.02)]
    for k, n, p in cases:
        exact = float(Fraction(sum(math.comb(n, i) * 49 ** (n - i) for i in range(k + 1)), 50**n))
        found = spark.range(1).select(quality_rules.binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        assert found == pytest.approx(exact, rel=1e-9)


def test_slots_balance_bytes_and_few_move_when_a_shard_is_added(spark):
    records = spark.range(20000).selectExpr("id key", "50 + id % 100 size", "if(id < 7000, 1, id) content")
    placed = sharding.slotted(records, 4)
    sizes = sharding.slot_sizes(placed)
    first = sharding.assign_slots(sizes, 4).cache()
    rows = sharding.positions(placed, first).collect()
    assert len(rows) == 20000
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.position for r in own) == list(range(len(own)))
        assert sum(r["size"] for r in own) == pytest.approx(sum(r["size"] for r in rows) / 4, rel=0.01)
    grown = sharding.assign_slots(sizes, 5, first)
    before, after = ({r.slot: r.shard for r in m.collect()} for m in (first, grown))
    assert before.keys() == after.keys()
    held = {r.slot: r["size"] for r in sizes.collect()}
    moved = [s for s in before if after[s] != before[s]]
    assert {after[s] for s in moved} == {4} and sum(held[s] for s in moved) < 0.22 * sum(held.values())
    assert sharding.assign_slots(sizes.limit(0), 4).count() == 0


def test_positions_are_gapless_where_half_of_all_rows_share_a_slot(spark):
    records = spark.range(8000).selectExpr("id key", "if(id % 2 = 0, 1L, 900L) size", "if(id % 2 = 0, null, id) content")
    placed = sharding.slotted(records, 4)
    rows = sharding.positions(placed, sharding.assign_slots(sharding.slot_sizes(placed), 4)).collect()
    assert len({r.virtual_slot for r in rows if r.content is None}) == 1
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.position for r in own) == list(range(len(own)))


def test_longest_url_rule_wins(spark):
    urls = {
        "http://A.com/x": "com/", "https://example.com/en/1": "example.com/en/", "http://www.example.com/en/": "www.example.com/en/",
        "http://m.example.com/en/?q": "example.com/en/", "x://a.net/fr/": "net/fr/", "http://a.com": None, "no scheme": None, None: None,
        "http://notexample.com/en/1": "com/", "http://a.org/": None,
    }
    pages = spark.createDataFrame([(u,) for u in urls] * 2, "url string")
    for row in url_filter.judge_urls(pages).collect():
        assert row.rule == urls[row.url]
        assert row.verdict == (url_filter.RULES[row.rule] if row.rule else row.verdict) and row.verdict in ("allow", "block")


def test_ids_equal_tiktoken_and_decode_back(documents, spark):
    vocabulary = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks={p: i for i, p in enumerate(vocabulary)}, special_tokens={})
    tokens = byte_bpe.encoded(documents.withColumn("copy", F.col("text")), vocabulary)
    for row in tokens.select("copy", "ids", "n_tokens", byte_bpe.decode(spark, F.col("ids"), vocabulary).alias("back")).collect():
        assert row.ids == plain.encode_ordinary(row["copy"] or "") and row.n_tokens == len(row.ids)
        assert bytes(row.back) == (row["copy"] or "").encode()


def test_targets_share_out_what_is_over(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 990)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 20 and sum(targets.values()) == pytest.approx(4500)
    assert targets[None] == 1980 and targets["b"] == pytest.approx(2500 / 3) and targets["c"] == pytest.approx(5000 / 3)


def test_inclusion_odds_follow_the_preference(spark):
    documents = spark.range(12000).selectExpr("id doc_id", "'a' source", "10L size", "element_at(array(1.0D, 2.0D, 6.0D), cast(id % 3 + 1 as int)) liking")
    targets = mixing.source_targets(mixing.source_sizes(documents))
    rows = mixing.mixed(documents, targets, F.col("doc_id"), F.col("liking")).collect()
    assert sum(r.copies for r in rows) == pytest.approx(18000, abs=1)
    odds = {}
    for liking in (1, 2, 6):
        own = [r.copies - 1 for r in rows if r.liking == liking]
        odds[liking] = sum(own) / (len(own) - sum(own))
    assert odds[2] / odds[1] == pytest.approx(2, rel=0.15) and odds[6] / odds[1] == pytest.approx(6, rel=0.15)


def test_size_and_variety_of_texts(documents):
    for row in documents.select("text", mixing.measured(F.col("text")).alias("m")).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        assert tuple(row.m) == (len(found), len(set(found)) / len(found) if found else 1.0)


def test_mix_comes_near_its_targets(spark):
    documents = spark.range(3000).selectExpr("id doc_id", "if(id < 2000, 'a', if(id < 2500, null, 'b')) source", "id % 50 size")
    targets = mixing.source_targets(mixing.source_sizes(documents))
    rows = mixing.mixed(documents, targets, F.col("doc_id")).collect()
    assert len(rows) == 3000 and {r.copies for r in rows} <= {0, 1, 2}
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(own[0].target, abs=50)


def test_archives_give_pages_back(spark, workdir):
    same = "<p>é</p>" * 300
    pages = [(1, "http://a.org/ b\r\nX: y", same), (2, None, same), (3, "http://c.org/", None), (4, "http://d.org/", "short"), (5, "", "short")]
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), workdir + "/w")
    records = spark.read.format("warc").load(workdir + "/w")
    rows = {r.record_id: r for r in records.collect()}
    assert [rows[f"<urn:page:{i}>"].record_type for i in range(1, 6)] == ["revisit"] + ["response"] * 4
    assert rows["<urn:page:1>"].refers_to == "<urn:page:2>" and rows["<urn:page:1>"].payload_length == len(same.encode())
    assert bytes(rows["<urn:page:2>"].payload).decode() == same and bytes(rows["<urn:page:3>"].payload) == b""
    assert rows["<urn:page:1>"].payload_digest == hashlib.sha1(same.encode()).hexdigest()
    heads = spark.read.format("warc").option("payload", "false").load(workdir + "/w").filter("record_type = 'revisit'")
    assert [r.record_id for r in heads.collect()] == ["<urn:page:1>"] and "payload" not in heads.columns


def test_near_copies_share_a_class(spark):
    base = prose(400, 3).split()
    near = [" ".join([*base[:k], "other", *base[k + 1 :]]) for k in range(0, 400, 40)]
    half = " ".join(base[:200]) + " " + prose(200, 4)
    texts = [" ".join(base), *near, half, prose(300, 5), " ".join(base), None, "", "hi"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.classified(rows).collect()}
    assert {classes[i] for i in [*range(11), 13]} == {0}
    assert [classes[i] for i in (11, 12, 14, 15, 16)] == [11, 12, 14, 14, 16]
    kept = near_duplicates.without_near_duplicates(rows.union(rows))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 11, 12, 14, 16]


def test_an_edit_in_repeated_lines_leaves_texts_alike(spark):
    for length, times in ((12, 40), (20, 100)):
        start, line = " ".join(f"word{i}" for i in range(500)), prose(length, 8)
        text = "\n".join([start, *[line] * times])
        edited = "\n".join([start, line.replace(line.split()[5], "other", 1), *[line] * (times - 1)])
        assert near_duplicates.alignment(text, edited) > 0.98
        rows = spark.createDataFrame([(1, text), (2, edited)], "doc_id long, text string")
        assert {r.class_id for r in near_duplicates.classified(rows).collect()} == {1}


def test_alignment_is_the_longest_common_subsequence(monkeypatch):
    def longest(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = list(accumulate(range(1, len(b) + 1), lambda best, j: max(best, row[j], row[j - 1] + (x == b[j - 1])), initial=0))
        return row[-1]

    monkeypatch.setattr(near_duplicates, "_PIECE", 7)  # several pieces for short texts
    rng = random.Random(1)
    alike = 0
    for _ in range(500):
        one = [rng.choice("abc") for _ in range(rng.randint(5, 90))]
        other = list(one)
        for _ in range(rng.randint(0, 20)):
            at = rng.randrange(len(other))
            other[at : at + rng.randint(0, 2)] = rng.choices("abcd", k=rng.randint(0, 2))
            other = other or ["a"]
        common = longest(one, other)
        exact, found = common / max(len(one), len(other)), near_duplicates.alignment(" ".join(one), " ".join(other))
        assert found == exact if exact >= near_duplicates.SIMILARITY else found < near_duplicates.SIMILARITY
        alike += exact >= near_duplicates.SIMILARITY
    assert 100 < alike < 450


def test_copies_with_changed_words_share_a_class(spark):
    rng = random.Random(2)
    rows, expected = [], {}
    for group in range(60):  # from 1 to 10 percent of the words changed, dropped or added
        words = prose(200 + 5 * group, 1000 + group).split()
        rows.append((100 * group, " ".join(words)))
        for copy, share in enumerate((0.01, 0.03, 0.05, 0.1), 1):
            changed = [w if rng.random() >= share else rng.choice(["", f"other{copy}", f"{w} more"]) for w in words]
            rows.append((100 * group + copy, " ".join(filter(None, changed))))
            expected[100 * group + copy] = 100 * group
    classes = {r.doc_id: r.class_id for r in near_duplicates.classified(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(classes[i] // 100 == i // 100 for i in classes)
    assert sum(classes[i] == first for i, first in expected.items()) >= 0.97 * len(expected)


def test_large_buckets_link_all_similar_texts(spark, monkeypatch):
    # Form letters: one long common part, and parts of their own that only pairs share.
    common = prose(300, 10)
    changed = lambda text, at: " ".join([*text.split()[:at], "other", *text.split()[at + 1 :]])
    letters = [common, *[changed(common, 10 * i) for i in range(20)]]
    for i in range(40):
        own = common + " " + prose(120, 100 + i)
        letters += [own, changed(own, 400)]
    ids = range(len(letters))
    similar = {(i, j) for i in ids for j in ids if i < j and near_duplicates.alignment(letters[i], letters[j]) >= near_duplicates.SIMILARITY}
    assert {(i, i + 1) for i in range(21, 101, 2)} == {(i, j) for i, j in similar if j > 20}
    rows = spark.createDataFrame(list(enumerate(letters)), "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "_sketches", lambda text: F.array(F.lit(1).cast("long")))  # one bucket for all
    for texts_in_block in (512, 8):
        monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", texts_in_block)
        classes = {r.doc_id: r.class_id for r in near_duplicates.classified(rows).collect()}
        assert classes == {i: 0 if i <= 20 else i - (i + 1) % 2 for i in ids}


def test_moved_text_is_less_alike_than_edited_text(spark):
    text = prose(400, 6)
    words = text.split()
    others = [text, " ".join([*words[:390], *["new"] * 10]), prose(400, 7), "", None]
    pairs = spark.createDataFrame([(text, o) for o in others] + [(None, "")], "a string, b string")
    alike = [r[0] for r in pairs.select(fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect()]
    assert alike[0] == 1 and 0.8 < alike[1] < 1 and alike[2] < 0.3 and alike[3:] == [0, 0, 1]


def test_plain_personal_data(spark):
    # Invented addresses and numbers.
    text = "mail a.b@c.example.com, ip 10.0.0.255 not 1.2.3.999, card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +1 (555) 010-9999."
    found = personal_data.plain_spans(text)
    assert [(k, text[s:e]) for k, s, e in found] == [
        ("email", "a.b@c.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")
    ]
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for odd in ("a@b@c.de x@y.z@w.v", "@@a@b.c", "a@b a@b.c-d.", "é.x@y.zé", "@" * 50 + "a@b.c"):
        assert [x[1:] for x in personal_data.plain_spans(odd)] == [m.span() for m in pattern.finditer(odd)]
    assert personal_data.redact("to a@b.c now", [(3, 8, "email")]) == "to <EMAIL> now"
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    texts = [r[0] for r in rows.select(personal_data.redacted(F.col("text"), personal_data.train(rows))).collect()]
    assert "4111 1111 1111 1111" not in texts[0] and texts[1:] == [None, ""]


def test_rules_tell_good_texts_from_bad_ones(spark):
    good = [(i, prose(100 + i, i), 1) for i in range(80)]
    bad = [(100 + i, "$$$ ".join(prose(60 + i, i).split()), 0) for i in range(40)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, label int")
    rows = rows.withColumn("statistics", quality_classifier.statistics(F.col("text")))
    model = quality_classifier.fit(rows.filter("doc_id % 2 = 0"))
    held = rows.filter("doc_id % 2 = 1").select("label", model.score(F.col("statistics")).alias("score")).collect()
    assert all((r.score >= 0.3) == (r.label == 1) for r in held)
    assert quality_classifier.fit(rows.filter("label = 1")).rules == ()
