"""Every document operator and pipeline stage on empty tables, and on odd rows beside columns with clashing names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tableprep.llm import byte_bpe, mixing, near_duplicates, personal_data, quality_classifier, quality_rules, sharding, url_filter, warc

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = (
    "_a _id _part _range _rank _row _source _upto a all_pass b bucket class class_id copies copies_left copy cut cutoffs digest first_id "
    "held host ids label labels level node none ratio rule s score size sketches source_size statistics target verdict weight window"
).split()

# Made-up rows: nulls in every column, a repeated row, a repeated id, equal texts, and a very long text.
ROWS = [
    (None, None, None, None, None),
    (1, None, "en", "a", None),
    (2, "", None, "a", 0),
    (3, "one", "en", None, 3),
    (3, "one", "en", None, 3),
    (3, "two words", "en", "b", 9),
    (4, "one", "de", "b", 3),
    (None, "call +1 555 010 9999 or mail me@example.com now", "en", "b", 47),
    (5, "amber birch cedar delta " * 40_000, "en", "a", 960_000),
    (6, "x" * 300_000, "en", "a", 300_000),
]


def clashing(df):
    return df.select("*", *[F.lit("kept").alias(name) for name in CLASHING if name not in df.columns])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(3, 1, 0), (3, 0, 0), (5, 0, None), (6, None, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def odd(spark):
    return clashing(spark.createDataFrame(ROWS, DOCUMENTS))


@pytest.fixture(scope="module")
def none(spark):
    return clashing(spark.createDataFrame([], DOCUMENTS))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=lambda stage: stage.__name__)
def test_stages_take_odd_rows_and_empty_tables(spark, odd, none, tables, stage):
    assert stage(spark, none, tables).count() == 0
    result = stage(spark, odd, tables)
    if stage is not corpus_pipeline.tokenise:
        assert result.columns == list(corpus_pipeline.COLUMNS)
    expected = {
        "drop_near_duplicates": [None, 1, 3, 3, 5, 6],
        "redact_personal_data": [None, None, 1, 2, 3, 3, 3, 4, 5, 6],
        "tokenise": [None, None, 1, 2, 3, 3, 3, 4, 5, 6],
    }
    ids = sorted((r.doc_id for r in result.select("doc_id").collect()), key=lambda i: (i is not None, i))
    assert ids == expected.get(stage.__name__, ids)


def test_operators_keep_clashing_columns(spark, odd, none):
    kept = near_duplicates.without_near_duplicates(odd)
    assert kept.columns == odd.columns and {r._row for r in kept.collect()} == {"kept"}
    sized = odd.withColumn("size", F.length("text").cast("bigint"))
    mix = mixing.mixed(sized, mixing.source_targets(mixing.source_sizes(sized)), F.col("doc_id"))
    assert mix.count() == len(ROWS) and {r._rank for r in mix.collect()} == {"kept"}
    broken = quality_rules.apply_cutoffs(
        odd.select("*", quality_rules.text_statistics(F.col("text")).alias("t")).select("*", "t.*"),
        spark.createDataFrame([(None, "x", 0.5)], "stratum string, rule string, cutoff double"),
        "lang",
    )
    assert broken.count() == len(ROWS) and {r.none for r in broken.collect()} == {"kept"}
    records = odd.selectExpr("*", "doc_id key", "length(text) content", "1L hot", "2 number").withColumn("size", F.lit(1))
    placed = sharding.slotted(records, 2)
    numbered = sharding.positions(placed, sharding.assign_slots(sharding.slot_sizes(placed), 2))
    assert numbered.count() == len(ROWS) and {(r.hot, r.number) for r in numbered.collect()} == {(1, 2)}
    urls = odd.withColumn("url", F.lit("http://a.org/x"))
    assert {r._id for r in url_filter.judge_urls(urls).collect()} == {"kept"}
    assert url_filter.judge_urls(none.withColumn("url", F.lit(None).cast("string"))).count() == 0


def test_queries_take_empty_and_odd_tables(spark, workdir):
    for name, rows in (("none", []), ("odd", ROWS)):
        root = f"{workdir}/{name}"
        spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame([(3, 1, 0)] * bool(rows), "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
        for query in (
            sharding.document_shards,
            mixing.document_mix,
            quality_rules.document_quality,
            byte_bpe.document_tokens,
            near_duplicates.document_classes,
            quality_classifier.document_scores,
            personal_data.document_spans,
        ):
            assert query(spark, root).count() == len(rows), (name, query.__name__)


def test_archives_of_no_pages_hold_no_records(spark, workdir):
    warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), os.path.join(workdir, "w"))
    assert spark.read.format("warc").load(os.path.join(workdir, "w")).count() == 0
