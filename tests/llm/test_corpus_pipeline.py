"""The corpus pipeline on small made-up documents: what each stage drops and what it keeps."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _prose(seed, words=120):
    """Made-up text of distinct words, so that no rule but the one under test applies."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=7)) for _ in range(words))


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    """Documents with repeated and missing ids, copies, a benchmark passage and lines to clean."""
    path = str(tmp_path_factory.mktemp("corpus"))
    passage = _prose("benchmark", 30)
    texts = [
        (1, _prose(1), "a"), (1, _prose(2), "a"), (None, _prose(3), "b"), (None, _prose(4), None), (5, _prose(5), "b"), (5, _prose(5), "b"),
        (6, _prose(5) + " end", "b"), (7, _prose(7) + " " + passage + " " + _prose(8), "a"), (7, _prose(9), "a"), (8, None, "a"), (9, "", None),
        (10, "too short", "b"), (11, _prose(11) + "\nhome | news | sports | about\n" + _prose(12), "c"),
    ]
    rows = [(i, t, "en", s, len(t or "")) for i, t, s in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_all_but_what_they_are_for(spark, source_dir):
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    clean = pipeline.clean_lines(spark, docs, source_dir)
    assert clean.columns == docs.columns
    assert clean.count() == docs.count() - 3
    assert clean.where("text like '%sports%'").isEmpty()

    unique = pipeline.drop_near_duplicates(spark, clean, source_dir).cache()
    assert unique.columns == docs.columns
    assert sorted(row.text[:60] for row in unique.collect()) == sorted(_prose(i)[:60] for i in (1, 2, 3, 4, 5, 7, 9, 11))

    free = pipeline.drop_leaks(spark, unique, source_dir)
    assert free.columns == docs.columns
    assert sorted(row.text[:60] for row in free.collect()) == sorted(_prose(i)[:60] for i in (1, 2, 3, 4, 5, 9, 11))


def test_cleaning_keeps_columns_named_like_its_own(spark, source_dir):
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    named = docs.selectExpr("*", "source AS quality", "doc_id AS others")
    clean = pipeline.clean_lines(spark, named, source_dir)
    assert clean.columns == named.columns
    assert clean.where("quality <=> source AND others <=> doc_id").drop("quality", "others").exceptAll(pipeline.clean_lines(spark, docs, source_dir)).isEmpty()
    assert clean.count() == docs.count() - 3


def test_mix_repeats_whole_rows(spark, source_dir):
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").where("length(text) > 100")
    mixed = pipeline.mix(spark, docs, source_dir)
    assert mixed.columns == docs.columns
    given, taken = Counter(docs.collect()), Counter(mixed.collect())
    assert all(count <= 3 * given[row] for row, count in taken.items())
    words = lambda rows: sum(len(row.text.split()) * count for row, count in rows.items())
    assert abs(words(taken) - words(given)) <= 4 * 300


def test_run_shards_every_copy(spark, source_dir):
    placed = pipeline.run(spark, source_dir).collect()
    assert placed and all(0 <= row.shard < 16 for row in placed)
    given = {row.text for row in spark.read.parquet(f"{source_dir}/documents.parquet").collect()}
    assert sum(row.text in given for row in placed) >= len(placed) - 3
    assert len({(row.shard, row.slot) for row in placed}) == len(placed)


def test_no_documents(spark, source_dir, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{source_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
