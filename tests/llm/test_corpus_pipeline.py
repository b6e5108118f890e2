"""Each stage of the corpus pipeline on documents made up for the test, odd rows included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars int, kept string"
RNG = random.Random(8)
PROSE = ["the river runs past old houses and people walk there in the evening " + " ".join(RNG.choices("abcdefghij", k=5)) + f" {n}" for n in range(12)]
LEAK = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("b1", LEAK), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def docs(spark, texts, lang="en"):
    return spark.createDataFrame([(i, text, lang, len(text or ""), "x") for i, text in texts], SCHEMA)


def kept(found):
    assert found.columns == ["doc_id", "text", "lang", "n_chars", "kept"]
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_documents_without_a_language_go(spark, tables):
    clean = [*enumerate(PROSE), (3, PROSE[3]), (40, "Hi"), (41, "猫")]
    given = docs(spark, [*clean, (50, None), (51, ""), (52, "12 !? 34")]).unionByName(docs(spark, [(60, PROSE[0])], None))
    found = pipeline.keep_known_languages(spark, given, tables)
    assert kept(found) == sorted([*clean, (60, PROSE[0])], key=str)
    assert {r.lang for r in found.collect()} == {"en"}
    assert pipeline.keep_known_languages(spark, given.limit(0), tables).count() == 0


def test_one_of_near_copies_stays(spark, tables):
    long = " ".join(PROSE)
    found = pipeline.drop_near_duplicates(spark, docs(spark, [(5, long), (2, long + " more"), (2, long + " more"), (7, None), (8, ""), (9, "else")]), tables)
    assert kept(found) == sorted([(2, long + " more"), (7, None), (8, ""), (9, "else")], key=str)


def test_documents_with_benchmark_passages_go(spark, tables):
    clean = [(1, "one two three"), (2, None), (3, ""), (4, PROSE[0]), (4, PROSE[0])]
    assert kept(pipeline.drop_contaminated(spark, docs(spark, [*clean, (5, f"It says: {LEAK.upper()}!")]), tables)) == sorted(clean, key=str)


def test_personal_data_is_replaced_and_nothing_dropped(spark, tables):
    given = [(1, "Mail ann@example.org or +1 (826) 555-4081."), (2, None), (3, ""), (4, PROSE[0]), (4, PROSE[0])]
    expected = [(1, "Mail <email> or <phone>."), *given[1:]]
    assert kept(pipeline.redact_personal_data(spark, docs(spark, given), tables)) == sorted(expected, key=str)


def test_every_row_is_packed(spark, tables):
    packed = pipeline.pack_sequences(spark, docs(spark, [(1, "some words"), (2, None), (3, ""), (3, "")]), tables).collect()
    assert sorted(r.doc_id for r in packed) == [1, 2, 3, 3]
