"""The stages of the corpus pipeline on odd documents, all of them made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline as stages

#: Names that the operators use for columns of their own.
SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "n_words string, hit_items string, lang_pred string, others string, row string, kept string"
)


def words(start: int, n: int = 80) -> str:
    return " ".join(f"{'aeiou'[k % 5]}{'bcdfg'[k * 7 % 5]}w{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}q" for k in range(start, start + n))


def frame(spark, rows):
    full = [(i, text, lang, "web", len(text or ""), "mine", "too", "kept", "as", "it", "was") for i, text, lang in rows]
    return spark.createDataFrame(full, SCHEMA)


def left(df):
    assert all(tuple(r)[5:] == ("mine", "too", "kept", "as", "it", "was") for r in df.collect())
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    items = [("q1", words(2_000, 12)), ("q2", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_without_languages_all_documents_stay(spark, folder):
    rows = [(1, words(0), None), (2, None, None), (3, "", None)]
    docs = frame(spark, rows)
    kept = stages.keep_clear_language(spark, docs, folder)
    assert kept.columns == docs.columns and left(kept) == sorted(((i, t) for i, t, _ in rows), key=str)


def test_clear_languages_stay_and_are_filled_in(spark, folder):
    rows = [(i, f"mola keru tasi {i} mola tasi keru", "aa") for i in range(9)] + [(i, f"strix vund {i} grolz vund", "bb") for i in range(9, 18)]
    asked = [(20, "tasi keru mola keru tasi", None), (21, "12 34", "aa"), (22, None, "bb"), (20, "tasi keru mola keru tasi", None)]
    kept = stages.keep_clear_language(spark, frame(spark, rows + asked), folder)
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _ in rows} | {20}
    assert [r.lang for r in kept.where("doc_id = 20").collect()] == ["aa", "aa"]
    left(kept)


def test_a_language_of_copies_is_learned(spark):
    rows = [("mola keru tasi mola", "aa")] * 40_000 + [(f"strix vund {i} grolz", "bb") for i in range(50)]
    learned = stages.learn_languages(spark.createDataFrame(rows, "text string, lang string").repartition(4))
    assert sorted(learned) == ["aa", "bb"] and learned["aa"] == b"mola keru tasi mola"


def test_only_the_row_with_the_copy_goes(spark, folder):
    rows = [
        (5, words(0), "a"), (7, words(0) + " more", "a"),  # a near copy
        (7, words(500), "a"),  # the same id, a text of its own
        (3, words(900), "a"), (3, words(900), "a"),  # a repeated row
        (8, None, "a"), (9, None, "a"), (10, "", "a"), (None, words(0), "a"),
    ]
    kept = stages.keep_first_of_near_duplicates(spark, frame(spark, rows), folder)
    texts = left(kept)
    assert len(texts) == 6 and {(5, words(0)), (7, words(500)), (3, words(900)), (8, None), (9, None), (10, "")} <= set(texts)


def test_passages_are_cut_from_later_documents(spark, folder):
    rows = [(1, words(0), "a"), (2, f"before {words(0)} after", "a"), (3, words(0), "a"), (4, None, "a"), (5, "", "a")]
    docs = frame(spark, rows)
    got = {i: t for i, t in left(stages.cut_repeated_passages(spark, docs, folder))}
    assert got == {1: words(0), 2: "before  after", 4: "", 5: ""}


def test_benchmark_passages_go_with_their_documents(spark, folder):
    rows = [(1, words(0), "a"), (2, f"{words(0)} {words(2_000, 12)}", "a"), (3, None, "a"), (4, "", "a")]
    kept = stages.drop_benchmark_passages(spark, frame(spark, rows), folder)
    assert [i for i, _ in left(kept)] == [1, 3, 4]


def test_empty_tables_pass_every_stage(spark, folder):
    docs = frame(spark, [])
    for _, stage in stages.STAGES:
        assert stage(spark, docs, folder).count() == 0
