"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before has kept, and the
folder of snapshots. ``run`` writes what a stage keeps before the next one reads it.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concept_usage.llm.batches import batch_documents
from concept_usage.llm.decontamination import find_contamination
from concept_usage.llm.language_id import identify_languages, learn_languages
from concept_usage.llm.ngram_join import near_duplicates
from concept_usage.llm.packing import pack_documents
from concept_usage.llm.repeated_passages import remove_repeats
from concept_usage.llm.staging import staged
from concept_usage.llm.tokens import tokenizer_spec


def _bundled(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as ``others``, so that no operator takes them for its own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def _unbundled(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs``, in order, from rows that ``_bundled`` made."""
    whole = {"doc_id": F.col("doc_id"), "text": F.col("text")} | changed
    return found.select(*(whole.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns))


def keep_clear_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that no language fits clearly; fill in the language where it is missing.

    A null text, an empty one and one without letters fit no language. Repeated rows are
    judged alike. If no document has a language, there is nothing to learn from and all stay.
    """
    languages = learn_languages(docs)
    if not languages:
        return docs
    found = identify_languages(_bundled(docs), languages).where("lang_clear")
    return _unbundled(found, docs, lang=F.coalesce("others.lang", "lang_pred"))


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Null texts and texts without words are like nothing and stay. Of rows that repeat both
    id and text one stays, and a row without an id gives way to others. Rows that only share their id are judged apart, each by its own text.
    """
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), size=5, percent=80)
    groups = staged(groups.select(F.col("doc_id").alias("row"), "component_id"), "near-duplicate-rows")
    ids = docs.select(row.alias("row"), F.col("doc_id").alias("id"))
    rank = F.struct(F.col("id").isNull(), "id", "row")
    first = groups.join(ids, "row").groupBy("component_id").agg(F.min(rank)["row"].alias("first_row"))
    later = groups.join(first, "component_id").where("row <> first_row").select(F.col("row").alias("later_row"))
    kept = docs.join(later, row == later["later_row"], "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left.

    Earlier means a smaller id, so rows that share their id cut nothing from each other. A
    null text becomes empty; documents that were empty before stay.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    with batch_documents(docs, carry=others) as corpus:
        left = remove_repeats(corpus, characters=True).where("n_removed = 0 or length(kept) > 0")
        text = left.select("doc_id", F.col("kept").cast("string").alias("text"), "rest.*")
        return staged(text.withColumn("n_chars", F.length("text")), "cut-documents").select(
            *(F.col(f.name).cast(f.dataType) for f in docs.schema)
        )


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Null and empty texts hold none and stay. Repeated rows are judged alike.
    """
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _unbundled(find_contamination(_bundled(docs), benchmark).where("n_hit = 0"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1,024 tokens.

    An empty or null text is packed as the single token that ends it. Repeated rows are
    packed as often as they occur.
    """
    return pack_documents(docs, tokenizer_spec(), length=1024, end_id=2)


STAGES = [
    ("language_id", keep_clear_language),
    ("ngram_jaccard_join", keep_first_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in the folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace("_", "-"))
    return docs
