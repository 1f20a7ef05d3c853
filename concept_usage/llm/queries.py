"""The corpus operators applied to a folder of snapshots.

Each function takes the session and the folder, reads whole tables, and returns
the operator's result in a compact form: ids, counts and digests, not texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concept_usage.llm.batches import batch_documents
from concept_usage.llm.decontamination import find_contamination
from concept_usage.llm.language_id import identify_languages, learn_languages
from concept_usage.llm.lm_scoring import score_documents
from concept_usage.llm.ngram_join import near_duplicates
from concept_usage.llm.packing import pack_documents
from concept_usage.llm.page_text import extract_text
from concept_usage.llm.quality import judge_quality
from concept_usage.llm.repeated_passages import remove_repeats
from concept_usage.llm.sharding import assign_shards
from concept_usage.llm.staging import staged
from concept_usage.llm.token_files import read_token_digests, write_token_files
from concept_usage.llm.tokens import tokenizer_spec
from concept_usage.llm.warc import read_pages, write_archives
from concept_usage.session import fresh_work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def in_fold(modulus: int, fold: int = 2) -> Column:
    """Whether a document is held out: the CRC-32 of its id leaves this remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == fold, F.lit(False))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe what the files hold."""
    path = fresh_work_dir(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_spec(), end_id=0)
    return read_token_digests(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack_documents(documents(spark, folder), tokenizer_spec(), length=1024, end_id=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, folder)
    learned = learn_languages(docs.where(~in_fold(4)))
    return identify_languages(docs.select("doc_id", "text"), learned).select(
        "doc_id", in_fold(4).alias("held_out"), "lang_pred", F.col("lang_margin").alias("score"), "lang_clear"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and describe the records that are read back."""
    path = fresh_work_dir(spark, "web-archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_pages(spark, path).drop("payload")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark too, and in which items."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    return judge_quality(documents(spark, folder)).drop("lang", "source")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language-model score of every document, learned from six sevenths of them."""
    scores = score_documents(documents(spark, folder), ~in_fold(7))
    return scores.withColumn("held_out", in_fold(7)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    with batch_documents(documents(spark, folder)) as corpus:
        return staged(
            remove_repeats(corpus).select(
                "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
            ),
            "documents-without-repeats",
        )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word phrases are 85% alike."""
    found = near_duplicates(documents(spark, folder), size=4, percent=85)
    return found.withColumnRenamed("n_ngrams", "n_shingles")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal size, equal texts together."""
    shard = assign_shards(documents(spark, folder), shards=8)
    return shard.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
