"""Jobs over the stored tables ``documents``, ``pages`` and ``benchmark``.

Each takes a session and the folder of the tables, applies one operator to the
whole table and returns its results, keyed by document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import (
    bpe,
    decontaminate,
    near_duplicates,
    page_text,
    quality,
    repeated_passages,
    source_divergence,
    source_mix,
    template_lines,
    token_alignment,
    token_counts,
    token_shards,
    url_filter,
)
from trafficlens.llm.storage import keep
from trafficlens.llm.words import text_of
from trafficlens.plans.tables import read_table
from trafficlens.session import work_dir

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512  # longest text that fits a training sequence

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.judge(docs).select("row.doc_id", *quality.COUNTS, "base_failed", "kept")


def drop_template_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur as boilerplate."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return template_lines.drop_boilerplate(docs).select("row.doc_id", "text", "n_lines", "n_dropped")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")


def round_trip_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ranks = tokenizer_file(RANKS)
    encoded = bpe.encode_texts(docs, ranks).select("row.doc_id", "ids")
    return bpe.decode_ids(encoded, ranks).select(
        "row.doc_id",
        F.size("row.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("row.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, tables_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, with a cache of counts; a new one by default."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, cache or work_dir(spark, "token-counts"), tokenizer_file(TOKENIZER))
    return counted.select(
        "row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    )


def write_token_shards(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the documents' ids to shard files and describe what the files hold."""
    folder = folder or work_dir(spark, "token-shards")
    token_shards.write_shards(read_table(spark, tables_dir, "documents"), folder, tokenizer_file(TOKENIZER))
    return token_shards.read_shards(spark, folder)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("row.doc_id", "n_words", *decontaminate.summary())


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.link_documents(docs, shingle=4)


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that repeat."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select(
        "row.doc_id",
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        F.try_validate_utf8(F.col("kept").cast("string")).alias("text"),
    )


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    extracted = page_text.extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return extracted.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into the training mix."""
    docs = read_table(spark, tables_dir, "documents")
    words = F.regexp_count(text_of("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = keep(docs.select("doc_id", "source", words.alias("size")), "document-sizes")
    return source_mix.mix_sources(sized).select("row.doc_id", "row.size", "source_size", "target", "taken")


def compare_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(docs, tokenizer_file(TOKENIZER), tokenizer_file(PIECES))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    weighed = token_alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return weighed.select("row.doc_id", *counts, "groups_sha256")


def compare_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and by which words."""
    return source_divergence.compare_sources(read_table(spark, tables_dir, "documents"))
