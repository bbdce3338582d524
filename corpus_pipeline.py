"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import bpe, decontaminate, near_duplicates, quality, template_lines
from trafficlens.llm.jobs import RANKS, tokenizer_file
from trafficlens.llm.storage import keep, select_rows
from trafficlens.llm.words import text_of
from trafficlens.plans.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without boilerplate lines; those that held nothing else go."""
    cleaned = template_lines.drop_boilerplate(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    row = F.struct(*[changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])
    return select_rows(cleaned.withColumn("row", row), (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, one with the least id.

    Rows are linked by a key of id and text, so neither repeated rows nor
    different texts under one id go by the id alone.
    """
    keyed = docs.select(F.xxhash64("doc_id", text_of("text")).alias("key"), F.struct("*").alias("row"))
    linked = near_duplicates.link_documents(keyed.select("key", "row.text"), "key")
    linked = linked.select(F.col("doc_id").alias("key"), "component_id").distinct()
    ids = keyed.select("key", "row.doc_id").distinct()
    least = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "key"))
    kept = linked.join(ids, "key").groupBy("component_id").agg(least.alias("least")).select("least.key")
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontaminate.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return select_rows(found, F.size("passages") == 0)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    encoded = bpe.encode_texts(docs, tokenizer_file(RANKS))
    return encoded.select("row.doc_id", "row.lang", "row.source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_documents),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
