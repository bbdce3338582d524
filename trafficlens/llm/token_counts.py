"""Token counts with a cache keyed by content and tokenizer digests.

Counting joins the documents' digests to the stored counts, encodes each
missing text once and appends its count to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.words import text_of

CACHE_SCHEMA = "tokenizer_digest string, text_digest string, n_tokens bigint"


def tokenizer_digest(path: str) -> str:
    """Digest of the tokenizer file: a changed file never meets old counts."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _counter(path: str):
    """Adds n_tokens to batches of (text_digest, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)

            def count(texts):
                return [len(model.encode(t)) for t in texts]
        else:
            from trafficlens.llm.chunks import text_encoder

            encoder = text_encoder(path)

            def count(texts):
                return [len(ids) // encoder.dtype.itemsize for ids in encoder.encode(texts)]

        for batch in batches:
            texts = (v.as_py() for v in batch["text"])
            counts = pa.array(count(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["text_digest"], counts], ["text_digest", "n_tokens"])

    return run


def read_cache(spark, cache: str) -> DataFrame:
    """The stored counts; none when the cache doesn't exist yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, cache: str, tokenizer: str, text: str = "text") -> DataFrame:
    """``row`` (all input columns as one struct), n_bytes and n_tokens per document.

    ``cache`` is a folder that all executors share. ``tokenizer`` is a local
    file present on every machine: ``.json`` for tokenizers, ``.model`` for
    sentencepiece. No special tokens are added, nothing is cut or padded. A
    NULL text counts as the empty text. The content needs no normalising: the
    tokenizers see every byte, so only equal texts share a count.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(os.path.abspath(tokenizer))
    rows = docs.select(F.struct("*").alias("row"), text_of(text).alias("text"))
    rows = rows.withColumn("text_digest", F.sha2("text", 256))
    known = read_cache(spark, cache).where(F.col("tokenizer_digest") == version)
    missing = rows.select("text_digest", "text").join(known, "text_digest", "left_anti")
    counted = missing.dropDuplicates(["text_digest"]).mapInArrow(
        _counter(tokenizer), "text_digest string, n_tokens bigint"
    )
    counted.select(F.lit(version).alias("tokenizer_digest"), "text_digest", "n_tokens").write.mode("append").parquet(
        cache
    )
    # Two runs that fill the cache at once may both store a text's count.
    known = read_cache(spark, cache).where(F.col("tokenizer_digest") == version).groupBy("text_digest")
    known = known.agg(F.max("n_tokens").alias("n_tokens"))
    rows = rows.select("row", "text_digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return rows.join(known, "text_digest").select("row", "n_bytes", "n_tokens")
