"""Benchmark decontamination with a positional inverted index.

Benchmark terms are counted in the training documents first. Each window of an
item is searched from its two rarest terms, so the index holds postings (term,
document, position) for these alone. The postings of the rarest one, shifted by
the term's place in the item, are intersected with those of the other. What is
left is compared word by word, which gives the exact passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.storage import keep
from trafficlens.llm.words import letter_words, text_of

WINDOW = 10  # words in a row that count as a leaked passage


def _terms(words: DataFrame) -> DataFrame:
    return words.select("*", F.posexplode("words").alias("position", "term")).drop("words")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings term_id, doc_id, position of ``docs`` (doc_id, words) for
    ``terms`` (term, term_id), stored in the shared work folder.

    Each file covers the documents of one task, so building it moves no rows.
    """
    postings = _terms(docs).join(terms, "term").select("term_id", "doc_id", F.col("position").cast("int"))
    return keep(postings, "positional-index")


def _anchors(items: DataFrame, terms: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The rarest term of every window with the next rarest one.

    Windows that overlap mostly share them, so an item has a few rows.
    """
    places = _terms(items).join(terms, "term").join(counts, "term_id", "left")
    places = places.select(
        "item",
        F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term_id", F.col("position").alias("at")).alias("place"),
    )
    ahead = Window.partitionBy("item").orderBy("place.at").rowsBetween(0, window - 1)
    windows = places.select("item", F.sort_array(F.collect_list("place").over(ahead)).alias("places"), F.col("place.at"))
    length = Window.partitionBy("item")
    windows = windows.withColumn("n", F.max("at").over(length) + 1).where(F.col("at") + F.least(F.lit(window), "n") <= F.col("n"))
    # Two different terms tell more than two places of one term.
    second = F.get(F.filter("places", lambda p: p["term_id"] != F.get("places", F.lit(0))["term_id"]), F.lit(0))
    first = F.get("places", F.lit(0))
    return (
        windows.where(first["count"] > 0)  # a term that no document holds rules the window out
        .select(
            "item",
            first["term_id"].alias("term_id"),
            first["at"].alias("at"),
            F.coalesce(second, first)["term_id"].alias("next_id"),
            F.coalesce(second, first)["at"].alias("next_at"),
        )
        .distinct()
    )


def _passages(words: Column, found: Column) -> Column:
    """Runs of words equal to an item's, one struct (item_ids, first, last) each."""

    def runs(hit: Column) -> Column:
        n = F.size(hit["words"])
        # Places of the item where the document differs; one lies behind its end.
        differs = F.filter(
            F.sequence(F.lit(0), n),
            lambda q: ~F.coalesce(F.get(words, hit["start"] + q) == F.get(hit["words"], q), F.lit(False)),
        )
        between = F.transform(
            F.array(F.concat(F.array(F.lit(-1)), differs)),
            lambda ends: F.transform(
                F.sequence(F.lit(1), F.size(ends) - 1),
                lambda k: F.struct(
                    hit["item_ids"].alias("item_ids"),
                    (hit["start"] + F.get(ends, k - 1) + 1).alias("first"),
                    (hit["start"] + F.get(ends, k) - 1).alias("last"),
                ),
            ),
        )
        return F.filter(F.flatten(between), lambda run: run["last"] - run["first"] + 1 >= F.least(hit["window"], n))

    return F.flatten(F.transform(found, runs))


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """``row`` (all input columns as one struct), n_words, passages, near_ids.

    ``passages`` lists structs (item_ids, first, last): at least ``window``
    words in a row as in the item, or the whole item when it has fewer words,
    with the places of the first and last word in the document, from 0.
    ``near_ids`` lists items of which the two rarest words of a window stand as
    far apart as in the item, give or take ``window`` words.

    NULL or empty texts have no words and no passages; so do items without
    words. Items with equal words are searched once and all reported.
    """
    listed = benchmark.select(F.col(item_id).alias("item_id"), letter_words(text_of(item_text)).alias("words"))
    items = listed.where(F.size("words") > 0).groupBy(F.xxhash64("words").alias("item"))
    items = keep(items.agg(F.first("words").alias("words"), F.collect_list("item_id").alias("item_ids")), "items")
    terms = keep(_terms(items).select("term", F.xxhash64("term").alias("term_id")).distinct(), "item-terms")
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("text"))
    texts = texts.select("doc_id", letter_words(F.col("text")).alias("words"))
    counts = keep(_terms(texts).groupBy("term").count().join(terms, "term").select("term_id", "count"), "term-counts")
    anchors = keep(_anchors(items, terms, counts, window), "item-anchors")
    searched = anchors.select(F.explode(F.array("term_id", "next_id")).alias("term_id")).distinct()
    index = build_index(texts, keep(terms.join(searched, "term_id"), "searched-terms"))

    rarest = index.join(anchors, "term_id").select(
        "item", "doc_id", (F.col("position") - F.col("at")).alias("start"), "next_id", "next_at"
    )
    following = index.withColumnRenamed("term_id", "next_id").join(
        anchors.select("next_id", "next_at", "item").distinct(), "next_id"
    )
    following = following.select(
        "item", "doc_id", (F.col("position") - F.col("next_at")).alias("start"), "next_id", "next_at"
    )
    rarest, following = keep(rarest.distinct(), "rarest-terms"), keep(following, "next-terms")
    exact = rarest.join(following, ["item", "doc_id", "start", "next_id", "next_at"], "left_semi")
    exact = exact.select("item", "doc_id", "start", F.lit(True).alias("exact"))
    near = _near(rarest, following, window).select("item", "doc_id", F.lit(0).alias("start"), F.lit(False).alias("exact"))
    found = exact.union(near).distinct().join(items, "item")
    hit = F.struct("start", "words", "item_ids", F.lit(window).alias("window"))
    found = found.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("exact"), hit)).alias("_found"),
        F.array_distinct(F.flatten(F.collect_list(F.when(~F.col("exact"), F.col("item_ids"))))).alias("_near"),
    )
    found = keep(found.withColumnRenamed("doc_id", "_doc_id"), "passage-candidates")

    # Candidates grow with the documents, so they are merged at every size.
    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.join(found.hint("merge"), F.col(f"row.{doc_id}").eqNullSafe(F.col("_doc_id")), "left")
    rows = rows.select("row", letter_words(text_of(f"row.{text}")).alias("_words"), "_found", "_near")
    none = F.array()
    return rows.select(
        "row",
        F.size("_words").cast("long").alias("n_words"),
        F.coalesce(_passages(F.col("_words"), F.col("_found")), none).alias("passages"),
        F.coalesce("_near", none).alias("near_ids"),
    )


def _near(rarest: DataFrame, following: DataFrame, distance: int) -> DataFrame:
    """Items and documents in which the two terms stand about as far apart as in
    the item, give or take ``distance`` words.

    Places fall into blocks of ``distance`` words, so that only neighbours meet.
    """
    block = F.floor(F.col("start") / distance)
    first = rarest.withColumn("block", block)
    second = following.withColumn("block", F.explode(F.array(block - 1, block, block + 1)))
    second = second.withColumnRenamed("start", "next_start")
    pairs = first.join(second, ["item", "doc_id", "next_id", "next_at", "block"])
    return pairs.where(F.abs(F.col("start") - F.col("next_start")) <= distance).select("item", "doc_id").distinct()


def summary() -> list[Column]:
    """Columns over the result of :func:`find_passages`: n_hit (words inside
    passages), n_items, items_sha256 (of the item ids, sorted as strings and
    joined by commas), contaminated, and n_near_items."""
    places = F.transform("passages", lambda p: F.sequence(p["first"], p["last"]))
    n_hit = F.size(F.array_distinct(F.flatten(places))).cast("long")
    ids = F.array_distinct(F.flatten(F.transform("passages", lambda p: p["item_ids"])))
    listed = F.array_join(F.sort_array(ids.cast("array<string>")), ",")
    return [
        n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
        F.size("near_ids").cast("long").alias("n_near_items"),
    ]
