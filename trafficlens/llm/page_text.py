"""Main text of web pages by templates deduced from the pages of a host.

The texts of a page, with the elements around them, are its tokens. Tokens that
occur equally often on each page of a host share an occurrence vector and form an
equivalence class. A class is valid where its tokens keep their order and don't
overlap another class on any page. The valid classes, nested as they are, make up
the host's template; what it leaves open are slots, which hold the content.

Pages with the same story count once, so a story isn't taken for template because
it was fetched again. Vectors are never gathered: a vector is summed up as a
number, to which each page adds its part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trafficlens.llm.page_blocks import Block, page_blocks
from trafficlens.llm.storage import keep
from trafficlens.llm.url_filter import url_host
from trafficlens.llm.words import text_of

MIN_STORIES = 2  # different stories that a template stands around
MIN_SHARE = 0.5  # of the host's stories around which a class is found
MIN_MAIN_SHARE = 0.9  # the same for texts inside elements that are marked as the article
MIN_MAIN_STORIES = 5

TOKENS_SCHEMA = "host string, story bigint, token bigint, n bigint, at int, main boolean, chars bigint, link_chars bigint"


def _token(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(map(str, parts))) - (1 << 63)


def _story(blocks: list[Block]) -> int:
    """Equal for pages whose longest text is the same."""
    return _token(max((b.text for b in blocks if not b.aside), key=len, default=""))


def _page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (host, html) to the tokens of each page: texts with how often they
    occur and where first, and slots with their characters."""
    for batch in batches:
        rows: list[tuple] = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
            blocks = page_blocks(html.as_py())
            story = _story(blocks)
            texts = [_token(b.path, b.text) for b in blocks]
            first = {token: at for at, token in reversed(list(enumerate(texts)))}
            for token, n in Counter(texts).items():
                rows.append((host, story, token, n, first[token], blocks[first[token]].main, None, None))
            chars, links = Counter(), Counter()
            for block in blocks:
                chars[_token(block.path)] += len(block.text)
                links[_token(block.path)] += block.link_chars
            rows += [(host, story, slot, 1, None, None, n, links[slot]) for slot, n in chars.items()]
        types = [pa.string(), *[pa.int64()] * 3, pa.int32(), pa.bool_(), pa.int64(), pa.int64()]
        columns = list(zip(*rows, strict=True)) or [[]] * len(types)
        names = [column.split(" ")[0] for column in TOKENS_SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _valid_tokens(texts: DataFrame, stories: DataFrame) -> DataFrame:
    """host, token of the texts in valid classes that stand around enough stories."""
    part = F.xxhash64("story", "n").cast("decimal(38,0)")
    vectors = texts.groupBy("host", "token").agg(
        F.sum(part).alias("vector"), F.count("*").alias("around"), F.bool_or("main").alias("main")
    )
    share = F.when(F.col("main"), MIN_MAIN_SHARE).otherwise(MIN_SHARE) * F.col("stories")
    least = F.when(F.col("main"), MIN_MAIN_STORIES).otherwise(MIN_STORIES)
    common = vectors.join(stories, "host").where((F.col("around") >= least) & (F.col("around") >= share))
    placed = texts.join(keep(common.select("host", "token", "vector"), "common-texts"), ["host", "token"])

    # On every page: the place of each token in its class, and from where to where the class goes.
    in_class = Window.partitionBy("host", "story", "vector")
    placed = placed.select(
        "host",
        "story",
        "vector",
        "token",
        F.row_number().over(in_class.orderBy("at")).alias("place"),
        F.min("at").over(in_class).alias("first"),
        F.max("at").over(in_class).alias("last"),
    )
    # A class overlaps another that began before it and ends within it.
    before = Window.partitionBy("host", "story").orderBy("first").rangeBetween(Window.unboundedPreceding, -1)
    open_ends = F.collect_set("last").over(before)
    overlaps = F.exists(open_ends, lambda end: (end > F.col("first")) & (end < F.col("last")))
    judged = placed.withColumn("overlaps", F.coalesce(overlaps, F.lit(False)))
    tokens = judged.groupBy("host", "vector", "token").agg(
        (F.min("place") == F.max("place")).alias("in_order"), F.bool_or("overlaps").alias("overlaps")
    )
    return tokens.where(F.col("in_order") & ~F.col("overlaps")).select("host", "token")


def deduce_templates(pages: DataFrame) -> DataFrame:
    """host, fixed, menus for ``pages`` (host, html).

    ``fixed`` are the texts of the host's template, ``menus`` those of its slots
    that mostly hold links.
    """
    tokens = pages.mapInArrow(_page_tokens, TOKENS_SCHEMA).groupBy("host", "story", "token")
    tokens = tokens.agg(
        F.max("n").alias("n"),
        F.min("at").alias("at"),
        F.bool_or("main").alias("main"),
        F.max("chars").alias("chars"),
        F.max("link_chars").alias("link_chars"),
    )
    tokens = keep(tokens, "page-tokens")
    stories = tokens.select("host", "story").distinct().groupBy("host").agg(F.count("*").alias("stories"))
    fixed = _valid_tokens(tokens.where(F.col("at").isNotNull()), stories)
    fixed = fixed.groupBy("host").agg(F.collect_list("token").alias("fixed"))
    menus = tokens.where(F.col("at").isNull()).groupBy("host", "token").agg(
        F.sum("chars").alias("chars"), F.sum("link_chars").alias("link_chars"), F.count("*").alias("around")
    )
    menus = menus.join(stories, "host").where(
        (2 * F.col("link_chars") > F.col("chars"))
        & (F.col("around") >= MIN_STORIES)
        & (F.col("around") >= MIN_SHARE * F.col("stories"))
    )
    menus = menus.groupBy("host").agg(F.collect_list("token").alias("menus"))
    return stories.select("host").join(fixed, "host", "left").join(menus, "host", "left")


def main_blocks(blocks: list[Block], fixed: set[int], menus: set[int]) -> list[str]:
    """The texts in the template's slots, without menus. An element marked as the
    article tells which slots to take."""
    slots = [b for b in blocks if not b.aside and _token(b.path, b.text) not in fixed]
    marked = [b.text for b in slots if b.main]
    return marked or [b.text for b in slots if _token(b.path) not in menus]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, fixed, menus in zip(batch["html"], batch["fixed"], batch["menus"], strict=True):
            blocks = page_blocks(html.as_py())
            texts.append("\n".join(main_blocks(blocks, set(fixed.as_py() or ()), set(menus.as_py() or ()))))
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``row`` (all input columns as one struct) and ``text`` of every page.

    Blocks are joined by a line break, white space inside them is one space.
    The text is empty for a NULL or empty page and for one without content.
    Pages without a host share one template. Repeated rows and copies of a page
    get equal texts and count once for the template.
    """
    rows = pages.select(F.struct("*").alias("row"), url_host(text_of(url)).alias("host"), text_of(html).alias("html"))
    templates = keep(deduce_templates(rows.select("host", "html")), "page-templates")
    rows = rows.join(templates, "host", "left").select("row", "html", "fixed", "menus")
    return rows.mapInArrow(_extract, StructType([rows.schema["row"], StructField("text", StringType())]))
