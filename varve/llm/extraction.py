"""Extract the main text of web pages by inferring host templates (Arasu and Garcia-Molina, 2003).

A token's *occurrence vector* holds its count on each page of a host. Tokens emitted by the same
part of a template have equal vectors and form an *equivalence class*. The template consists of the
classes that are frequent, consistently ordered and properly nested. The remaining parts of a page
are its slots, and the article is the slot with the most prose.

Hosts are skewed (one may have a third of all pages), so a host's pages are never collected in one
task. Instead, each vector is summed into a signature that is partially aggregated before the
shuffle.
"""

from collections.abc import Iterator
from itertools import chain, starmap
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_set,
    count,
    lower,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from varve.llm.batches import Batches, map_batches, slices
from varve.llm.columns import text_or_empty
from varve.llm.page_slots import (
    Template,
    TemplateToken,
    extract_article_blocks,
    non_boilerplate_blocks,
    subtree_prose_lengths,
)
from varve.llm.page_tree import CONTAINER_TAGS, parse_page
from varve.sources.scratch import materialize, pin_lookup, workspace
from varve.sources.shipping import map_rows

_HOST_PATTERN = r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_TOKEN_SCHEMA = (
    "host string, page long, content long, token long, parent long, is_text boolean, "
    "box long, position int, occurrences int, prose int"
)


class Templates(NamedTuple):
    """Template lookups. A page uses its host's ``common`` and its layout's ``rare`` tokens, if any."""

    hosts: DataFrame
    page_layouts: DataFrame
    layouts: DataFrame


def extract_main_text(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.05
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one line per block) for each row.

    The text is empty if the HTML is null or the page has no article. If a host has too few pages
    to infer a template, or the URL has no host, the page's own elements are used as slots. Slots
    that the page marks as menus, ads, forms or comments are never selected as the article.
    """

    def extract(batches: Batches) -> Batches:
        for batch in slices(batches, "html"):
            template_cache, texts = {}, []
            for i, key in enumerate(
                zip(batch["host"].to_pylist(), batch["layout"].to_pylist())
            ):
                if key not in template_cache:
                    entries = chain(
                        *(batch[col][i].as_py() or [] for col in ("common", "rare"))
                    )
                    template_cache[key] = Template(
                        TemplateToken(**entry) for entry in entries
                    )
                blocks = extract_article_blocks(
                    parse_page(batch["html"][i].as_py()), template_cache[key]
                )
                texts.append("\n".join(block.text for block in blocks))
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    templates = infer_templates(pages, min_pages, min_share)
    pages_with_templates = (
        _with_hosts(pages)
        .join(templates.page_layouts, ["host", "page"], "left")
        .join(templates.layouts, "layout", "left")
        .join(templates.hosts, "host", "left")
    )
    return map_batches(
        pages_with_templates, extract, "page_id long, url string, text string"
    )


def infer_templates(pages: DataFrame, min_pages: int, min_share: float) -> Templates:
    """Infer each host's template from its frequent equivalence classes.

    A class must appear on at least ``min_pages`` pages of a host and on ``min_share`` of the pages
    in its layout. An element's layout is the set of pages that have its nearest container (``box``),
    which may be the element itself. A layout with its own containers therefore needs only
    ``min_pages``, regardless of host size. Tokens shared only by pages with duplicate content are
    not evidence of a template.

    Each host row holds the tokens found on at least ``min_share`` of the host's pages, which bounds
    its size to the tokens of ``1 / min_share`` average pages. Rarer tokens are joined only to the
    pages that contain them.
    """
    with workspace(pages.sparkSession, "templates") as scratch:
        tokens = materialize(
            _page_tokens(_with_hosts(pages).filter("host != ''")), scratch
        )
        signature = F.sum(F.hash("page", "occurrences"))
        vectors = tokens.groupBy("host", "token", "is_text").agg(
            count("*").alias("support"),
            xxhash64(count("*"), F.sum("occurrences"), signature).alias(
                "equivalence_class"
            ),
            F.min("parent").alias("parent"),
            F.min("box").alias("box"),
            avg("prose").alias("prose"),
            (F.min("content") != F.max("content")).alias("pages_differ"),
        )
        vectors = materialize(
            vectors.filter("pages_differ").filter(F.col("support") >= min_pages),
            scratch,
        )
        host_support = vectors.filter("parent IS NULL").select(
            "host", F.col("support").alias("pages")
        )
        container_support = vectors.filter("token = box").select(
            "host", "box", F.col("support").alias("pages")
        )
        meets_min_share = F.col("support") >= min_share * F.col("pages")
        frequent_classes = vectors.filter("NOT is_text").join(
            pin_lookup(container_support, scratch), ["host", "box"]
        )
        frequent_classes = frequent_classes.filter(meets_min_share).select(
            "host", "equivalence_class"
        )
        frequent_tokens = vectors.join(
            frequent_classes, ["host", "equivalence_class"], "left_semi"
        )
        frequent_tokens = frequent_tokens.join(
            pin_lookup(host_support, scratch), "host"
        )

        token_classes = pin_lookup(
            frequent_tokens.select("host", "token", "equivalence_class"), scratch
        )
        order_hash = xxhash64(
            sort_array(collect_set(struct("position", "token"))).token
        )
        class_ordering = (
            tokens.join(token_classes, ["host", "token"])
            .groupBy("host", "equivalence_class", "page")
            .agg(order_hash.alias("order"))
            .groupBy("host", "equivalence_class")
            .agg((F.min("order") == F.max("order")).alias("is_ordered"))
        )
        entry = struct(*TemplateToken._fields).alias("entry")
        template_tokens = frequent_tokens.join(
            class_ordering, ["host", "equivalence_class"]
        )
        template_tokens = materialize(
            template_tokens.select(
                "host", "token", entry, meets_min_share.alias("is_common")
            ),
            scratch,
        )
        entries = sort_array(collect_set("entry"))
        hosts = (
            template_tokens.filter("is_common")
            .groupBy("host")
            .agg(entries.alias("common"))
        )

        rare_tokens = tokens.join(
            pin_lookup(template_tokens.filter("NOT is_common"), scratch),
            ["host", "token"],
        )
        rare_tokens = rare_tokens.groupBy("host", "page").agg(entries.alias("rare"))
        rare_tokens = materialize(
            rare_tokens.withColumn("layout", xxhash64("rare")), scratch
        )
        return Templates(
            pin_lookup(hosts),
            pin_lookup(rare_tokens.select("host", "page", "layout")),
            pin_lookup(rare_tokens.select("layout", "rare").dropDuplicates(["layout"])),
        )


def _with_hosts(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)).alias("host"),
        text_or_empty("html").alias("html"),
    ).withColumn("page", xxhash64("page_id", "html"))


def _page_tokens(pages: DataFrame) -> DataFrame:
    """Return one row per distinct token on each page, with its first position."""
    html_df = pages.select("host", "page", "html")
    return map_rows(
        html_df,
        lambda rows: chain.from_iterable(starmap(_iter_token_rows, rows)),
        _TOKEN_SCHEMA,
    )


def _iter_token_rows(host: str, page_key: int, html: str) -> Iterator[tuple]:
    page = parse_page(html)
    content_blocks = non_boilerplate_blocks(page)
    prose_lengths = subtree_prose_lengths(page, content_blocks)
    content_positions = {block.position for block in content_blocks}
    content_hash = crc32("\n".join(block.text for block in content_blocks).encode())
    first_seen = {}
    lengths_by_token = {}
    containers = {}
    for element in page.elements:
        parent = element.parent and element.parent.token
        containers[element] = (
            element.token
            if element.tag in CONTAINER_TAGS
            else containers[element.parent]
        )
        first_seen.setdefault(
            element.token, (parent, False, containers[element], element.position)
        )
        lengths_by_token.setdefault(element.token, []).append(prose_lengths[element])
    for text, token, element, position, link_chars in page.blocks:
        first_seen.setdefault(token, (element.token, True, None, position))
        lengths_by_token.setdefault(token, []).append(
            (len(text) - link_chars) * (position in content_positions)
        )
    for token, lengths in lengths_by_token.items():
        yield host, page_key, content_hash, token, *first_seen[token], len(
            lengths
        ), sum(lengths)
