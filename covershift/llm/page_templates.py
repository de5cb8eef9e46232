"""Extract the main text of web pages by inferring each host's template.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003): tokens emitted
by the same template fragment occur equally often on each of the host's pages. Tokens with the same
occurrence vector therefore form an equivalence class. A class is valid if its tokens always appear
in the same order and it nests properly with the other classes. The valid classes make up the
template. Their containers form a tree of slots, whose host-wide weights determine which slots hold
the article.

A host's pages are never collected into a single task. Occurrence vectors are aggregated into
hashes, and classes are validated on each page independently.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covershift.llm.articles import Template, main_text
from covershift.llm.batches import slice_batches
from covershift.llm.frames import Stage, skew_safe_join, staging, sanitize_text
from covershift.llm.markup import Page
from covershift.session import materialize

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_INVALID_ORDER = 0
_BLOCK_FIELDS = ("token", "slot", "prose", "links")


def _with_hosts(pages: DataFrame) -> DataFrame:
    return pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)).alias("host"),
        sanitize_text("html").alias("html"),
    )


def tokenize_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``tokens`` and text ``blocks``, deduplicated by host and token sequence."""
    blocks_type = pa.list_(pa.struct([(name, pa.int64()) for name in _BLOCK_FIELDS]))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            tokens, blocks = [], []
            for page in map(Page, batch["html"].to_pylist()):
                tokens.append(page.tokens)
                blocks.append(
                    [
                        (b.token, b.element.slot.token, b.prose, b.link_chars)
                        for b in page.blocks
                    ]
                )
            columns = [batch["host"], pa.array(tokens), pa.array(blocks, blocks_type)]
            yield pa.record_batch(columns, ["host", "tokens", "blocks"])

    fields = ", ".join(f"{name} bigint" for name in _BLOCK_FIELDS)
    return (
        _with_hosts(pages)
        .where(F.col("host") != "")
        .select("host", "html")
        .mapInArrow(
            tokenize,
            f"host string, tokens array<bigint>, blocks array<struct<{fields}>>",
        )
        .withColumn("page", F.xxhash64("tokens"))
        .dropDuplicates(["host", "page"])
    )


def find_equivalence_classes(tokenized: DataFrame, min_support: float) -> DataFrame:
    """Group each host's ``tokens`` by occurrence ``vector``, with the page count as ``support``.

    A class must contain a tag, since sentences that merely co-occur are content. The number of
    frequent tokens is at most ``1 / min_support`` times the mean token count per page, which bounds
    the number of classes per host.
    """
    page_counts = materialize(
        tokenized.groupBy("host").agg(F.count("*").alias("n_pages"))
    )
    occurrences = tokenized.select("host", "page", F.explode("tokens").alias("token"))
    vectors = (
        occurrences.groupBy("host", "page", "token")
        .count()
        .groupBy("host", "token")
        .agg(
            F.bit_xor(F.xxhash64("page", "count")).alias("vector"),
            F.count("*").alias("support"),
        )
        .where(F.col("support") > 1)
    )
    has_end_tag = F.array_min("tokens") < 0
    return (
        skew_safe_join(vectors, page_counts, "host", ["token"])
        .where(F.col("support") >= min_support * F.col("n_pages"))
        .groupBy("host", "vector", "support")
        .agg(F.collect_list("token").alias("tokens"))
        .where(has_end_tag)
    )


def hash_class_orders(tokens: list[int], classes: list[dict]) -> dict[int, int]:
    """Map each class on a page to a hash of its token order, or to 0 if it is invalid there.

    A class is invalid if its occurrences differ in order, or if one of them crosses an occurrence
    of a class with higher support instead of nesting between two of that class's tokens.
    """
    vector_by_token = {
        token: group["vector"] for group in classes for token in group["tokens"]
    }
    support = {group["vector"]: group["support"] for group in classes}
    tokens = [token for token in tokens if token in vector_by_token]
    sequences = defaultdict(list)
    for token in tokens:
        sequences[vector_by_token[token]].append(token)
    orders = {
        vector: list(dict.fromkeys(sequence)) for vector, sequence in sequences.items()
    }
    invalid = {
        vector
        for vector, order in orders.items()
        if sequences[vector] != order * (len(sequences[vector]) // len(order))
    }
    ordered = orders.keys() - invalid
    open_classes = []
    for token in tokens:
        if (vector := vector_by_token[token]) in ordered:
            if token == orders[vector][0]:
                open_classes.append(vector)
            for inner in open_classes[open_classes.index(vector) + 1 :]:
                invalid.add(vector if support[vector] < support[inner] else inner)
            if token == orders[vector][-1]:
                open_classes.remove(vector)
    return {
        v: _INVALID_ORDER if v in invalid else hash(tuple(order)) | 1
        for v, order in orders.items()
    }


def _convert_once_per_host(
    batch: pa.RecordBatch, column: str, convert: Callable = list
) -> Iterator:
    """Yield each row's converted value, cached by host. ``column`` must depend only on the host."""
    cache = {}
    for row, host in enumerate(batch["host"].to_pylist()):
        if host not in cache:
            cache[host] = convert(batch[column][row].as_py())
        yield cache[host]


def _filter_valid_classes(tokenized: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep classes that are consistently ordered and properly nested on all their host's pages."""

    def hash_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            host_classes = _convert_once_per_host(batch, "classes")
            pages = zip(batch["host"].to_pylist(), batch["tokens"], host_classes)
            orders = {
                (host, *order)
                for host, tokens, groups in pages
                for order in hash_class_orders(
                    tokens.values.to_numpy().tolist(), groups
                ).items()
            }
            if orders:
                yield pa.record_batch(
                    [*map(pa.array, zip(*orders))], ["host", "vector", "order"]
                )

    per_host = classes.groupBy("host").agg(
        F.collect_list(F.struct("vector", "support", "tokens")).alias("classes")
    )
    valid_classes = (
        skew_safe_join(
            tokenized.select("host", "page", "tokens"),
            per_host,
            "host",
            ["page"],
            "inner",
        )
        .mapInArrow(hash_orders, "host string, vector bigint, order bigint")
        .groupBy("host", "vector")
        .agg(F.min("order").alias("order"), F.max("order").alias("other_order"))
        .where(
            (F.col("order") == F.col("other_order"))
            & (F.col("order") != _INVALID_ORDER)
        )
    )
    return classes.join(valid_classes, ["host", "vector"], "left_semi")


def _build_templates(
    tokenized: DataFrame, classes: DataFrame, stage: Stage
) -> DataFrame:
    def sum_non_template(metric: str) -> Column:
        return F.sum(
            F.when(~F.array_contains("fixed", F.col("token")), F.col(metric)).otherwise(
                0
            )
        )

    fixed = stage(
        classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("fixed"))
    )
    means = [
        (F.col(metric) / F.col("support")).alias(metric)
        for metric in ("prose", "links")
    ]
    slots = (
        skew_safe_join(
            tokenized.select("host", "page", "blocks"), fixed, "host", ["page"], "inner"
        )
        .select("host", "fixed", F.inline("blocks"))
        .groupBy("host", "slot")
        .agg(
            sum_non_template("prose").alias("prose"),
            sum_non_template("links").alias("links"),
        )
        .join(
            classes.select("host", F.explode("tokens").alias("slot"), "support"),
            ["host", "slot"],
        )
        .groupBy("host")
        .agg(F.collect_list(F.struct("slot", *means)).alias("slots"))
    )
    return fixed.join(slots, "host", "left")


def infer_templates(pages: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Infer a template per ``host``: ``fixed`` tokens, and ``slots`` with mean prose and links.

    A class must appear on more than one page, and on at least a ``min_support`` fraction of the
    host's distinct pages.
    """
    with staging(pages.sparkSession) as stage:
        tokenized = stage(tokenize_pages(pages))
        classes = stage(find_equivalence_classes(tokenized, min_support))
        return materialize(
            _build_templates(
                tokenized, stage(_filter_valid_classes(tokenized, classes)), stage
            )
        )


def _deserialize_template(stored: dict | None) -> Template:
    if stored is None:
        return Template()
    slots = {
        slot["slot"]: (slot["prose"], slot["links"]) for slot in stored["slots"] or []
    }
    return Template(set(stored["fixed"]), slots)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row, joining blocks with a space.

    ``templates`` is the output of ``infer_templates`` and is inferred from ``pages`` by default.
    Template text is removed, along with elements marked up as menus, adverts, forms, comments and
    so on. That markup heuristic also covers pages with no host or no other pages on their host.

    Null HTML produces empty text, and pages are never truncated. Null and duplicate ids and URLs
    pass through, other columns are ignored, and empty input produces an empty result. If containers
    tie, the first is chosen.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            host_templates = _convert_once_per_host(
                batch, "template", _deserialize_template
            )
            texts = [*map(main_text, batch["html"].to_pylist(), host_templates)]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    templates = infer_templates(pages) if templates is None else templates
    templates = templates.select("host", F.struct("fixed", "slots").alias("template"))
    joined = skew_safe_join(_with_hosts(pages), templates, "host", ["page_id", "url"])
    return joined.mapInArrow(extract, "page_id bigint, url string, text string")
