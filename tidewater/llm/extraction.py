"""Main text of web pages by wrapper induction.

Pages of a host are made from one template. Each page is aligned with the next
one of its host by simple tree matching: nodes with the same text on both belong
to the template, nodes whose text varies are slots for content. The votes of all
pairs are added up per host and node, and where a host has few, the votes for
that node on all hosts decide.

Only tree outlines are sorted by host, and each is compared with its neighbour
only, so a host of any size is spread over many tasks.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.html_blocks import blocks
from tidewater.operators.joins import checked_broadcast
from tidewater.session import materialize
from tidewater.sources.tables import read_table

#: Pairs of pages that the votes of all hosts count for in one host.
SHARED_PAIRS = 4
#: Nodes that vary in a smaller share of pairs are template.
MIN_VARYING = 0.5
#: Pages that differ in no larger share of their text are copies.
MIN_DIFFERENCE = 0.1

#: Outline of a page: for each node with text of its own, its path, the length of
#: its text and the hashes of its blocks. Siblings with equal names are one node.
Outline = list[tuple[str, int, list[int]]]


def outline(page: str) -> Outline:
    nodes: dict[str, list] = {}
    for path, text in blocks(page):
        node = nodes.setdefault(path, [path, 0, []])
        node[1] += len(text)
        node[2].append(xxhash.xxh3_64_intdigest(text.encode()) >> 12)
    return list(nodes.values())


def _tree(page: Outline) -> dict[str, Any]:
    """Nested nodes by name, in page order; a node's blocks are under the name ""."""
    root: dict[str, Any] = {}
    for path, _, hashes in page:
        node = root
        for name in path.split("/")[1:]:
            node = node.setdefault(name, {})
        node[""] = hashes
    return root


def _match(a: dict[str, Any], b: dict[str, Any], path: str) -> tuple[int, list[tuple[str, bool]]]:
    """Simple tree matching: the most nodes that can be paired without changing
    the order of siblings, and for each pair with text, whether it varies."""
    order = {name: j for j, name in enumerate(b)}
    # Best matchings by the last sibling used in b, larger ones further back.
    last, best = [-1], [(0, None)]
    for name, below in a.items():
        if not name or name not in order:
            continue
        size, votes = _match(below, b[name], f"{path}/{name}")
        i = bisect_left(last, order[name])
        new = (best[i - 1][0] + size, (votes, best[i - 1][1]))
        end = i
        while end < len(last) and best[end][0] <= new[0]:
            end += 1
        last[i:end], best[i:end] = [order[name]], [new]
    size, chain = best[-1]
    votes = [(path, a[""] != b[""])] if "" in a and "" in b else []
    while chain is not None:
        votes += chain[0]
        chain = chain[1]
    return size + 1, votes


def template_votes(a: Outline, b: Outline) -> list[tuple[str, bool]]:
    """``(path, varies)`` for the nodes two pages have in common. Copies of one
    article say nothing about the template: where hardly any text of ``a`` differs,
    there are no votes."""
    others = {path: set(hashes) for path, _, hashes in b}
    size = sum(length for _, length, _ in a)
    varying = sum(length * sum(h not in others.get(path, ()) for h in hashes) / len(hashes) for path, length, hashes in a)
    if not b or varying <= MIN_DIFFERENCE * size:
        return []
    return _match(_tree(a), _tree(b), "")[1]


def induce_wrappers(outlines: DataFrame) -> DataFrame:
    """``(host, template)``: the template nodes of each host, from
    ``outlines (host, id, outline)``."""

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host = page = None
        for batch in batches:
            rows = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                previous, page = page, json.loads(text)
                # Nodes without a vote are listed too, for the votes of other hosts.
                rows += [(name, node[0], 0, 0) for node in page]
                if name == host:
                    rows += [(name, path, 1, int(varies)) for path, varies in template_votes(previous, page)]
                host = name
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = [pa.string(), pa.string(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["host", "path", "pairs", "varying"])

    ordered = outlines.repartitionByRange("host", "id").sortWithinPartitions("host", "id")
    votes = ordered.mapInArrow(voted, "host string, path string, pairs long, varying long")
    counts = [F.sum("pairs").alias("pairs"), F.sum("varying").alias("varying")]
    by_host = materialize(votes.groupBy("host", "path").agg(*counts), "wrappers")
    everywhere = by_host.groupBy("path").agg(*counts).select("path", ((F.col("varying") + 1) / (F.col("pairs") + 1)).alias("shared"))
    share = (F.col("varying") + SHARED_PAIRS * F.col("shared")) / (F.col("pairs") + SHARED_PAIRS)
    template = by_host.join(everywhere, "path").filter(share < MIN_VARYING)
    return template.groupBy("host").agg(F.collect_list("path").alias("template"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id, url, text)`` for every page: its content blocks in page order, one
    per line.

    What pages of a host share is template and left out. Furniture whose text changes
    from page to page, such as adverts and reader comments, is told by its markup. Null and empty
    pages have empty text, pages without a host share one, and repeated rows are
    each returned.
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit("")).alias("host"),
        F.col(html_col).alias("html"),
    )

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [json.dumps(outline(page or "")) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["host", "id", "outline"])

    id_type = rows.schema["id"].dataType.simpleString()
    # Stored, because range partitioning reads its input twice.
    outlines = materialize(rows.select("host", "id", "html").mapInArrow(outlined, f"host string, id {id_type}, outline string"), "wrappers")
    wrappers = checked_broadcast(materialize(induce_wrappers(outlines), "wrappers"), max_bytes=32 * 1024 * 1024)
    read = rows.join(wrappers, "host", "left").select("id", "url", "html", "template")

    def content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                skip = set(template or ())
                texts.append("\n".join(text for path, text in blocks(page or "") if path not in skip))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["id", "url", "text"])

    return read.mapInArrow(content, f"id {id_type}, url string, text string").toDF(id_col, url_col, "text")


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    text = extract_main_text(read_table(spark, folder, "pages", "page_id", "url", "html"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
