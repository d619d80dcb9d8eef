"""Train the content model and apply it to a DataFrame of pages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from carrel.llm.frames import with_text_annotations
from carrel.llm.web.dom import Forest
from carrel.llm.web.layouts import generate_labelled_layouts
from carrel.llm.web.tree_model import ContentModel

MIN_ARTICLE_PROBABILITY = 0.05


def train_content_model(
    labelled_df: DataFrame | None = None,
    *,
    sample_pages: int = 500,
    max_page_bytes: int = 2**18,
    layouts: int = 1500,
) -> ContentModel:
    """Train on ``layouts`` synthetic pages and, optionally, a sample of ``labelled_df``.

    ``labelled_df`` needs ``html`` and ``main_text`` (one block per line) columns. Up to ``sample_pages`` rows are used,
    skipping those larger than ``max_page_bytes`` or with a null in either column.
    """
    pages = generate_labelled_layouts(layouts)
    if labelled_df is not None:
        valid_df = labelled_df.select("html", "main_text").filter(
            f"octet_length(html || main_text) <= {max_page_bytes}"
        )
        pages += map(
            tuple,
            valid_df.orderBy(xxhash64("html", "main_text"))
            .limit(sample_pages)
            .collect(),
        )
    return ContentModel.fit(pages)


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    *,
    min_marginal: float = 0.5,
    separator: str = " ",
    html_column: str = "html",
) -> DataFrame:
    """Add or replace ``text`` with the blocks whose content marginal exceeds ``min_marginal``, in document order.

    Most pages contain an article, so marginals are normalized by the highest block marginal on the page.
    Character references are decoded, and whitespace within a block is collapsed to a single space. Pages are parsed
    in full, even if long, deeply nested or malformed. Null or empty pages, and pages without an article, produce an
    empty string. Produces one output row per input row, including duplicates, with no shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> list[tuple]:
        forest = Forest.parse(html_batch.to_pylist())
        blocks_by_page = [[] for _ in range(len(html_batch))]
        marginals = model.content_marginals(forest) * np.array(
            list(map(bool, forest.texts))
        )
        max_marginals = np.maximum(
            np.maximum.reduceat(marginals, forest.levels[0]), MIN_ARTICLE_PROBABILITY
        )
        for node_id in np.flatnonzero(
            marginals > min_marginal * max_marginals[forest.page]
        ).tolist():
            blocks_by_page[forest.page[node_id]].append(forest.texts[node_id])
        return [(separator.join(blocks),) for blocks in blocks_by_page]

    return with_text_annotations(pages, html_column, extract_batch, "text string")
