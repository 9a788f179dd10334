"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

The model is fitted once on labelled pages. It has only a few hundred parameters, so extraction needs no shuffle.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tabwright.functions.columns import column
from tabwright.llm.crf import LinearChainCRF, LabelledSequences, fit_crf
from tabwright.llm.html_blocks import (
    extract_block_features,
    is_plain_content,
    extract_text_blocks,
)
from tabwright.llm.training_pages import made_up_page
from tabwright.runtime import checkpoint, create_local_df

_LABELLED_BLOCKS_SCHEMA = (
    "array<struct<features: array<string>, is_tied: boolean, is_main: boolean>>"
)


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF, html_col: str = "html"
) -> DataFrame:
    """Add or replace a ``text`` column holding the blocks that ``model`` labels as main text, one per line.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. Each page is parsed
    independently and in full. Null, empty and boilerplate-only pages yield an empty string, and malformed markup is
    parsed on a best-effort basis. Other columns pass through, and empty input returns no rows.
    """

    def extract_page_text(page: str) -> str:
        blocks = extract_text_blocks(page)
        return "\n".join(
            [
                block.text
                for block, is_main in zip(
                    blocks, model.decode(*extract_block_features(blocks))
                )
                if is_main
            ]
        )

    return pages.withColumn("text", _apply_page_udf(extract_page_text, html_col))


def fit_block_model(
    labelled_pages: DataFrame,
    max_sample_pages: int = 2000,
    max_sample_bytes: int = 16 * 1024 * 1024,
) -> LinearChainCRF:
    """Fit a CRF on pages with ``html`` and ``main_text``. A block is main text if it matches a line of ``main_text``.

    Trains on a sample drawn by ``select_page_sample``. Rows with a null in either column are ignored, and a model
    fitted on no data extracts nothing.
    """

    @arrow_udf(_LABELLED_BLOCKS_SCHEMA)
    def label_blocks(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        rows = []
        for page, main_text in zip(pages.to_pylist(), main_texts.to_pylist()):
            blocks, main_lines = extract_text_blocks(page), {
                " ".join(line.split()) for line in main_text.split("\n")
            }
            rows.append(
                list(
                    zip(
                        *extract_block_features(blocks),
                        [block.text in main_lines for block in blocks]
                    )
                )
            )
        block_type = pa.struct(
            {
                "features": pa.list_(pa.string()),
                "is_tied": pa.bool_(),
                "is_main": pa.bool_(),
            }
        )
        return pa.array(rows, pa.list_(block_type))

    sample = select_page_sample(
        labelled_pages.select("html", "main_text").dropna(),
        max_sample_pages,
        max_sample_bytes,
    )
    labelled_blocks = label_blocks(
        make_valid_utf8("html"), make_valid_utf8("main_text")
    )
    pages = sample.select(
        xxhash64("html", "main_text").alias("draw"), labelled_blocks.alias("blocks")
    ).toArrow()
    pages = pages.sort_by("draw")["blocks"].combine_chunks()
    features, is_tied, is_main = pages.flatten().flatten()
    feature_names = pc.unique(features.flatten()).sort()
    sequences = LabelledSequences(
        lengths=pc.list_value_length(pages).to_numpy(),
        labels=is_main.to_numpy(zero_copy_only=False),
        is_tied=is_tied.to_numpy(zero_copy_only=False),
        owners=pc.list_parent_indices(features).to_numpy(),
        features=pc.index_in(features.flatten(), feature_names)
        .to_numpy()
        .astype(np.intp),
        names=feature_names.to_pylist(),
    )
    return fit_crf(sequences)


def fit_weakly_supervised(
    pages: DataFrame,
    n_synthetic: int = 1200,
    max_sample_pages: int = 200,
    max_sample_bytes: int = 2 * 1024 * 1024,
) -> LinearChainCRF:
    """Fit a model for an unlabelled crawl.

    Trains on a bounded sample of the ``html`` in ``pages``, weakly labelled from its semantic markup, plus synthetic
    pages with known main text, which cover layouts that lack such markup.
    """
    synthetic_pages = create_local_df(
        pages.sparkSession,
        map(made_up_page, range(n_synthetic)),
        "html string, main_text string",
    )
    weakly_labelled = label_by_markup(
        select_page_sample(pages.select("html"), max_sample_pages, max_sample_bytes)
    )
    return fit_block_model(
        checkpoint(synthetic_pages.union(weakly_labelled)),
        n_synthetic + max_sample_pages,
    )


def select_page_sample(pages: DataFrame, max_pages: int, max_bytes: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_pages`` distinct rows and ``max_bytes`` of ``html`` in total."""
    row_hash = xxhash64(*map(column, pages.columns))
    sizes = pages.select(
        row_hash.alias("draw"), octet_length("html").alias("size")
    ).filter(col("size") <= max_bytes)
    candidates = sizes.distinct().orderBy("draw").limit(max_pages).collect()
    selected_hashes = [
        row.draw
        for row, total in zip(candidates, np.cumsum([row.size for row in candidates]))
        if total <= max_bytes
    ]
    if not selected_hashes:
        return pages.limit(0)
    return pages.filter(
        (row_hash <= selected_hashes[-1]) & (octet_length("html") <= max_bytes)
    ).distinct()


def label_by_markup(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Derive weak labels for pages that wrap their content in ``<article>`` or ``<main>``.

    Returns ``html`` and ``main_text``: the blocks inside those elements, excluding link-heavy blocks and blocks marked
    up as something other than content.
    """

    def extract_tagged_text(page: str) -> str:
        blocks = extract_text_blocks(page)
        tagged_blocks = [
            block
            for block in blocks
            if not block.element.tags.isdisjoint(("article", "main"))
        ]
        content_blocks = [
            block
            for block in tagged_blocks
            if is_plain_content(block, blocks) and block.link_share < 0.8
        ]
        return "\n".join(block.text for block in content_blocks)

    labelled_pages = pages.select(
        column(html_col).alias("html"),
        _apply_page_udf(extract_tagged_text, html_col).alias("main_text"),
    )
    return labelled_pages.filter(col("main_text") != "")


def _apply_page_udf(extract_fn: Callable[[str], str], html_col: str) -> Column:
    @arrow_udf("string")
    def extract_texts(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_fn(page.as_py() or "") for page in pages),
            pa.string(),
            size=len(pages),
        )

    return extract_texts(make_valid_utf8(column(html_col).cast("string")))
