"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier scores each block with its log-odds of being content, which become the source
and sink capacities. Adjacent blocks, and siblings with the same tag, are connected by pairwise
edges, weighted by proximity in the DOM tree. Maximum flow then finds the labelling with the lowest
combined cost, which keeps a short line inside an article and drops a long one inside a footer.
Pages are labelled map-side, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.block_features import PRIOR_WEIGHTS, extract_block_features
from claimsieve.llm.documents import as_text
from claimsieve.llm.html_blocks import Block, parse_blocks
from claimsieve.llm.min_cut import find_source_side
from claimsieve.llm.tasks import map_texts
from claimsieve.operators.vectors import as_matrix

# In log-odds: the bias from markup hints, and the penalty for labelling nearby blocks differently.
_MARKED_ARTICLE, _MARKED_BOILERPLATE = 3.0, -15.0
_NEIGHBOUR_TIE, _SIBLING_TIE = 1.2, 0.5
_CAPACITY_SCALE = 100

_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 20


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 1_000, max_blocks: int = 100_000
) -> dict[str, float]:
    """Fit the block classifier on weak labels from page markup and return its feature weights.

    Tags and names such as `article`, `nav` or `sidebar` supply the labels, so the classifier can
    score blocks that have no such hints. Training uses at most `max_blocks` blocks from about
    `sample_pages` pages, sampled by a hash of `page_id`. Falls back to `PRIOR_WEIGHTS` if no block
    is labelled.
    """

    def extract_training_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for html in (html for batch in batches for html in batch["html"].to_pylist()):
            features, hints = extract_block_features(*parse_blocks(html))
            rows = np.column_stack([hints > 0, features])[hints != 0]
            yield pa.record_batch(
                {"row": pa.array(rows.tolist(), pa.list_(pa.float64()))}
            )

    is_sampled = F.pmod(F.xxhash64("page_id"), max(pages.count(), 1)) < sample_pages
    sample = pages.filter(is_sampled).select(as_text("html").alias("html"))
    blocks = sample.mapInArrow(extract_training_rows, "row array<double>").distinct()
    training_table = blocks.orderBy(F.xxhash64("row")).limit(max_blocks).toArrow()
    rows = as_matrix(training_table["row"], 1 + len(PRIOR_WEIGHTS))
    return dict(zip(PRIOR_WEIGHTS, _fit_logistic(rows[:, 1:], rows[:, 0]).tolist()))


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` from each row's `html`, one block per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. The text is empty if the HTML is null, empty or has no article. Malformed markup is
    parsed on a best-effort basis, and pages are never truncated. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """

    def extract(htmls: pa.Array) -> list[str]:
        return [main_text(html, weights) for html in htmls.to_pylist()]

    text = map_texts(as_text("html"), extract, "string")
    return pages.select("page_id", "url", text.alias("text"))


def main_text(html: str, weights: Mapping[str, float] = PRIOR_WEIGHTS) -> str:
    """Return the text of a page's blocks on the content side of the minimum cut."""
    blocks, elements = parse_blocks(html)
    features, hints = extract_block_features(blocks, elements)
    log_odds = features @ [weights[name] for name in PRIOR_WEIGHTS]
    log_odds += _MARKED_ARTICLE * (hints > 0) + _MARKED_BOILERPLATE * (hints < 0)
    terminal_capacities = np.rint(log_odds * _CAPACITY_SCALE).astype(int).tolist()
    edges = (
        (u, v, round(penalty * _CAPACITY_SCALE))
        for u, v, penalty in _iter_pairwise_edges(blocks)
    )
    is_content = find_source_side(terminal_capacities, edges)
    return "\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _iter_pairwise_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    last_sibling: dict[tuple, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, _NEIGHBOUR_TIE / max(block.hops - 1, 1) ** 2
        sibling_key = (block.element.container.parent, block.element.container.tag)
        if last_sibling.get(sibling_key, index) < index - 1:
            yield last_sibling[sibling_key], index, _SIBLING_TIE
        last_sibling[sibling_key] = index


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise the class-balanced log loss with L2 regularisation towards the prior weights.

    Uses a fixed upper bound on the Hessian instead of the exact one, so no step can overshoot.
    """
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    weighted = features.T / (
        2 * np.where(labels == 1, labels.sum(), (1 - labels).sum())
    )
    hessian_bound = weighted @ features / 4 + _PRIOR_STRENGTH * np.eye(len(prior))
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        gradient = weighted @ errors + _PRIOR_STRENGTH * (weights - prior)
        weights -= np.linalg.solve(hessian_bound, gradient)
    return weights
