"""Extract the main text of web pages using text-to-tag ratios.

Each line is scored by the ratio of its text length to its tag count. The scores are Gaussian-smoothed across
neighbouring lines, and two-means clustering picks a per-page threshold. Lines above the threshold mark the content
region, which is expanded to the enclosing element to retain short paragraphs and headings.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomcast.llm.html_lines import HEADING_TAGS, Line, parse_lines
from loomcast.runtime import ensure_parallelism

SMOOTHING_LINES = 1.0
MAX_TITLE_DISTANCE = 3


def extract_main_text(
    pages: DataFrame, smoothing: float = SMOOTHING_LINES
) -> DataFrame:
    """Replace the `html` column with `text`: the article's blocks in page order, separated by blank lines.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed.
    `smoothing` is the standard deviation of the Gaussian kernel, in lines.

    Null pages, empty pages and pages without an article yield an empty string. Malformed markup is parsed on a
    best-effort basis, and long pages are not truncated. Rows are processed independently, so duplicates are preserved
    and empty input yields empty output. An existing `text` column is overwritten; other columns pass through.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        decoded = (
            (html.as_py() or b"").decode(errors="replace") for html in html_batch
        )
        return pa.array(
            [html_to_main_text(html, smoothing) for html in decoded], pa.string()
        )

    return (
        ensure_parallelism(pages)
        .withColumn("text", extract(F.col("html").cast("binary")))
        .drop("html")
    )


def html_to_main_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    lines = parse_lines(html)
    ratios = np.array([_text_to_tag_ratio(line) for line in lines])
    if not ratios.any():
        return ""
    smoothed = _smooth(np.log1p(ratios), smoothing) * (ratios > 0)
    start, end = _find_content_region(
        lines, np.flatnonzero(smoothed >= _two_means_threshold(smoothed))
    )
    return "\n\n".join(line.text for line in lines[start:end] if _is_prose(line))


def _text_to_tag_ratio(line: Line) -> float:
    """Return characters per tag, ignoring link text, boilerplate and headers other than article headings."""
    if (
        line.block.is_furniture
        or line.block.is_header
        and not _is_article_heading(line)
    ):
        return 0.0
    return (len(line.text) - line.link_chars) / max(line.tags, 1)


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(3 * sigma)
    if not radius:
        return values
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    unpadded = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[unpadded]
        / np.convolve(np.ones(len(values)), kernel)[unpadded]
    )


def _two_means_threshold(values: np.ndarray) -> float:
    """Return the two-means cluster boundary. The lower centroid is fixed at 0 so an all-prose page isn't split."""
    threshold, previous = values.max() / 2, None
    while threshold != previous:
        threshold, previous = values[values >= threshold].mean() / 2, threshold
    return threshold


def _find_content_region(
    lines: list[Line], dense_indices: np.ndarray
) -> tuple[int, int]:
    """Return the line range spanning the container with the most dense text and dense ones with the same DOM path."""
    dense_chars = Counter()
    for index in dense_indices:
        dense_chars[lines[index].block.container] += len(lines[index].text)
    best = max(
        dense_chars,
        key=lambda container: (container.article is not None, dense_chars[container]),
    )
    if best.parent:
        sections = [
            container.article or container
            for container in dense_chars
            if container.path == best.path
        ]
        start, end = min(section.first for section in sections), max(
            section.end for section in sections
        )
    else:
        root_indices = [
            index for index, line in enumerate(lines) if line.block.container is best
        ]
        start, end = root_indices[0], root_indices[-1] + 1
    if all(line.block.tag != "h1" for line in lines[start:end]):
        title_range = range(max(start - MAX_TITLE_DISTANCE, 0), start)
        start = max(
            (
                i
                for i in title_range
                if lines[i].block.tag == "h1" and _is_prose(lines[i])
            ),
            default=start,
        )
    return start, end


def _is_article_heading(line: Line) -> bool:
    return line.block.tag in HEADING_TAGS and line.block.article is not None


def _is_prose(line: Line) -> bool:
    """Return whether a line in the content region is article text rather than, say, an inline ad or a link list."""
    block = line.block
    if block.is_furniture or block.is_header:
        return not block.is_furniture and _is_article_heading(line)
    is_paragraph = block.tag == "p" or block.tag in HEADING_TAGS
    return (
        2 * line.link_chars <= len(line.text)
        or is_paragraph
        and block.container.parent is not None
    )
