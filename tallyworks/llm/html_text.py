"""Main text extraction from web pages using the line-block distribution algorithm (Chen 2010).

Once the markup is stripped, an article is a dense span of long lines, while boilerplate such as menus
and notices consists of short lines between empty ones. Text lengths are summed over a sliding window
of lines. The main text starts where that sum rises to a threshold and ends where it drops to zero.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length

from tallyworks.llm.arrays import limit_arrow_batch_size, encode_utf8
from tallyworks.llm.html_lines import Line, count_non_link_chars, strip_markup
from tallyworks.llm.tables import PAGES

WINDOW_LINES = 3
SURGE_CHARS = 80
# If the main span has no headline, a sibling span is kept when it has at least this fraction of its text.
MIN_CONTINUATION_RATIO = 0.5
# Article elements with no headline and less than this fraction of the page text are treated as teasers.
MARKED_SHARE = 0.3


def extract_main_text(
    pages: DataFrame, window: int = WINDOW_LINES, min_chars: int = SURGE_CHARS
) -> DataFrame:
    """Add the main ``text`` extracted from each row's ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    page order. Pages are never truncated. Null, empty or boilerplate-only pages produce an empty
    string. All rows are preserved, and existing ``text`` and ``n_chars`` columns are overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(markup: pa.Array) -> pa.Array:
        stripped = (
            strip_markup(page.as_py().decode("utf-8-sig", "replace")) for page in markup
        )
        return pa.array(
            [
                " ".join(extract_main_blocks(lines, window, min_chars))
                for lines in stripped
            ],
            pa.string(),
        )

    extracted = limit_arrow_batch_size(pages).withColumn(
        "text", extract_text_udf(encode_utf8("html"))
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_main_blocks(
    lines: list[Line], window: int = WINDOW_LINES, min_chars: int = SURGE_CHARS
) -> list[str]:
    """Return the text blocks of the main dense span, extended over any spans that continue it.

    The main span is the one with the most text. Spans with a headline and at least ``min_chars``
    characters of other text take priority.
    """
    lines = [
        copy
        for line in _select_article_lines(lines) or lines
        for copy in [line] * (1 if line.text else window)
    ]
    # A line with high link density is likely navigation; it is kept only if it lies within a dense span.
    weights = [
        (
            0
            if 2 * line.linked > len(line.text) and not line.is_heading
            else len(line.text)
        )
        for line in lines
    ]
    spans = list(_find_dense_spans(weights, window, min_chars))
    if not spans:
        return []
    span_weights = [sum(weights[span]) for span in spans]
    headline_chars = [
        sum(len(line.text) for line in lines[span] if line.is_heading) for span in spans
    ]
    main_idx = max(
        range(len(spans)),
        key=lambda i: (
            0 < headline_chars[i] <= span_weights[i] - min_chars,
            span_weights[i],
        ),
    )

    main_depth = min(line.depth for line in lines[spans[main_idx]])
    start, stop = spans[main_idx].start, spans[main_idx].stop
    for step in (-1, 1):
        min_depth = main_depth
        for span_idx in range(main_idx + step, len(spans) if step > 0 else -1, step):
            first, last = sorted((spans[span_idx - step].start, spans[span_idx].start))
            min_depth = min(min_depth, *(line.depth for line in lines[first:last]))
            is_peer = (
                not headline_chars[main_idx]
                and span_weights[span_idx]
                >= MIN_CONTINUATION_RATIO * span_weights[main_idx]
            )
            if min_depth >= main_depth - is_peer:
                start, stop = min(start, spans[span_idx].start), max(
                    stop, spans[span_idx].stop
                )
    dense_indices = {i for span in spans for i in range(span.start, span.stop)}
    blocks = [
        lines[i]
        for i in range(start, stop)
        if weights[i] or (lines[i].text and i in dense_indices)
    ]
    return [
        line.text
        for line in _start_at_headline(
            blocks, [line for line in lines[:start] if line.text][-window:]
        )
    ]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article text of every web page, without menus, ads, comments or markup."""
    return extract_main_text(PAGES.load(spark, data_dir)).select(
        "page_id", "url", "text", "n_chars"
    )


def _start_at_headline(blocks: list[Line], preceding_lines: list[Line]) -> list[Line]:
    """Extend or trim the blocks to start at their headline, if it appears just before or early among them."""
    headline_idx = next((i for i, line in enumerate(blocks) if line.is_heading), None)
    if headline_idx is None:
        return [line for line in preceding_lines if line.is_heading][-1:] + blocks
    is_early = 2 * count_non_link_chars(blocks[:headline_idx]) < count_non_link_chars(
        blocks
    )
    return (
        blocks[headline_idx:]
        if is_early and not blocks[headline_idx].article
        else blocks
    )


def _select_article_lines(lines: list[Line]) -> list[Line]:
    """Return the lines inside article elements, flattening each article into one container without breaks."""
    article_lines: list[Line] = []
    for line in lines:
        if line.article and line.text:
            if article_lines and article_lines[-1].article != line.article:
                article_lines.append(Line(""))
            article_lines.append(line._replace(depth=1))
    has_headline = any(line.is_heading for line in article_lines)
    return (
        article_lines
        if has_headline
        or count_non_link_chars(article_lines)
        >= MARKED_SHARE * count_non_link_chars(lines)
        else []
    )


def _find_dense_spans(
    weights: list[int], window: int, min_chars: int
) -> Iterator[slice]:
    """Yield each span of lines whose sliding-window sum reaches ``min_chars``.

    A span runs from its first line with a nonzero weight until the sum drops to zero. On sparse pages,
    the threshold is lowered to the maximum sum.
    """
    window_sums = [sum(weights[i : i + window]) for i in range(len(weights) + 1)]
    threshold = min(min_chars, max(window_sums))
    start, reached_threshold = None, False
    for line_idx, total in enumerate(window_sums):
        if total == 0:
            if reached_threshold and start is not None:
                yield slice(start, line_idx)
            start, reached_threshold = None, False
        else:
            start = line_idx if start is None and weights[line_idx] else start
            reached_threshold = reached_threshold or total >= threshold
