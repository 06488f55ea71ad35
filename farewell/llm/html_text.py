"""Extract the main text of web pages using the line-block distribution algorithm.

With markup stripped, a page is a sequence of lines, and a *block* is the text length in a sliding window of lines.
Block length rises sharply where an article starts (a *surge*) and drops to zero where it ends, while staying low for
teasers and small print. All text from a surge to the next drop is kept, including short lines.
"""

from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farewell.llm.batches import to_string_array, with_computed_columns
from farewell.llm.html_lines import Line, extract_page_lines

WINDOW_LINES = 3
# Surge threshold as a fraction of the page's longest block. A relative threshold also works for short articles.
SURGE_RATIO = 0.5


def extract_main_text(
    pages: DataFrame, window: int = WINDOW_LINES, surge_share: float = SURGE_RATIO
) -> DataFrame:
    """Add the main ``text`` from each page's full ``html``, one line per block, and its code point count ``n_chars``.

    Null, empty and boilerplate-only pages yield empty text. Malformed markup is parsed leniently and never raises.
    Rows, including duplicates, are processed independently. Existing ``text`` and ``n_chars`` columns are replaced.
    """
    if window < 1 or not 0 <= surge_share <= 1:
        raise ValueError(
            "the window needs a line or more, and the surge a share from 0 to 1"
        )
    extract = partial(main_text, window=window, surge_share=surge_share)

    def compute_columns(html_pages: pa.Array) -> dict[str, pa.Array]:
        texts = pa.array(map(extract, to_string_array(html_pages)), pa.string())
        return {"text": texts, "n_chars": pc.utf8_length(texts).cast(pa.int64())}

    return with_computed_columns(
        pages, "html", compute_columns, "text string, n_chars long"
    )


def main_text(
    page: str, window: int = WINDOW_LINES, surge_share: float = SURGE_RATIO
) -> str:
    lines = extract_page_lines(page, region_gap=window)
    # If the page marks its content with <article> or <main>, text outside it cannot count towards a surge.
    best_rank = max((line.rank for line in lines), default=0)
    prefix_sums = [
        0,
        *accumulate(len(line.text) * (line.rank == best_rank) for line in lines),
    ]
    block_lengths = [
        prefix_sums[min(start + window, len(lines))] - prefix_sums[start]
        for start in range(len(lines))
    ]
    surge_threshold = surge_share * max(block_lengths, default=0)

    segments = []
    for has_text, group in groupby(
        zip(block_lengths, lines), key=lambda pair: pair[0] > 0
    ):
        group_lengths, group_lines = zip(*group)
        if has_text and max(group_lengths) >= surge_threshold:
            segments.append(
                _trim_loose_lines([line for line in group_lines if line.text])
            )
    # Drop short segments: a single long paragraph can peak as high as an article but has far less text overall.
    min_chars = surge_share / 2 * max(map(_total_text_length, segments), default=0)
    return "\n".join(
        line.text
        for segment in segments
        if _total_text_length(segment) >= min_chars
        for line in segment
    )


def _total_text_length(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines)


def _trim_loose_lines(lines: list[Line]) -> list[Line]:
    """Trim leading and trailing unstructured lines as boilerplate, provided most of the text remains."""
    structured_indices = [
        index for index, line in enumerate(lines) if not line.is_loose or line.rank > 0
    ]
    trimmed = (
        lines[structured_indices[0] : structured_indices[-1] + 1]
        if structured_indices
        else []
    )
    return (
        trimmed
        if 2 * _total_text_length(trimmed) > _total_text_length(lines)
        else lines
    )
