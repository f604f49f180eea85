"""Layout-preserving extraction of all visible text from web pages. Pages are rendered without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tripkit.llm.html_layout import PageRenderer
from tripkit.llm.html_tree import parse_html
from tripkit.llm.texts import slice_batches


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column of ``pages`` with each page's ``title`` and visible ``text``.

    Paragraphs and headings are separated by blank lines, list items get markers and indentation, table cells are
    aligned in columns, and preformatted text is preserved. Scripts, styles, comments and hidden elements are
    omitted. Menus and footers are visible, so they are kept.

    Null HTML yields null text and empty HTML yields empty text; a missing title is null. Malformed markup is
    repaired, and long pages are not truncated. Each input row yields one output row, including duplicates. Other
    columns pass through, but an existing ``title`` or ``text`` is replaced. Empty input yields an empty DataFrame.
    """
    pages = pages.drop("title", "text")
    new_fields = [StructField("title", StringType()), StructField("text", StringType())]
    return pages.mapInArrow(
        _extract_text_batches, StructType([*pages.drop("html").schema, *new_fields])
    )


def render_page(page: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    root = parse_html(page)
    title = next(root.descendants("title"), None)
    return (
        title and " ".join("".join(title.children).split()),
        PageRenderer(root).text(),
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        rendered = [
            (None, None) if page is None else render_page(page)
            for page in batch["html"].to_pylist()
        ]
        for name, values in zip(("title", "text"), zip(*rendered)):
            batch = batch.append_column(name, pa.array(values, pa.string()))
        yield batch.drop_columns("html")
