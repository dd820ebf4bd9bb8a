"""Line-level deduplication that removes boilerplate based on each line's document frequency within its host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.corpus import store
from ticketmill.llm.lines import LineIndex
from ticketmill.operators.joins import join_lookup


def strip_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 5,
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` pages.

    ``min_pages`` protects small hosts, where even a single page can exceed the ratio. Lines are trimmed
    before comparison and counted at most once per page. Exact duplicate texts count as one page, rows
    with a null host are grouped as one host, and blank lines are preserved.

    Returns every row with ``clean_text``, ``removed_lines`` and ``removed_chars``, overwriting input columns
    with those names. Null text stays null, and text that is entirely boilerplate becomes empty. IDs are
    ignored, duplicate rows get the same result, and empty input produces no rows.
    """
    index = LineIndex.of(docs, host, lambda line: F.btrim(line, F.lit(" \t\v\f\r")))
    frequent_lines = store(
        index.line_counts().filter(F.col("line_pages") >= min_pages), "recurring_lines"
    )
    line_stats = join_lookup(
        frequent_lines, store(index.host_sizes(), "hosts"), ["host"], spread_by="line"
    )
    return index.remove(
        line_stats.filter(F.col("line_pages") / F.col("host_pages") > max_ratio)
    )
