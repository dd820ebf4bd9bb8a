"""Counting on how many pages of a host each line occurs, and cutting chosen lines out, in built-in functions.

A *page* is a distinct text of a host. Exact copies count once, so that a document which was fetched
many times is not taken for boilerplate. Rows without a host form one host. Lines end at ``\\n``, and
those without a word are neither counted nor cut.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.lambdas import bind
from ticketmill.llm.arrays import index_range
from ticketmill.llm.corpus import (
    annotate,
    alias_columns,
    store,
    text_digest,
    text_or_empty,
)
from ticketmill.operators.ordering import first_per_key

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class LineIndex:
    """Documents with a stored table of their pages, each as the hashes and lengths of its lines."""

    docs: DataFrame
    keys: dict[str, Column]
    pages: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, host: Column | str, normalise: Callable[[Column], Column]
    ) -> LineIndex:
        """Index the lines by the hash of what ``normalise`` makes of them."""

        def entry(line: Column) -> Column:
            hashed = F.struct(
                F.xxhash64(normalise(line)).alias("line"), F.length(line).alias("chars")
            )
            return F.when(line.rlike(WORD), hashed)

        keys = {"host": F.xxhash64(host), "page": text_digest()}
        hashed = docs.select(
            *alias_columns(keys),
            F.length(text_or_empty()).alias("page_chars"),
            F.transform(F.split(text_or_empty(), "\n"), entry).alias("lines"),
        )
        return cls(
            docs,
            keys,
            store(first_per_key(hashed, list(keys), [F.col("page_chars")]), "pages"),
        )

    def host_sizes(self) -> DataFrame:
        """``host`` and ``host_pages``, its number of pages."""
        return self.pages.groupBy("host").agg(F.count("*").alias("host_pages"))

    def line_counts(self) -> DataFrame:
        """``host``, ``line`` and ``line_pages``, the number of that host's pages which have the line."""
        once_per_page = self.pages.select(
            "host", F.explode(F.array_distinct("lines.line")).alias("line")
        )
        return (
            once_per_page.filter("line IS NOT NULL")
            .groupBy("host", "line")
            .agg(F.count("*").alias("line_pages"))
        )

    def remove(
        self, banned: DataFrame, verdicts: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """The documents with ``clean_text``, ``removed_lines`` and ``removed_chars``, given (host, line) pairs to cut.

        ``verdicts`` are further outputs. They may use ``cut_chars`` and ``page_chars``, which are null
        for a document that loses nothing. Each line that is cut takes one line break with it.
        """
        lines = self.pages.select(
            "host", "page", "page_chars", F.posexplode("lines").alias("number", "entry")
        )
        found = lines.select("*", "entry.*").join(
            store(banned.select("host", "line"), "banned"), ["host", "line"]
        )
        cuts = found.groupBy("host", "page", "page_chars").agg(
            F.collect_list("number").alias("cut"),
            F.least(F.sum(F.col("chars") + 1), "page_chars").alias("cut_chars"),
        )

        def without_cut(all_lines: Column) -> Column:
            kept = F.array_except(index_range(F.size(all_lines)), "cut")
            return F.array_join(
                F.transform(kept, lambda number: all_lines[number]), "\n"
            )

        untouched = F.col("cut").isNull()
        outputs = {
            "clean_text": F.when(untouched, F.col("text")).otherwise(
                bind(F.split("text", "\n"), without_cut)
            ),
            "removed_lines": F.when(untouched, 0)
            .otherwise(F.size("cut"))
            .cast("bigint"),
            "removed_chars": F.coalesce("cut_chars", F.lit(0)),
        }
        return annotate(
            self.docs, store(cuts, "cuts"), self.keys, {**outputs, **(verdicts or {})}
        )
