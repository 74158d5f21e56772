"""Shared parsing and validation for paginated feeds.

An ingested page is valid if its HTTP status is 200 and its body is well-formed JSON of the type
the feed expects. Invalid pages produce no rows, and jobs quarantine them with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.functions import json_text
from habitlens.functions.columns import let, or_default

HTTP_OK = 200


def is_successful_response() -> Column:
    """Return whether a page's request succeeded; never null."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def parse_valid_body(schema: str) -> Column:
    """Parse a page's body with ``schema``; null if and only if the page is invalid."""
    return F.when(is_successful_response(), json_text.parse("body", schema))


@dataclass(frozen=True)
class FeedSchema:
    """The schema of a feed's elements and the body field that holds the element array.

    If ``member`` is not set, the body itself is the array.
    """

    element: str
    member: str | None = None

    def parse(self, pages: DataFrame) -> DataFrame:
        """Add each page's parsed element array, for jobs that cache and reuse the pages.

        The other methods use this column instead of reparsing. Only invalid pages keep their
        ``body``.
        """

        def extract_elements(body: Column) -> Column:
            return F.when(body.isNotNull(), F.coalesce(self._list_in(body), F.array()))

        parsed_df = pages.withColumn(self._parsed, let(self._body(), extract_elements))
        return parsed_df.withColumn(
            "body", F.when(~self._is_good(parsed_df), F.col("body"))
        )

    def elements(self, pages: DataFrame) -> Column:
        """Return each page's element array; null or empty if the page is invalid or has none."""
        return (
            F.col(self._parsed)
            if self._parsed in pages.columns
            else self._list_in(self._body())
        )

    def element_count(self) -> Column:
        """Count a page's elements: 0 if it has none, null if and only if the page is invalid."""

        def count_elements(body: Column) -> Column:
            return F.when(
                body.isNotNull(), or_default(F.array_size(self._list_in(body)), 0)
            )

        return let(
            replace(self, element=json_text.ANY_OBJECT_SCHEMA)._body(), count_elements
        )

    def good_pages(self, pages: DataFrame) -> DataFrame:
        """Return the valid pages."""
        return pages.filter(self._is_good(pages))

    def bad_pages(self, pages: DataFrame) -> DataFrame:
        """Return the invalid pages, each with a ``reason`` of ``failed`` or ``malformed``."""
        reason = F.when(is_successful_response(), "malformed").otherwise("failed")
        return (
            pages.filter(~self._is_good(pages))
            .drop(self._parsed)
            .withColumn("reason", reason)
        )

    @property
    def _parsed(self) -> str:
        return f"parsed_{self.member or 'body'}"

    def _is_good(self, pages: DataFrame) -> Column:
        is_parsed = self._parsed in pages.columns
        return (F.col(self._parsed) if is_parsed else self.element_count()).isNotNull()

    def _body(self) -> Column:
        array_schema = f"array<{self.element}>"
        return parse_valid_body(
            f"struct<{self.member}: {array_schema}>" if self.member else array_schema
        )

    def _list_in(self, body: Column) -> Column:
        return body[self.member] if self.member else body
