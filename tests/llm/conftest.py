"""Fixtures that build small document and page DataFrames for the corpus tests."""

import pytest

from duskwatt.sources.tables import create_local_dataframe
from tests.llm.texts import CONFLICTING_COLUMNS


@pytest.fixture
def docs_of(spark):
    """Return a factory that builds a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows.

    The DataFrame has three partitions and extra columns that expose column name collisions.
    """

    def build_docs(rows):
        rows_with_source = [(*row, "web")[:3] for row in rows]
        df = create_local_dataframe(
            spark, rows_with_source, "doc_id long, text string, source string"
        ).repartition(3)
        return df.selectExpr(
            "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
        )

    return build_docs


@pytest.fixture
def pages_of(spark):
    """Return a factory that builds a pages DataFrame from `(page_id, url, html)` rows.

    The DataFrame has three partitions and extra columns that expose column name collisions.
    """

    def build_pages(rows):
        df = create_local_dataframe(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
        return df.selectExpr(
            "*",
            "'mine' AS text",
            *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS),
        )

    return build_pages
