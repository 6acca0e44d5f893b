"""Shared DataFrame fixtures for the text operator tests."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents: nulls, empty and very long texts, duplicates and extra columns with conflicting names."""
    return make_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
