import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
)


@pytest.fixture(scope="session")
def awkward(spark):
    """Edge-case texts, plus a duplicate row, two texts sharing an ID, and two mostly null rows."""
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2), prose(3), prose(4), None]
    docs = create_documents_df(
        spark,
        texts,
        doc_id=[*range(len(EDGE_CASE_TEXTS)), 20, 20, 21, 21, None, None],
        lang=["north"] * (len(texts) - 2) + [None, None],
        source=["site"] * (len(texts) - 2) + [None, None],
    )
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))).coalesce(2)
