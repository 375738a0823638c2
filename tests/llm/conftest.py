import os
import sys

import pytest
from pyspark.sql.types import StructType

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path[:0] = [ROOT, os.path.dirname(os.path.abspath(__file__))]
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

# All texts, ids and credentials in these tests are made up.
FILLER = "the river ran past the old mill and carried small boats toward the town below while children counted them "
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, or from (text, source) pairs; ids count from 0."""
    def make(texts, **extra):
        rows = []
        for i, item in enumerate(texts):
            text, source = item if isinstance(item, tuple) else (item, "a")
            rows.append((i, text, "en", source, len(text or ""), *extra.values()))
        schema = DOCUMENT_SCHEMA + "".join(f", {name} string" for name in extra)
        return spark.createDataFrame(rows, schema)

    return make


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], StructType.fromDDL(DOCUMENT_SCHEMA))


@pytest.fixture(scope="session")
def clashing():
    """Extra columns named as the operators name their own."""
    return {name: "x" for name in (
        "doc", "key", "host", "size", "draw", "copies", "ratio", "rank", "other_source", "fingerprint", "component_id",
        "dropped", "repository", "text_hash", "live", "findings", "features", "share", "failed", "rejected_host")}
