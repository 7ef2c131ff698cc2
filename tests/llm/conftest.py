"""Documents with odd rows, and the tables that the pipeline's stages read."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from llm_docs import documents, prose


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty, blank and very long texts, repeated rows, one id with two texts."""
    long = prose(1, 60_000)
    plain = prose(2, 80)
    return documents(
        spark,
        [(1, None), (2, ""), (3, " \n\t "), (4, plain), (4, plain), (5, plain), (5, prose(3, 50)), (None, plain), (None, None),
         (6, long), (7, "x" * 200_000), (8, "é, ß! 漢字 \U0001f600"), (9, "one"), (10, "9" * 5000 + "@" + "." * 50)],
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Labels and benchmark items for stages that read them, with nulls and repeated ids."""
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(i, int(i % 2 == 0), 0) for i in range(100, 160)] + [(4, 1, None), (4, None, 0), (None, 0, 0), (100, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, prose(50, 30)), (2, prose(51, 20)), (2, None), (None, "x"), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)
