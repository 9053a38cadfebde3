from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(autouse=True)
def few_partitions(settings):
    """Use fewer partitions, since task startup dominates these operators' many small jobs."""
    settings(
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )
