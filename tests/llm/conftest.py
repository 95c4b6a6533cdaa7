"""Shared fixtures for the corpus tests."""

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_duck(medium_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "benchmark", "conversations"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        yield connection
