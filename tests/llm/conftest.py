"""A fixture that writes small DataFrames as Parquet to an input directory for the queries."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def folder_of(tmp_path) -> Callable[..., str]:
    def write_tables(**tables: DataFrame) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables
