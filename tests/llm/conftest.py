from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.support import find_plan_issues


@pytest.fixture(scope="module", autouse=True)
def written_plans_scale() -> Iterator[None]:
    """Check the query plan of every intermediate table that an operator writes."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert not find_plan_issues(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        yield
