"""Read source tables as Parquet file streams."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tillwise.errors import MissingTableError
from tillwise.runtime.files import HadoopFileSystem
from tillwise.sources.dataset import Dataset, get_current_members
from tillwise.sources.readers import FolderSource
from tillwise.sources.schemas import conform_to_schema, get_expected_schema


class StreamingDataset:
    """Streaming access to a folder's tables. Static tables are available through ``fixed``."""

    def __init__(
        self,
        source: FolderSource,
        text_ids: bool = False,
        text_dates: bool = False,
        files_per_batch: int | None = None,
    ):
        self.fixed = Dataset(source, text_ids, text_dates)
        self._source = source
        self._text_ids = text_ids
        self._text_dates = text_dates
        self._options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )

    def table(self, name: str, arrival: bool = False) -> DataFrame:
        """Stream the expected columns of a table, starting with its existing files.

        The schema of those files is validated as in a batch job, because a stream would silently
        read a missing column as nulls.
        """
        expected_schema = get_expected_schema(name, arrival, self._text_ids)
        path = self._source.path(name)
        fs = HadoopFileSystem(self._source.spark, path)
        try:
            fields = [
                field
                for field in self._source.read(name).schema
                if field.name in expected_schema
            ]
        except MissingTableError:
            if not fs.exists(path):
                raise
            fields = [
                StructField(column, dtype) for column, dtype in expected_schema.items()
            ]
        if fs.is_file(path):
            # Spark can stream a single file only through a glob pattern.
            path = self._source.path(f"{{{name}}}")
        reader = self._source.spark.readStream.schema(StructType(fields)).options(
            **self._options
        )
        return conform_to_schema(
            reader.parquet(path), name, expected_schema, self._text_dates
        )

    def orders(self, arrival: bool = False) -> DataFrame:
        return self.table("order_record", arrival)

    def lines(self, arrival: bool = False) -> DataFrame:
        return self.table("purchase_record", arrival)

    def members(self) -> DataFrame:
        return get_current_members(self.table("member_info"))
