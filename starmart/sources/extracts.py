"""Reader for typed Parquet extracts, with one ``<table>.parquet`` file or folder per source."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.model.cleaning import clean_sales, clean_tables
from starmart.model.star import DerivedStar, Star
from starmart.schemas import FILE_LINES_SCHEMA, RAW_SCHEMAS, SALES
from starmart.session import force_skew_join_optimisation
from starmart.sources.lines import parse_accepted_lines

FILE_LINES = "source_file_lines"

# Default business date for extracts. It is fixed rather than read from the system
# clock, so results are reproducible for the same extracts.
BUSINESS_TIME = datetime(2026, 1, 31)
BUSINESS_DATE = BUSINESS_TIME.date()

_SCHEMAS = {**RAW_SCHEMAS, FILE_LINES: FILE_LINES_SCHEMA}


class Extracts:
    """Raw tables in a folder, with the cleaned tables and star schema derived from them.

    Exposes ``raw``, ``clean`` and ``star`` like a ``Warehouse``, but persists nothing.
    """

    def __init__(
        self, spark: SparkSession, folder: str, today: date = BUSINESS_DATE
    ) -> None:
        force_skew_join_optimisation(spark)
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._clean = clean_tables(self.raw, today)
        self._delivered = clean_tables(
            lambda name: parse_accepted_lines(self.delivery(), name), today
        )

    def raw(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(_SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def clean(self, name: str) -> DataFrame:
        """Return a cleaned table."""
        return self._clean(name)

    def star(self) -> Star:
        """Return the star schema derived from the cleaned tables."""
        return DerivedStar(self._clean, self.sales_between)

    def sales_between(self, first_year: int, last_year: int) -> DataFrame:
        """Return cleaned sales for a range of order years. The scan skips row groups outside it."""
        in_range = f"sls_order_dt BETWEEN {first_year}0101 AND {last_year}1231"
        return clean_sales(self.raw(SALES).filter(in_range))

    def delivery(self) -> DataFrame:
        """Return the lines of the source files that arrived after the extracts were taken."""
        return self.raw(FILE_LINES)

    def delivered(self, name: str) -> DataFrame:
        """Return a cleaned table built from the delivery only."""
        return self._delivered(name)

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream that processes each existing and new file once."""
        reader = self.spark.readStream.schema(_SCHEMAS[name])
        # A plain streaming path must be a folder; a glob also matches a single-file table.
        pattern = f"{self._folder}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
