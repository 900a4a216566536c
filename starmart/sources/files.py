"""Discover a delivery's CSV files and read them as numbered lines."""

import hashlib
import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, from_json, lit

from starmart.operators.numbering import ROW_BITS
from starmart.operators.reshape import union_all
from starmart.schemas import FILE_LINES_SCHEMA, RAW_SCHEMAS
from starmart.sources.lines import parse_accepted_lines, rejected_lines
from starmart.storage.folder import FileInfo, Folder, escape_glob

# Source files are named after their table without the system prefix, case-insensitively:
# cust_info.csv, CUST_AZ12.csv, sales_details_0007.csv.gz.
FILE_STEMS = {source: source.partition("_")[2] for source in RAW_SCHEMAS}
FILE_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")


class SourceFilesError(OSError):
    """Raised when the delivery folder or a required source file is missing."""


@dataclass(frozen=True)
class SourceFiles:
    """The files of one delivery, grouped by source."""

    spark: SparkSession
    by_source: dict[str, list[FileInfo]]

    @classmethod
    def find(
        cls, spark: SparkSession, folder: str, complete: bool = True
    ) -> "SourceFiles":
        """List the source files in a folder recursively.

        A ``complete`` delivery needs a file for each source, even if header-only: a full
        reload would otherwise empty a table because its file was late.
        """
        root = Folder(spark, str(folder))
        if not root.exists():
            raise SourceFilesError(f"The source folder {folder} does not exist")
        delivery = cls.among(spark, root.files())
        found = delivery.by_source
        missing = [
            f"{stem}*.csv" for source, stem in FILE_STEMS.items() if source not in found
        ]
        if missing and (complete or not found):
            raise SourceFilesError(f"{folder} has no file named {', '.join(missing)}")
        return delivery

    @classmethod
    def among(cls, spark: SparkSession, files: Iterable[FileInfo]) -> "SourceFiles":
        """Group files by source, ignoring those whose names match no source."""
        by_source: dict[str, list[FileInfo]] = {}
        for file in sorted(files):
            name = file.path.rpartition("/")[2].lower()
            for source, stem in FILE_STEMS.items():
                if name.startswith(stem) and name.endswith(FILE_SUFFIXES):
                    by_source.setdefault(source, []).append(file)
        return cls(spark, by_source)

    def fingerprint(self) -> str:
        """Return a digest that changes when a file is added, removed or rewritten."""
        return hashlib.sha256(repr(sorted(self.by_source.items())).encode()).hexdigest()

    def accepted(self, source: str) -> DataFrame:
        """Parse one source's accepted lines into typed rows, in one pass without a shuffle."""
        return parse_accepted_lines(
            self._read(source, self.by_source.get(source, [])), source
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines, computing exact line numbers only for them."""
        return self._numbered(rejected_lines(self.unnumbered_lines()))

    def file_names(self) -> DataFrame:
        """Return one ``file_name`` row per file."""
        paths_json = json.dumps(
            [file.path for files in self.by_source.values() for file in files]
        )
        paths = from_json(lit(paths_json), "array<string>")
        return self.spark.range(0, 1, numPartitions=1).select(
            explode(paths).alias("file_name")
        )

    def lines(self) -> DataFrame:
        """Read every line of every file as UTF-8, with its line number."""
        return self._numbered(self.unnumbered_lines())

    def unnumbered_lines(self) -> DataFrame:
        """Read every line with a provisional ``line_no``, counted from its block's byte offset.

        The number is exact in a file's first block, which is enough to identify the header.
        """
        return union_all(
            self._read(source, files) for source, files in self.by_source.items()
        )

    def _numbered(self, lines: DataFrame) -> DataFrame:
        """Correct the line numbers in multi-block files using per-block line counts."""
        files = (file for files in self.by_source.values() for file in files)
        large_files = [file for file in files if file.size > self._block_bytes]
        if not large_files:
            return lines.drop("block")
        block_window = Window.partitionBy("file_name").orderBy("block")
        shift = F.sum("count").over(block_window) - col("count") - col("block")
        line_counts = self._read("", large_files).groupBy("file_name", "block").count()
        joined = lines.join(
            line_counts.withColumn("shift", shift), ["file_name", "block"], "left"
        )
        numbered = joined.withColumn("line_no", expr("line_no + nvl(shift, 0)"))
        return numbered.select(lines.columns).drop("block")

    @cached_property
    def _block_bytes(self) -> int:
        return self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()

    @cached_property
    def _block_session(self) -> SparkSession:
        """A cloned session configured to read each file block into its own partition."""
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        session.conf.set("spark.sql.files.openCostInBytes", self._block_bytes)
        session.conf.set("spark.sql.sources.useV1SourceList", "text")
        session.conf.unset("spark.sql.files.maxPartitionNum")
        return session

    def _read(self, source: str, files: list[FileInfo]) -> DataFrame:
        columns = *FILE_LINES_SCHEMA.names, "block"
        empty_df = self.spark.sql("SELECT '', 0L, '', '', 0L WHERE false").toDF(
            *columns
        )
        if not files:
            return empty_df
        paths = [escape_glob(file.path) for file in files]
        lines = self._block_session.read.text(paths, lineSep="\n").selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B'))",
            f"_metadata.file_block_start + monotonically_increasing_id() % {1 << ROW_BITS} + 1",
            f"'{source}'",
            "value",
            "_metadata.file_block_start",
        )
        # A union uses the session of its left side, so the config overrides apply only to the scan.
        return empty_df.union(lines)
