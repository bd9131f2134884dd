"""The landing folder, where the shop's CSV exports arrive.

Files are read in place and in parallel splits. Each starts with a header line and is identified by
its name; a large export may arrive in chunks of the same name, each in its own subfolder. In a
subfolder named `from-line-N`, the first line after each chunk's header is line N of the export.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lag,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from eventmart import schemas
from eventmart.sources.ddl import partition_value
from eventmart.sources.external import ExternalTable
from eventmart.sources.files import Location, move_all
from eventmart.sources.records import (
    FINISHED_SUFFIX,
    TEXT_RECORD_SCHEMA,
    CsvDialect,
    contains_record,
    split_records,
)
from eventmart.sources.scratch import Scratch

_FILE_LOOKUP_OPTIONS = {
    "pathGlobFilter": f"*{FINISHED_SUFFIX}",
    "recursiveFileLookup": "true",
}
# Unlike the text reader, the CSV reader can skip each file's first line. With quoting disabled and
# a separator that no line can contain, it returns the remaining lines unsplit.
_LINE_READER_OPTIONS = {
    "header": "true",
    "sep": "\r\r",
    "quote": "",
    **_FILE_LOOKUP_OPTIONS,
}
# The CSV reader skips whitespace-only lines as if they were empty, so they are read as text.
_WHITESPACE_ONLY_PATTERN = r"\A[\x00-\x20]+\z"
_CHUNK_PREFIX = "from-line-"
_CHUNK_FOLDER_PATTERN = rf"\A{_CHUNK_PREFIX}(-?[0-9]+)/"


def _percent_decode(column_name: str) -> Column:
    """Decode a percent-encoded file metadata column, preserving literal plus signs."""
    return url_decode(replace(col(column_name), lit("+"), lit("%2B")))


def _file_name() -> Column:
    return _percent_decode("_metadata.file_name").alias("file_name")


def _filter_by_file_names(df: DataFrame, file_names: list[str] | None) -> DataFrame:
    return df if file_names is None else df.filter(col("file_name").isin(file_names))


def require_files_exist(files: DataFrame, file_names: list[str] | None) -> None:
    """Raise if any of `file_names` is missing from the distinct `file_name` values in `files`."""
    if file_names is not None:
        found = {
            row.file_name for row in _filter_by_file_names(files, file_names).collect()
        }
        if missing := set(file_names) - found:
            raise FileNotFoundError(
                f"listed but not landed: {', '.join(sorted(missing))}"
            )


@dataclass(frozen=True)
class LandingFolder:
    """Reader for the fully uploaded CSV files anywhere under `path`."""

    spark: SparkSession
    path: str
    dialect: CsvDialect = CsvDialect()

    def files(self) -> DataFrame:
        """List the `file_name` of each fully uploaded, non-empty file without opening it."""
        listing = (
            self.spark.read.format("binaryFile")
            .options(**_FILE_LOOKUP_OPTIONS)
            .load(self.path)
        )
        return listing.select(
            substring_index("path", "/", -1).alias("file_name")
        ).distinct()

    def text_fields(self) -> DataFrame:
        """Return `file_name` and nine string fields per non-empty line after each file's first."""
        lines = (
            self.spark.read.schema(TEXT_RECORD_SCHEMA)
            .options(**self._options())
            .csv(self.path)
        )
        blank_lines = self._text().select(_file_name(), col("value").alias("line"))
        blank_lines = split_records(
            blank_lines.filter(col("line").rlike(_WHITESPACE_ONLY_PATTERN)),
            self.dialect,
        )
        fields = schemas.EVENT_FIELDS
        return lines.select(_file_name(), *fields).union(
            blank_lines.select("file_name", *fields)
        )

    def records(self, file_names: list[str] | None = None) -> DataFrame:
        """Read text records, with `file_name` and `line`, from the given files (default: all).

        Whitespace-only lines are skipped here, but `record_counts` includes them.
        """
        if file_names is not None:
            require_files_exist(self.files(), file_names)
        return split_records(
            _filter_by_file_names(self._body(self.spark.read), file_names), self.dialect
        )

    def record_counts(self, file_names: list[str] | None = None) -> DataFrame:
        """Count the `records` per `file_name` without parsing them."""
        is_record = contains_record(self.dialect)
        has_nonstandard_header = (col("file_block_start") == 0) & min_by(
            is_record, "position"
        )
        return (
            self._placed_lines(file_names)
            .groupBy("file_path", "file_block_start")
            .agg(
                (count_if(is_record) - has_nonstandard_header.cast("long")).alias(
                    "records"
                )
            )
            .groupBy(
                substring_index(_percent_decode("file_path"), "/", -1).alias(
                    "file_name"
                )
            )
            .agg(F.sum("records").alias("records"))
        )

    def stream_records(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream text records as files arrive, reading each file once."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return split_records(self._body(reader), self.dialect)

    def as_table(self, name: str) -> ExternalTable:
        """Return an external table definition that exposes the files as nine string columns."""
        folder = Location(self.spark, self.path)
        return ExternalTable(
            name, schemas.TEXT_STAGING, folder, "csv", None, self._options()
        )

    def numbered_lines(self, file_names: list[str] | None = None) -> DataFrame:
        """Read every line, with `file_name` and `line_no`, from the given files (default: all).

        `file_name` is the path relative to the landing folder. Chunks under `from-line-N` use the
        name and line numbers of the full export, and their own headers are dropped.

        The first pass counts the lines in each file split. The second offsets a line's position in
        its split by the line count of earlier splits, so no file has to be read by a single task.
        """
        lines = self._placed_lines(
            file_names and [name.rpartition("/")[2] for name in file_names]
        )
        split_keys = ["file_path", "file_block_start"]
        cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
        root = Location(self.spark, self.path).qualified().path
        relative_path = substr(_percent_decode("file_path"), lit(len(root) + 2))
        splits = (
            lines.groupBy(*split_keys)
            .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
            .select(
                *split_keys,
                regexp_replace(relative_path, _CHUNK_FOLDER_PATTERN, "").alias(
                    "file_name"
                ),
                regexp_extract(relative_path, _CHUNK_FOLDER_PATTERN, 1)
                .try_cast("long")
                .alias("resumes_at"),
                (F.sum("lines").over(cumulative_window) - col("last_position")).alias(
                    "shift"
                ),
            )
        )
        splits = Scratch(self.spark, "splits").store(
            _filter_by_file_names(splits, file_names)
        )
        local_line_no = col("position") + col("shift")
        chunk_start = col("resumes_at")
        line_no = coalesce(chunk_start + (local_line_no - 2), local_line_no)
        numbered = lines.join(splits, split_keys).filter(
            chunk_start.isNull() | (local_line_no > 1)
        )
        return numbered.select("file_name", line_no.alias("line_no"), "line")

    def _text(self) -> DataFrame:
        return self.spark.read.options(**_FILE_LOOKUP_OPTIONS).text(self.path)

    def _placed_lines(self, file_names: list[str] | None = None) -> DataFrame:
        """Read each `line` with its file split and a `position` that increments in that split."""
        lines = self._text()
        if file_names is not None:
            lines = lines.filter(
                _percent_decode("_metadata.file_name").isin(file_names)
            )
        return lines.select(
            col("value").alias("line"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("position"),
        )

    def _options(self) -> dict[str, str]:
        return {"header": "true", **_FILE_LOOKUP_OPTIONS, **self.dialect.options()}

    def _body(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        # Name the column after the expected header, so Spark warns only when a header differs.
        line_schema = schemas.columns(**{self.dialect.header: schemas.TEXT})
        lines = (
            reader.schema(line_schema).options(**_LINE_READER_OPTIONS).csv(self.path)
        )
        return lines.select(_file_name(), "*").toDF("file_name", "line")


def restore_files(
    lines: DataFrame, landing: LandingFolder, piece_lines: int = 250_000
) -> None:
    """Write archived lines (`file_name`, `line_no`, `line`) back as files in a landing folder.

    A file longer than `piece_lines` lines is split into chunks that are written in parallel. Each
    chunk after the first goes to a `from-line-N` subfolder and gets its own header. Gaps in the
    archive are padded with empty lines, so `numbered_lines` returns the original line numbers.
    """
    chunk_start = col("line_no") - pmod(col("line_no") - 1, piece_lines)
    chunk_window = Window.partitionBy("piece", "file_name").orderBy("line_no")
    header_line_no = when(col("piece") == 1, 1).otherwise(col("piece") - 1)
    gap_size = (
        col("line_no") - coalesce(lag("line_no").over(chunk_window), header_line_no) - 1
    )
    padded_line = concat_ws("", repeat(lit("\n"), gap_size.cast("int")), "line")
    body = lines.filter(col("line_no") != 1).withColumn("piece", chunk_start)
    original_header = when(
        (col("line_no") == 1) & col("line").rlike(r"\w"), col("line")
    )
    default_header = lit(landing.dialect.header)
    headers = lines.groupBy("file_name", chunk_start.alias("piece")).agg(
        coalesce(F.max(original_header), default_header).alias("line")
    )
    target = Location(landing.spark, landing.path)
    target.make_folder()
    with Scratch(landing.spark, "restore") as scratch:
        (
            body.unionByName(headers, allowMissingColumns=True)
            .withColumn("line", padded_line)
            .sortWithinPartitions("piece", "file_name", "line_no")
            .select("piece", "file_name", "line")
            .write.partitionBy("piece", "file_name")
            .option("maxRecordsPerFile", 0)
            .text(scratch.folder.path)
        )
        move_all(
            move
            for chunk in scratch.folder.children()
            for move in _iter_file_moves(chunk, target)
        )


def _iter_file_moves(
    chunk: Location, landing: Location
) -> Iterator[tuple[Location, Location]]:
    """Yield (source, destination) for the single file in each `file_name=` folder of a chunk."""
    chunk_start = int(partition_value(chunk.name))
    target_folder = (
        landing if chunk_start == 1 else landing / f"{_CHUNK_PREFIX}{chunk_start}"
    )
    for folder in chunk.children():
        name = partition_value(folder.name) or ""
        # Spark ignores names that start with "_" or ".", and ".." would escape the folder.
        if all(part and not part.startswith(("_", ".")) for part in name.split("/")):
            (file,) = folder.children()
            yield file, target_folder / name
        elif name.endswith(FINISHED_SUFFIX):
            raise ValueError(f"{name!r} cannot be the name of a landed file")


def create_scratch_landing(lines: DataFrame) -> LandingFolder:
    """Restore the archived files to a new landing folder in the shared scratch space."""
    spark = lines.sparkSession
    landing = LandingFolder(spark, Scratch(spark, "landing").folder.path)
    restore_files(lines, landing)
    return landing
