"""Read CSV exports from a landing folder.

Small files are read whole, many per task, and large files are split by byte range; both paths produce the same rows.
Every file is accounted for except dotfiles, which are treated as in-progress writes.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.operators.relational import create_literal_table
from patronmap.sources.exports import parse_exports
from patronmap.sources.files import (
    UNLIMITED_FILE_AGE,
    exists,
    qualify_path,
    list_input_paths,
    list_matching_files,
    get_input_bytes,
)
from patronmap.sources.large_exports import parse_lines
from patronmap.workspace import new_folder_path, parallelism

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
BYTES_PER_TASK = 64 * 2**20
WHOLE_FILE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class LandingFolder:
    """A folder of CSV exports, or a single file. `is_archive` restores file names escaped by `unpack_archive`."""

    spark: SparkSession
    path: str
    is_archive: bool = False
    whole_file_bytes: int = WHOLE_FILE_BYTES

    def __post_init__(self) -> None:
        if not exists(self.spark, self.path):
            raise FileNotFoundError(
                f"The input folder or file {self.path} does not exist"
            )

    def parse_all(self) -> DataFrame:
        """Parse every file into `exports.parse_exports` rows, including the rejections from `passed_over`."""
        files = self._reader().load(self.path)
        # Spark packs only a few dozen files into a task, however small. Coalesce to avoid tiny output files.
        num_partitions = max(
            parallelism(self.spark), get_input_bytes(files) // BYTES_PER_TASK
        )
        parsed = self._parse(
            self._small(files).coalesce(num_partitions),
            F.col("_metadata.file_size") > self.whole_file_bytes,
        )
        return parsed.unionByName(self.passed_over(), allowMissingColumns=True)

    def arrivals(self, max_files_per_trigger: int = 100_000) -> DataFrame:
        """Return a stream with one row per new file, for `parse_arrivals`. Large files have null `content`."""
        reader = self.spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
        files = reader.options(
            maxFilesPerTrigger=max_files_per_trigger, maxFileAge=UNLIMITED_FILE_AGE
        ).load(self.path)
        large_files = files.filter(F.col("length") > self.whole_file_bytes).select(
            "_metadata.file_name", "length"
        )
        return (
            self._small(files)
            .unionByName(large_files, allowMissingColumns=True)
            .coalesce(parallelism(self.spark))
        )

    def parse_arrivals(self, batch_df: DataFrame) -> DataFrame:
        """Parse one micro-batch of `arrivals` into `exports.parse_exports` rows."""
        large_file_names = [
            name
            for (name,) in batch_df.filter("content IS NULL")
            .select("file_name")
            .collect()
        ]
        return self._parse(
            batch_df.filter("content IS NOT NULL"),
            F.col("_metadata.file_name").isin(large_file_names),
        )

    def passed_over(self) -> DataFrame:
        """Return a rejection row for each file Spark's readers skip: `empty`, or `hidden_name` for a `_` prefix."""
        files = self._reader().load(self.path)
        listed_files = list_input_paths(files).select(
            _decode_file_name(F.substring_index("value", "/", -1)).alias("file_name")
        )
        loaded_files = files.select(
            _decode_file_name(F.col("_metadata.file_name")).alias("file_name")
        )
        empty_files = listed_files.join(loaded_files, "file_name", "left_anti")
        hidden_files = create_literal_table(
            self.spark,
            list(zip(list_matching_files(self.spark, self.path, "_*"))),
            "name string",
        )
        rejections = empty_files.selectExpr("file_name", "'empty' AS reason").union(
            hidden_files.selectExpr("name", "'hidden_name'")
        )
        metadata_exprs = (
            "0L AS record_no",
            "'utf-8' AS encoding",
            "reason AS status",
            "0L AS unnamed_columns",
        )
        return self._renamed(rejections.selectExpr("*", *metadata_exprs))

    def _reader(self):
        return self.spark.read.format("binaryFile").schema(FILE_SCHEMA)

    def _small(self, files: DataFrame) -> DataFrame:
        return files.filter(F.col("length") <= self.whole_file_bytes).select(
            "_metadata.file_name", "length", "content"
        )

    def _parse(self, small_files: DataFrame, is_large: Column) -> DataFrame:
        parsed = parse_exports(small_files)
        lines = self.spark.read.text(self.path, lineSep="\n").filter(is_large)
        if not lines.isEmpty():
            metadata_exprs = (
                "_metadata.file_size AS length",
                "_metadata.file_block_start AS range_start",
            )
            lines_with_metadata = lines.selectExpr(
                "_metadata.file_name", *metadata_exprs, "binary(value) AS line"
            )
            parsed = parsed.unionByName(parse_lines(lines_with_metadata))
        return self._renamed(
            parsed.withColumn("file_name", _decode_file_name(F.col("file_name")))
        )

    def _renamed(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("file_name", F.url_decode("file_name"))
            if self.is_archive
            else df
        )


def unpack_archive(archive: DataFrame, folder: str | None = None) -> str:
    """Extract archived exports byte for byte into `folder`, or a new landing folder, and return its path.

    File name characters that could allow path traversal or hide the file are percent-encoded;
    a `LandingFolder` with `is_archive` decodes them.
    """
    folder = folder or new_folder_path(archive.sparkSession, "landing")
    file_system, path = _open(archive.sparkSession, folder)
    file_system.create_dir(path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                # Write to a temp file and rename, so partial files are never visible even if this task runs twice.
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{path}/{_escape_file_name(name)}")
            yield batch.select(["file_name"])

    archive.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()
    return folder


def _decode_file_name(name: Column) -> Column:
    # Spark reports URI-encoded file names, where a plus sign is a literal rather than a space.
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _escape_file_name(name: str) -> str:
    return re.sub(
        r"\A[._]|_\Z", lambda match: f"%{ord(match[0]):02X}", quote(name, safe="")
    )


def _open(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder to a PyArrow file system and path, since Spark cannot write raw bytes to named files."""
    uri = qualify_path(spark, folder)
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))
