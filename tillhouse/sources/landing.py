"""Landing area that stores exact, gzip-compressed copies of source files, one folder per file.

Gzip is not splittable, so large files are split into parts that can be written and read in
parallel. Concatenating the parts in order yields a valid gzip of the whole file::

    file_name=sales.csv/part-00000.txt.gz                      from line 1
    file_name=sales.csv/first_line=250001/part-00003.txt.gz    from line 250001
    file_name=sales.csv/part-00000.txt                         commit marker

The commit marker is written last, after the parts are verified. Readers skip files without one.
"""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.checksums import combined_crc32
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.filesystem import Folder
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folder import UNLIMITED_FILE_AGE

# Each part is loaded fully into memory: about 20 MB at typical line lengths.
LINES_PER_PART = 250_000

# Maximum files per micro-batch, so a stream processes a backlog incrementally.
FILES_PER_BATCH = 1000

_PART_PATH_PATTERN = r"/file_name=([^/]*)/(?:first_line=(\d+)/)?[^/]*$"
_PART_READ_OPTIONS = {
    "wholetext": True,
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.gz",
}
_MARKER_READ_OPTIONS = {**_PART_READ_OPTIONS, "pathGlobFilter": "*.txt"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class LandingArea:
    """Writes and reads raw files as rows of ``file_name``, ``line_no`` and ``line_text``."""

    folder: Folder
    lines_per_part: int = LINES_PER_PART

    def land(self, lines: DataFrame) -> DataFrame:
        """Write the files in ``lines``, overwriting any existing files with the same names.

        Returns:
            Statistics for the written files, as in :meth:`measure`.

        Raises:
            OSError: if a written file's size differs from its input. No file is then committed.
        """
        self._write_parts(lines)
        line_bytes = F.octet_length("line_text") + 1
        expected_sizes = lines.groupBy("file_name").agg(
            F.sum(line_bytes).alias("sent_bytes")
        )
        stats = materialize(
            expected_sizes.join(
                _compute_file_stats(self._unreceipted_parts()), "file_name", "left"
            )
        )
        mismatch = stats.where("NOT byte_count <=> sent_bytes").first()
        if mismatch:
            raise OSError(
                f"the landed copy of {mismatch.file_name!r} differs from what was sent"
            )
        markers = stats.select(
            "file_name", F.to_json(F.struct("byte_count", "content_crc32"))
        )
        markers.write.save(self.folder.path, "text", "append", partitionBy="file_name")
        return stats.drop("sent_bytes")

    def read(self) -> DataFrame:
        """Read the lines of all committed files."""
        return _lines(self._whole_files([self.folder.path]))

    def measure(self) -> DataFrame:
        """Return ``line_count``, ``byte_count`` and ``content_crc32`` of each decompressed file."""
        return _compute_file_stats(self._whole_files([self.folder.path]))

    def arrivals(self) -> DataFrame:
        """Stream the commit marker paths of newly landed files, for :meth:`read_arrived`."""
        self.folder.make()
        # A missing marker is safe to ignore: its file is being overwritten and will get a new one.
        reader = self.folder.spark.readStream.options(
            maxFileAge=UNLIMITED_FILE_AGE,
            maxFilesPerTrigger=FILES_PER_BATCH,
            ignoreMissingFiles=True,
        )
        return reader.text(self.folder.path, **_MARKER_READ_OPTIONS).select(
            "_metadata.file_path"
        )

    def read_arrived(self, markers: DataFrame) -> DataFrame:
        """Read the lines of the files in one micro-batch of :meth:`arrivals`."""
        folders = {_get_file_folder(marker.file_path) for marker in markers.collect()}
        return _lines(self._whole_files(sorted(folders)))

    def _whole_files(self, folders: list[str]) -> DataFrame:
        parts, markers = (
            self._files(folders, options)
            for options in (_PART_READ_OPTIONS, _MARKER_READ_OPTIONS)
        )
        return skew_join(parts, markers.select("file_name"), ["file_name"], "left_semi")

    def _unreceipted_parts(self) -> DataFrame:
        """Read uncommitted parts, using file listings to avoid scanning committed files."""
        written, committed = (
            set(
                map(
                    _get_file_folder,
                    self._files([self.folder.path], options).inputFiles(),
                )
            )
            for options in (_PART_READ_OPTIONS, _MARKER_READ_OPTIONS)
        )
        return self._files(sorted(written - committed), _PART_READ_OPTIONS)

    def _files(self, folders: list[str], options: dict) -> DataFrame:
        return _parse_part_paths(self.folder.spark.read.text(folders, **options))

    def _write_parts(self, lines: DataFrame) -> None:
        part_window = Window.partitionBy(
            "file_name", F.expr(f"(line_no - 1) DIV {self.lines_per_part}")
        )

        def assign_parts(df: DataFrame) -> DataFrame:
            assigned_df = df.withColumn(
                "first_line", F.min("line_no").over(part_window)
            )
            return assigned_df.sortWithinPartitions(
                "file_name", "first_line", "line_no"
            )

        # Writing a file's first part overwrites its whole folder, which removes any stale parts.
        first_parts = assign_parts(lines.where(F.col("line_no") <= self.lines_per_part))
        first_parts.where("first_line <= 1").select(
            "file_name", "line_text"
        ).write.options(partitionOverwriteMode="dynamic", compression="gzip").save(
            self.folder.path, "text", "overwrite", partitionBy="file_name"
        )

        remaining_parts = assign_parts(lines).where("first_line > 1")
        remaining_parts.select("file_name", "first_line", "line_text").write.options(
            compression="gzip"
        ).save(
            self.folder.path, "text", "append", partitionBy=["file_name", "first_line"]
        )


def read_lines(folder: Folder) -> DataFrame:
    """Read the text files in a folder as numbered lines, ready for landing.

    Large files are read in parallel, in blocks. A line's number is its position within its block
    plus the line count of all preceding blocks.
    """
    block_keys = ["file_name", "file_block_start"]
    lines = materialize(
        folder.spark.read.text(folder.path).selectExpr(
            *(f"_metadata.{name}" for name in block_keys),
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(*block_keys, (cumulative_lines - F.col("last_place")).alias("shift"))
    )
    joined_df = lines.join(materialize(offsets), block_keys)
    return joined_df.selectExpr("file_name", "place + shift AS line_no", "line_text")


def _compute_file_stats(parts: DataFrame) -> DataFrame:
    part_stats = parts.selectExpr(
        "file_name",
        "first_line",
        "octet_length(value) AS bytes",
        "octet_length(value) - octet_length(replace(value, '\\n', '')) AS lines",
        "crc32(binary(value)) AS crc",
    )
    descending_window = Window.partitionBy("file_name").orderBy(F.desc("first_line"))
    return (
        part_stats.withColumn(
            "bytes_after", F.sum("bytes").over(descending_window) - F.col("bytes")
        )
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("bytes").alias("byte_count"),
            combined_crc32(F.col("crc"), F.col("bytes_after")).alias("content_crc32"),
        )
    )


def _get_file_folder(uri: str) -> str:
    """Return the ``file_name=`` folder that contains a part or commit marker."""
    base_path, separator, suffix = uri.rpartition("/file_name=")
    return unquote(base_path + separator + suffix.partition("/")[0])


def _parse_part_paths(parts: DataFrame) -> DataFrame:
    """Extract the source file name and first line number from each part's path."""
    path = F.col("_metadata.file_path")
    # File names are escaped twice: as a partition folder name, then as part of a URI.
    name = _unescape(_unescape(F.regexp_extract(path, _PART_PATH_PATTERN, 1)))
    first_line = F.regexp_extract(path, _PART_PATH_PATTERN, 2).try_cast("bigint")
    return parts.select(
        F.when(name != _NULL_PARTITION, name).otherwise("").alias("file_name"),
        F.coalesce(first_line, F.lit(1)).alias("first_line"),
        "value",
    )


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _lines(parts: DataFrame) -> DataFrame:
    without_trailing_newline = F.expr("left(value, length(value) - 1)")
    exploded = F.posexplode(F.split(without_trailing_newline, "\n")).alias(
        "place", "line_text"
    )
    lines = parts.select("file_name", "first_line", exploded)
    return lines.selectExpr("file_name", "first_line + place AS line_no", "line_text")
