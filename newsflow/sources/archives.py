"""Zipped 15-minute article archives, read in parallel into numbered raw lines.

Each archive is one task: a zip cannot be split, and an archive holds one 15-minute batch
(a few MB), so parallelism comes from the number of archives. Lines are decoded as UTF-8
with undecodable bytes replaced by U+FFFD, which the line checks then reject as ``decode``.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.ordering import number_rows

LINES_SCHEMA = "file string, line_no long, value string"
CHUNK_LINES = 50_000


def _member_lines(archive: zipfile.ZipFile, member: str) -> Iterator[str]:
    """Lines of one archive member, split at ``\n`` only and decoded as they are read."""
    with archive.open(member) as raw:
        for line in io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="\n"):
            yield line[:-1] if line.endswith("\n") else line


def unzip_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(path, content)`` rows of zip archives -> ``(file, line_no, value)`` in chunks of
    ``CHUNK_LINES`` lines; an archive is decompressed as it is read, never whole."""
    for batch in batches:
        for content in batch["content"]:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for member in archive.namelist():
                    part, first = [], 1
                    for line in _member_lines(archive, member):
                        part.append(line)
                        if len(part) == CHUNK_LINES:
                            yield pd.DataFrame({"file": member, "line_no": range(first, first + len(part)),
                                                "value": part})
                            first += len(part)
                            part = []
                    if part:
                        yield pd.DataFrame({"file": member, "line_no": range(first, first + len(part)),
                                            "value": part})


def scan_archives(spark: SparkSession, folder: str, listed_files: DataFrame | None = None) -> DataFrame:
    """Numbered raw lines of every ``*.zip`` archive under ``folder``.

    With ``listed_files`` (a column ``file`` of archive names without ``.zip``), only
    archives listed there are read."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
                .select(F.regexp_replace(F.substring_index("path", "/", -1), "\\.zip$", "").alias("_name"), "content"))
    if listed_files is not None:
        archives = archives.join(listed_files.select(F.col("file").alias("_name")).distinct(), "_name", "left_semi")
    return archives.select("content").mapInPandas(unzip_lines, LINES_SCHEMA)


def _unzip_landed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content, landed in zip(batch["content"], batch["landed_ts"]):
            for part in unzip_lines(iter([pd.DataFrame({"content": [content]})])):
                yield part.assign(landed_ts=landed)[["file", "line_no", "landed_ts", "value"]]


def read_landed_archives(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines from zip archives dropped into ``folder``: each archive is
    one landing, stamped with its modification time (``file, line_no, landed_ts, value``)."""
    binary = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(binary).option("pathGlobFilter", "*.zip")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    raw = reader.load(folder).select("content", F.col("modificationTime").cast("timestamp_ntz").alias("landed_ts"))
    return raw.mapInPandas(_unzip_landed, "file string, line_no long, landed_ts timestamp_ntz, value string")


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered raw lines of plain text files: ``file`` (base name), ``line_no``, ``value``.

    Lines end at ``\n`` only, as in the archives. A large file is read in several splits;
    each split numbers its own lines in read order, and splits add the line counts of the
    file's earlier splits (a small per-split table), so no task holds a whole file."""
    raw = spark.read.format("text").option("lineSep", "\n").load(folder).select(
        F.substring_index(F.col("_metadata.file_path"), "/", -1).alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), "value")
    numbered = number_rows(raw, ["_block", "_pos"], F.col("_block"), group=["file"], name="line_no")
    return numbered.select("file", "line_no", "value")
