"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, unix_millis, xxhash64

LATEST = "LATEST"


def join(folder: str, *names: str) -> str:
    """Join `folder` and `names` into a single path."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _without_checksums(fs):
    """Use the raw file system for local paths, since checksum sidecar files make renames non-atomic."""
    return fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a folder. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    (fs, hadoop_path), (other_fs, other_path) = _resolve_hadoop_path(
        spark, first
    ), _resolve_hadoop_path(spark, second)
    return fs.makeQualified(hadoop_path).equals(other_fs.makeQualified(other_path))


def to_escaped_path(uri: str) -> str:
    """Percent-decode `uri` and escape glob characters, so Spark readers treat it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List `uri`, `size` and `changed` (mtime) for each non-empty file at or under `paths`, without opening any."""
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    modified_ms = unix_millis("modificationTime").alias("changed")
    return files_df.select(
        col("_metadata.file_path").alias("uri"),
        col("length").alias("size"),
        modified_ms,
    )


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint that changes when any file at or under `paths` is added, removed, renamed or rewritten."""
    count, digest = (
        list_files(spark, paths)
        .agg(F.count("*"), bit_xor(xxhash64("uri", "size", "changed")))
        .first()
    )
    return f"{count} files, digest {digest}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. `target` must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not _without_checksums(fs).rename(
        source_path, target_path
    ):
        raise OSError(f"Cannot move {source} to {target}.")


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted on application exit."""
    folder = join(parent, f"shelfgap-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder and delete it when the block exits."""
    folder = make_temp_folder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = _without_checksums(fs).open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, replace: bool = False
) -> None:
    """Write a small UTF-8 file to a hidden temporary path and rename it, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs = _without_checksums(fs)
    hadoop = spark._jvm.org.apache.hadoop.fs
    if fs.exists(hadoop_path) and not (
        replace and fs.getFileStatus(hadoop_path).isFile()
    ):
        raise FileExistsError(path)
    temp_path = hadoop.Path(
        fs.makeQualified(hadoop_path).getParent(), f".{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        # Distributed file systems need an explicit overwrite option to rename onto an existing file.
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = (
            hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
        )
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, hadoop_path, options
        )


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version subfolder to write to, and update the `LATEST` pointer file only if the block succeeds."""
    version_id = uuid.uuid4().hex
    yield join(folder, version_id)
    write_text(spark, join(folder, LATEST), version_id, replace=True)


def find_latest_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest successfully written version in `folder`."""
    return join(folder, read_text(spark, join(folder, LATEST)))
