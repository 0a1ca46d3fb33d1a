"""Small-file utilities on the Hadoop FileSystem API, supporting the same paths and credentials as Spark."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
    return sorted(_visible_names(spark, folder))


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has any non-hidden entries, without listing it in full."""
    return any(_visible_names(spark, folder))


def has_matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern, using the same syntax as Spark's readers."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory and return its qualified URI. Raise ``FileExistsError`` if it has non-hidden entries."""
    if has_entries(spark, folder):
        raise FileExistsError(folder)
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within a file system. The target must not exist."""
    (fs, source_path), (_, target_path) = _resolve_filesystem(
        spark, source
    ), _resolve_filesystem(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file by streaming its content. The target must not exist."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_resolve_filesystem(spark, source),
        *_resolve_filesystem(spark, target),
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    )


def list_scanned_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``df``, including empty files. The list stays in the JVM."""
    spark = df.sparkSession
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(paths, string_encoder)
    decode_expr = "url_decode(replace(regexp_replace(value, '^([^:/]+):///', '$1:/'), '+', '%2B')) as path"
    return DataFrame(paths_dataset.toDF(), spark).selectExpr(decode_expr)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if the path already exists."""
    fs, temp_path = _resolve_filesystem(
        spark, f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    )
    _, target_path = _resolve_filesystem(spark, path)
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content.encode()))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def _visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
