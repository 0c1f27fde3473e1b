"""File utilities that use the Hadoop file system configured in Spark for each path."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaObject:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directories(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    entries = fs.listStatus(hadoop_path)
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Return the file names directly under ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries if entry.isFile()]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, target_path = get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    source_path = _get_hadoop_class(spark, "Path")(source)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file via a temp file and rename, so readers never see a partial write."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.tmp")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context_cls = _get_hadoop_class(spark, "FileContext")
    context_cls.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )
