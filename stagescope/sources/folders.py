"""File and directory operations on any Hadoop file system available to the Spark session."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path, which resolves the same way on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def get_file_size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    file_system, hadoop_path = _resolve(spark, path)
    hadoop_path = file_system.makeQualified(hadoop_path)
    return hadoop_path.getParent().toString(), hadoop_path.getName()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern. Glob characters in ``folder`` are escaped."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )


def has_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    return len(_glob_status(spark, folder, pattern)) > 0


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in str(folder)
    )
    file_system, hadoop_path = _resolve(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(hadoop_path) or []


def list_indexed_files(source: DataFrame) -> DataFrame:
    """Return the URI (``address``) of every file in a source's file index, keeping the data in the JVM."""
    spark = source.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        source._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("address")


def mkdirs(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve(spark, source)
    if not file_system.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path).close()


def make_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path
