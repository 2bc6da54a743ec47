"""Path and file utilities for the session's configured Hadoop file system."""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark.sql import SparkSession

from probelake.runtime import overriding, parallelism

# By default, a file stream ignores files more than a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a directory path so that it matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path).rstrip("/"))


def _hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path


def hadoop_settings(spark: SparkSession, prefixes: Iterable[str]) -> dict[str, str]:
    """Return the non-empty Hadoop settings whose keys start with any of the prefixes."""
    conf = _hadoop_conf(spark)
    # Fetch each map as JSON in one Py4J call; iterating over its entries would take hundreds.
    mapper = getattr(spark._jvm, "com.fasterxml.jackson.databind.ObjectMapper")()
    return {
        prefix + name: value.strip()
        for prefix in prefixes
        for name, value in json.loads(
            mapper.writeValueAsString(conf.getPropsWithPrefix(prefix))
        ).items()
        if value and value.strip()
    }


def supports_unicode_paths(spark: SparkSession, path: str) -> bool:
    """Return whether Unicode names work under a path. On local disks this depends on the locale."""
    encoding = getattr(spark._jvm, "java.lang.System").getProperty("sun.jnu.encoding")
    return encoding == "UTF-8" or not qualify_path(spark, path).startswith(
        ("file:", "viewfs:")
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique temporary directory that is deleted on success and kept on failure."""
    path = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    yield path
    file_system.delete(hadoop_path, True)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def infer_partition_columns(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Infer a table's partition columns by inspecting one directory per level."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, str(path))
    if not file_system.exists(hadoop_path):
        return ()
    partition_columns = []
    children = file_system.listStatusIterator(hadoop_path)
    while children.hasNext():
        child = children.next()
        if child.isDirectory() and (
            match := re.match(r"(\w+)=", child.getPath().getName())
        ):
            partition_columns.append(match[1])
            children = file_system.listStatusIterator(child.getPath())
    return tuple(partition_columns)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to a path so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core, not per path, for readers created in the context."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return overriding(spark, {conf_key: parallelism(spark)})
