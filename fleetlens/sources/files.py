"""File utilities for any Hadoop-compatible file system (HDFS, object store, local)."""

import uuid
from collections.abc import Callable, Iterable
from contextlib import closing

from pyspark.sql import SparkSession

# Writer options that stop Hadoop from creating a .crc sidecar for each file on a mounted file system.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on a mounted file system."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return local_path if scheme == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def concatenate_with_signature(
    spark: SparkSession,
    parts: Iterable[str],
    path: str,
    signature: Callable[[str], str],
) -> str:
    """Concatenate ``parts`` into a new file, append the ``signature`` of their MD5 digest, and return the digest."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    md5 = spark._jvm.java.security.MessageDigest.getInstance("MD5")
    with closing(
        spark._jvm.java.security.DigestOutputStream(fs.create(hadoop_path, False), md5)
    ) as target:
        for part in parts:
            with closing(fs.open(_resolve_hadoop_path(spark, part)[1])) as source:
                source.transferTo(target)
        digest = md5.digest().hex()
        target.write(bytearray(signature(digest).encode()))
    return digest


def read_digest_and_trailer(
    spark: SparkSession, path: str, tail_bytes: int
) -> tuple[str, bytes]:
    """Return the MD5 digest of a file excluding its last ``tail_bytes`` bytes, along with those trailing bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    md5 = spark._jvm.java.security.MessageDigest.getInstance("MD5")
    length = fs.getFileStatus(hadoop_path).getLen()
    sink = spark._jvm.java.security.DigestOutputStream(
        spark._jvm.java.io.OutputStream.nullOutputStream(), md5
    )
    with closing(fs.open(hadoop_path)) as source:
        spark._jvm.org.apache.commons.io.IOUtils.copyLarge(
            source, sink, 0, max(length - tail_bytes, 0)
        )
        return md5.digest().hex(), bytes(source.readAllBytes())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, new_path)
    if fs.exists(target) or not fs.rename(hadoop_path, target):
        raise FileExistsError(new_path)


class TemporaryFolder:
    """A temporary directory under ``parent``, deleted by ``remove()`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/fleetlens-scratch-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
