"""Hadoop file system helpers for operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM to avoid several Py4J calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in joined_paths.splitlines())


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final ``path``, which must not already exist."""
    require_path_absent(spark, path)
    fs, source = _resolve_hadoop_path(spark, staging_path)
    if not fs.rename(source, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"could not rename {staging_path} to {path}")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON document atomically."""
    directory, _, name = path.rpartition("/")
    staging_path = f"{directory}/_{name}.{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(f"{json.dumps(value)}\n".encode())
    finally:
        stream.close()
    commit_path(spark, staging_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by :func:`write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def ensure_folder_config(
    spark: SparkSession, directory: str, config: dict[str, Any]
) -> None:
    """Save ``config`` in ``directory`` on first use, and raise ``FileExistsError`` if a later config differs."""
    path = f"{directory}/_terms.json"
    requested = {key: repr(value) for key, value in config.items()}
    if not exists(spark, path):
        write_json(spark, path, requested)
    elif (stored := read_json(spark, path)) != requested:
        changed_keys = [
            key for key in stored | requested if stored.get(key) != requested.get(key)
        ]
        raise FileExistsError(
            f"{directory} was written with other {' and '.join(changed_keys)}; see {path}"
        )
