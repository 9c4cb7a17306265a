"""Helpers for Python workers: package distribution, text UDFs, and file I/O on shared storage."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from tallyhouse.llm.corpus import document_key, sanitize_text
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import scratch_path

TextFunction = Callable[[bytes], object]

_SHIPPED_CONTEXTS: set[SparkContext] = set()


def _iter_module_sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


@cache
def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_module_sources(files("tallyhouse"), "tallyhouse"):
            archive.writestr(path, source)
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    if spark.sparkContext not in _SHIPPED_CONTEXTS:
        folder = Folder(spark, scratch_path(spark, "code"))
        name = f"tallyhouse-{uuid4().hex}.zip"
        folder.create_file(name, _build_package_archive())
        spark.sparkContext.addPyFile(f"{folder.path}/{name}")
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _vectorize(func: TextFunction, return_type: str) -> Callable[[pa.Array], pa.Array]:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return apply_batch


def apply_text_udf(spark: SparkSession, func: TextFunction, return_type: str) -> Column:
    """Apply ``func`` to each row's UTF-8 text as a UDF of SQL type ``return_type``, so filtering needs no join."""
    ship_package(spark)
    return F.arrow_udf(_vectorize(func, return_type), return_type)(
        sanitize_text().cast("binary")
    )


def map_texts(docs: DataFrame, func: TextFunction, return_type: str) -> DataFrame:
    """Like :func:`apply_text_udf`, but return ``key`` and ``result`` columns. Spark never evaluates this form twice."""
    ship_package(docs.sparkSession)
    texts = docs.select(document_key(), sanitize_text().cast("binary"))
    apply_batch = _vectorize(func, return_type)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"key": batch[0], "result": apply_batch(batch[1])})
            for batch in batches
        )

    return texts.mapInArrow(
        map_partition,
        StructType(
            [texts.schema["key"], StructField("result", DataType.fromDDL(return_type))]
        ),
    )


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create a job's output folder. Raise ``FileExistsError`` if it is not empty; existing files are never deleted."""
    folder = Folder(spark, path)
    if folder.names("*"):
        raise FileExistsError(f"{folder.path} is not empty")
    folder.create()
    return folder


def _locate(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads, given an absolute path or an HDFS or object store URI."""
    fs, fs_path = _locate(path)
    return fs.open_input_file(fs_path)


@contextmanager
def creating_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that failed or repeated tasks are safe."""
    fs, fs_path = _locate(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, fs_path)
