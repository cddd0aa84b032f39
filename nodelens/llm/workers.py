"""Helpers for running Python on Arrow batches in Spark tasks with bounded memory usage."""

import io
import re
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

import nodelens
from nodelens.storage import create_file, new_work_folder

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 * 2**20
SEGMENT_LENGTH = 2**18
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHITESPACE_PATTERNS = {str: re.compile(r"[ \t-\r]"), bytes: re.compile(rb"[ \t-\r]")}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library so executors don't need it installed."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF, shipping this library so executors don't need it installed."""
    _configure_session(SparkSession.active())
    return arrow_udf(func, return_type)


def encode_utf8(text: Column | str) -> Column:
    """Cast text to binary so that even invalid UTF-8 can be passed to Python. Null becomes empty bytes."""
    return coalesce(text, lit("")).cast("binary")


def decode_utf8(texts: pa.Array) -> Iterator[str]:
    """Lazily decode the values of an ``encode_utf8`` column. Invalid bytes become U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into contiguous slices of at most ``max_bytes`` of text plus one row."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def chunk_text(text: AnyStr, chunk_size: int = SEGMENT_LENGTH) -> Iterator[AnyStr]:
    """Split text losslessly at whitespace into chunks of about ``chunk_size``, to limit tokenization memory."""
    start = 0
    while boundary := _WHITESPACE_PATTERNS[type(text)].search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _configure_session(spark: SparkSession) -> None:
    """Ship the library and default to small Arrow batches, since tasks hold several off-heap copies of each."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(SLICE_BYTES))
    _ship_library(spark.sparkContext)


@cache
def _ship_library(sc: SparkContext) -> None:
    package_dir = Path(nodelens.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        # The package was imported from an archive already submitted with the job.
        return
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    spark = SparkSession.active()
    path = new_work_folder(spark, "library") + ".zip"
    create_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)
