"""Landing order lines from fetched JSON pages.

Each page body is a JSON array of flat objects with the order-line keys.
Values are landed as text exactly as delivered: a JSON string gives its
unescaped text, a JSON number gives its digits as written (``19.90`` stays
``19.90``), JSON null or a missing key gives NULL, and other keys are ignored.

Spark's JSON readers re-render numbers (``19.90`` becomes ``19.9``), so the
body is decoded by a small helper that keeps each number's text. It runs
inside ``mapInArrow``, where a task turns one page at a time into Python
objects. Pages are spread over tasks like any other rows, and auditing totals
and publishing stay in Spark. A body that is
not an array of objects fails the job, so a broken page never lands half.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from ordercraft.operators.cleaning import RAW_COLUMNS


class MalformedPage(ValueError):
    """A page body that is not a JSON array of objects."""


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _as_text(value) -> tuple[str | None, bool]:
    """(landed text, whether the JSON value was not a string or null)."""
    if value is None:
        return None, False
    if isinstance(value, _Number):
        return str.__str__(value), True
    if isinstance(value, str):
        return value, False
    if isinstance(value, bool):
        return ("true" if value else "false"), True
    return json.dumps(value, ensure_ascii=False, separators=(",", ":")), True


def decode_body(body: str, keys=RAW_COLUMNS):
    """Objects of one page as (texts, missing_key, extra_key, non_text) tuples."""
    try:
        items = json.loads(body, parse_float=_Number, parse_int=_Number, parse_constant=_refuse)
    except (TypeError, ValueError) as exc:
        raise MalformedPage(f"page body is not valid JSON: {exc}") from None
    if not isinstance(items, list):
        raise MalformedPage("page body is not a JSON array")
    wanted = set(keys)
    out = []
    for obj in items:
        if not isinstance(obj, dict):
            raise MalformedPage("page element is not a JSON object")
        texts, non_text = [], False
        for k in keys:
            text, odd = _as_text(obj.get(k))
            texts.append(text)
            non_text = non_text or odd
        present = obj.keys()
        out.append((texts, not wanted.issubset(present), any(k not in wanted for k in present), non_text))
    return out


LINE_SCHEMA = StructType(
    [StructField("page_no", LongType()), StructField("line_no", IntegerType())]
    + [StructField(c, StringType()) for c in RAW_COLUMNS]
    + [StructField("missing_keys", BooleanType()), StructField("extra_keys", BooleanType()),
       StructField("non_text", BooleanType())]
)

AUDIT_SCHEMA = StructType([
    StructField("page_no", LongType()), StructField("objects", LongType()),
    StructField("missing_keys", LongType()), StructField("extra_keys", LongType()),
    StructField("non_text", LongType()),
])


# Rows and characters of bodies per output batch of the decoder, so its memory
# stays bounded however many objects the pages of one input batch hold. Input
# batches are bounded by spark.sql.execution.arrow.maxBytesPerBatch (64 MB by default).
OUTPUT_ROWS = 10_000
OUTPUT_CHARACTERS = 1 << 20

LINE_BATCH, AUDIT_BATCH = to_arrow_schema(LINE_SCHEMA), to_arrow_schema(AUDIT_SCHEMA)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list]]:
    """Each page's number, length and decoded objects, one page at a time."""
    for batch in batches:
        for page_no, body in zip(batch.column("page_no"), batch.column("body")):
            if not body.is_valid:
                raise MalformedPage(f"page {page_no.as_py()} has no body")
            body = body.as_py()
            yield page_no.as_py(), len(body), decode_body(body)


def _as_batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, characters = [], 0
    for page_no, length, objs in _decoded(batches):
        characters += length
        for i, (texts, missing, extra, odd) in enumerate(objs):
            rows.append((page_no, i, *texts, missing, extra, odd))
            if len(rows) >= OUTPUT_ROWS:
                yield _as_batch(rows, LINE_BATCH)
                rows = []
        if rows and characters >= OUTPUT_CHARACTERS:
            yield _as_batch(rows, LINE_BATCH)
            rows, characters = [], 0
    if rows:
        yield _as_batch(rows, LINE_BATCH)


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for page_no, _, objs in _decoded(batches):
        yield _as_batch([(page_no, len(objs), *(sum(o[k] for o in objs) for k in (1, 2, 3)))], AUDIT_BATCH)


def page_lines(pages: DataFrame) -> DataFrame:
    """One row per object of every page, with its page, position and key flags."""
    return pages.select(F.col("page_no").cast("long"), "body").mapInArrow(_decode_batches, LINE_SCHEMA)


def land_pages(pages: DataFrame) -> DataFrame:
    """The all-text raw line table from fetched pages: one row per JSON object.

    Short and empty pages end nothing; every page counts.
    """
    return page_lines(pages).select(*RAW_COLUMNS)


def audit_pages(pages: DataFrame) -> DataFrame:
    """Per page: objects, and objects missing a key, with extra keys, or with
    a number or boolean where text was expected. Empty pages give zeros."""
    return pages.select(F.col("page_no").cast("long"), "body").mapInArrow(_audit_batches, AUDIT_SCHEMA)


def _refuse(constant: str):
    """NaN and infinities are no JSON."""
    raise ValueError(f"{constant} is not valid JSON")


RAW_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_COLUMNS])

PAGE_SCHEMA = StructType([StructField("page_no", LongType()), StructField("body", StringType())])


# Pages per output frame of the fetcher (a page body can be hundreds of KB).
PAGES_PER_FRAME = 64


class IncompleteFetch(RuntimeError):
    """The pages fetched do not add up to the row count the source reported."""


def fetch_pages(spark, fetch, n_pages: int, page_size: int = 1000, partitions: int | None = None) -> DataFrame:
    """Fetch ``n_pages`` pages in parallel on the executors.

    ``fetch(offset, limit)`` returns one page body (a JSON array of objects)
    covering rows ``offset .. offset + limit - 1``; it must be picklable and
    safe to call again for the same page, since a lost task is retried. Pages
    are numbered by offset, so every run gives the same pages in the same
    order, and no page ends the fetch early: short and empty pages count too.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pages = [int(p) for p in pdf["id"]]
            # Yield a few pages at a time so a task holds only a handful of bodies.
            for i in range(0, len(pages), PAGES_PER_FRAME):
                chunk = pages[i: i + PAGES_PER_FRAME]
                yield pd.DataFrame({"page_no": chunk, "body": [fetch(p * page_size, page_size) for p in chunk]})

    slices = partitions or min(n_pages, spark.sparkContext.defaultParallelism) or 1
    return spark.range(0, n_pages, 1, slices).mapInPandas(run, PAGE_SCHEMA)


def check_row_total(lines: DataFrame, expected_rows: int) -> int:
    """Raise :class:`IncompleteFetch` unless ``lines`` holds ``expected_rows`` rows."""
    n = lines.count()
    if n != expected_rows:
        raise IncompleteFetch(f"fetched {n} rows, the source reported {expected_rows}")
    return n


def read_page_files(spark, folder: str) -> DataFrame:
    """Pages stored one JSON file per page (``<page_no>.json``) in ``folder``."""
    files = spark.read.text(folder, wholetext=True).withColumn("_path", F.col("_metadata.file_path"))
    page_no = F.regexp_extract(F.col("_path"), r"([0-9]+)\.json$", 1).cast("long")
    return files.select(page_no.alias("page_no"), F.col("value").alias("body"))


def land_as_text(df: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Any delivered frame as the all-text raw table: listed columns as text,
    missing ones NULL, others dropped."""
    present = set(df.columns)
    return df.select(*[
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c) for c in columns
    ])


# Ship this module's helpers to Python workers by value, so executors need
# only PySpark and pandas installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
