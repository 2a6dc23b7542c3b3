"""Decoding exchange-rate payloads into rate entries.

A payload is a JSON document whose ``rates`` object maps a ``yyyy-MM-dd`` date
to an object from currency code to rate (units per 1 EUR). Payloads may write
a date key twice, carry null rates, or deliver an empty ``rates`` object.

Spark's JSON functions would fold a repeated date key and re-render numbers,
so each payload is decoded by a small helper that keeps every occurrence and
every number's text. The helper runs in ``mapInPandas``; choosing winners,
validating keys and tracking revisions are Spark aggregations and windows.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


class MalformedPayload(ValueError):
    """A rate payload that is not a JSON document with a rates object."""


class _Number(str):
    """A JSON number kept as the text it was written with."""


class _Object(list):
    """A JSON object kept as its (key, value) pairs, repeated keys included."""


def decode_rates(payload: str):
    """Entries of one payload as (date_pos, date_key, occurrence, last, currency, rate_text).

    ``date_pos`` numbers the date keys in document order; ``occurrence`` counts
    how often that date key has been written so far and ``last`` marks the
    entries that count: the final occurrence of the date key and, inside it,
    the final occurrence of the currency key. A date key with an empty object yields one entry with a
    NULL currency so that the date itself is still seen.
    """
    try:
        doc = json.loads(payload, object_pairs_hook=_Object, parse_float=_Number,
                         parse_int=_Number, parse_constant=_Number)
    except (TypeError, ValueError) as exc:
        raise MalformedPayload(f"payload is not valid JSON: {exc}") from None
    if not isinstance(doc, _Object):
        raise MalformedPayload("payload is not a JSON object")
    rates = [v for k, v in doc if k == "rates"]
    if not rates:
        raise MalformedPayload("payload has no rates object")
    rates = rates[-1]
    if not isinstance(rates, _Object):
        raise MalformedPayload("rates is not a JSON object")
    totals: dict[str, int] = {}
    for date_key, _ in rates:
        totals[date_key] = totals.get(date_key, 0) + 1
    seen: dict[str, int] = {}
    out = []
    for pos, (date_key, per_currency) in enumerate(rates):
        seen[date_key] = seen.get(date_key, 0) + 1
        last = seen[date_key] == totals[date_key]
        if not isinstance(per_currency, _Object):
            raise MalformedPayload(f"rates for {date_key} is not a JSON object")
        if not per_currency:
            out.append((pos, date_key, seen[date_key], last, None, None))
        # Within one date object a repeated currency key keeps its last value.
        final = {currency: i for i, (currency, _) in enumerate(per_currency)}
        for i, (currency, value) in enumerate(per_currency):
            text = None if value is None else str.__str__(value) if isinstance(value, str) else json.dumps(value)
            out.append((pos, date_key, seen[date_key], last and final[currency] == i, currency, text))
    return out


ENTRY_SCHEMA = StructType([
    StructField("fetch_id", LongType()), StructField("fetched_at", TimestampType()),
    StructField("window_start", DateType()), StructField("window_end", DateType()),
    StructField("date_pos", IntegerType()), StructField("date_key", StringType()),
    StructField("occurrence", IntegerType()), StructField("last_occurrence", BooleanType()),
    StructField("currency", StringType()), StructField("rate_text", StringType()),
])


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ENTRY_SCHEMA.fieldNames()
    for pdf in batches:
        rows = []
        for rec in pdf.itertuples(index=False):
            for entry in decode_rates(rec.payload):
                rows.append([rec.fetch_id, rec.fetched_at, rec.window_start, rec.window_end, *entry])
            if len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=cols)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=cols)


def rate_entries(payloads: DataFrame) -> DataFrame:
    """Every (payload, date occurrence, currency) entry, with the rate as text
    and as ``rate_to_eur`` decimal(12,6), and ``rate_date`` typed from the key."""
    src = payloads.select("fetch_id", "fetched_at", "window_start", "window_end", "payload")
    decoded = src.mapInPandas(_decode_batches, ENTRY_SCHEMA)
    return decoded.withColumns({
        "rate_date": F.when(F.col("date_key").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                            F.col("date_key").try_cast("date")),
        "rate_to_eur": F.col("rate_text").try_cast("decimal(12,6)"),
    })


# Ship this module's helpers to Python workers by value, so executors need
# only PySpark and pandas installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
