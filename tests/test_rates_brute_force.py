"""Rate queries on the delivered payloads against a plain-Python reading."""

import json
from decimal import Decimal

import duckdb
import pytest

from ordercraft.plans import rates

Q6 = Decimal("0.000001")


def payload_entries(root):
    rows = duckdb.sql(f"SELECT fetch_id, fetched_at, payload FROM '{root}/rate_payloads.parquet'").fetchall()
    all_entries, effective = [], []
    for fetch_id, fetched_at, payload in rows:
        doc = json.loads(payload, object_pairs_hook=list, parse_float=Decimal, parse_int=Decimal)
        date_pairs = [v for k, v in doc if k == "rates"][-1]
        for date_key, currencies in date_pairs:
            for currency, value in currencies:
                all_entries.append((date_key, currency, value))
        for date_key, currencies in dict(date_pairs).items():
            for currency, value in dict(currencies).items():
                if value is not None:
                    effective.append(((fetched_at, fetch_id), date_key, currency, value))
    return all_entries, effective


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rate_queries(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    all_entries, effective = payload_entries(root)

    winners = {}
    for order, d, c, v in effective:
        if (d, c) not in winners or order > winners[(d, c)][0]:
            winners[(d, c)] = (order, v)
    want = {(d, c): v.quantize(Q6) for (d, c), (_, v) in winners.items()}
    got = {(r.rate_date.isoformat(), r.currency): r.rate_to_eur for r in rates.load_fx_rates(spark, root).collect()}
    assert got == want

    per_key = {}
    for d, c, v in all_entries:
        per_key.setdefault((d, c), []).append(v)
    want_viol = {k: (len(vs), len({v.quantize(Q6) for v in vs if v is not None}), any(v is None for v in vs))
                 for k, vs in per_key.items()
                 if any(v is None for v in vs) or len({v.quantize(Q6) for v in vs if v is not None}) > 1}
    got_viol = {(r.rate_date.isoformat(), r.currency): (r.n_entries, r.n_values, r.has_null)
                for r in rates.rate_key_violations(spark, root).collect()}
    assert got_viol == want_viol

    history = {}
    for order, d, c, v in sorted(effective, key=lambda e: e[0]):
        history.setdefault((d, c), []).append((order[1], v.quantize(Q6)))
    want_rev = {(d, c, fid, old, new) for (d, c), seq in history.items()
                for (_, old), (fid, new) in zip(seq, seq[1:]) if old != new}
    got_rev = {(r.rate_date.isoformat(), r.currency, r.fetch_id, r.old_rate, r.new_rate)
               for r in rates.rate_revisions(spark, root).collect()}
    assert got_rev == want_rev


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_audit(spark, data_dir, scale):
    import datetime as dt

    root = f"{data_dir}/{scale}"
    rows = duckdb.sql(f"SELECT fetch_id, window_start, window_end, payload FROM '{root}/rate_payloads.parquet'").fetchall()
    want = {}
    for fetch_id, start, end, payload in rows:
        doc = json.loads(payload, object_pairs_hook=list)
        date_pairs = [v for k, v in doc if k == "rates"][-1]
        keys = [k for k, _ in date_pairs]
        days = [dt.date.fromisoformat(k) for k in keys]
        entries = [(c, v) for _, cs in date_pairs for c, v in cs]
        want[fetch_id] = (
            len(set(keys)), len({k for k in keys if keys.count(k) > 1}), len(entries),
            sum(v is None for _, v in entries), min(days, default=None), max(days, default=None),
            sum(d < start or d > end for d in days),
        )
    got = {r.fetch_id: tuple(r)[1:] for r in rates.payload_audit(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_key_audit(spark, data_dir, scale):
    from ordercraft.operators.cleaning import RAW_COLUMNS
    from ordercraft.plans import pages

    root = f"{data_dir}/{scale}"
    rows = duckdb.sql(f"SELECT page_no, body FROM '{root}/order_pages.parquet'").fetchall()
    want = {}
    for page_no, body in rows:
        objs = json.loads(body)
        want[page_no] = (
            len(objs),
            sum(not set(RAW_COLUMNS) <= set(o) for o in objs),
            sum(any(k not in RAW_COLUMNS for k in o) for o in objs),
            sum(any(isinstance(o.get(k), (int, float, bool)) for k in RAW_COLUMNS) for o in objs),
        )
    got = {r.page_no: tuple(r)[1:] for r in pages.page_key_audit(spark, root).collect()}
    assert got == want


def test_upsert_overlays_payload_rates(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    stored = {(d.isoformat(), c): v for d, c, v in
              duckdb.sql(f"SELECT rate_date, currency, rate_to_eur FROM '{root}/fx_rates.parquet'").fetchall()}
    loaded = {(r.rate_date.isoformat(), r.currency): r.rate_to_eur for r in rates.load_fx_rates(spark, root).collect()}
    want = {**stored, **loaded}
    got = {(r.rate_date.isoformat(), r.currency): r.rate_to_eur for r in rates.upsert_fx_rates(spark, root).collect()}
    assert got == want
