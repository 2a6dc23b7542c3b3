"""Streams resume from their checkpoint and end equal to the batch results."""

import os

from pyspark.sql import functions as F

from ordercraft.operators.cleaning import RAW_COLUMNS
from ordercraft.plans import reports
from ordercraft.sources.store import compact_versions, read_input, read_latest
from ordercraft.streaming import pipelines as S


def _split(spark, data_dir, scratch_dir, parts=3):
    """Write the raw table as several files, oldest first, to stream them in turns."""
    raw = read_input(spark, f"{data_dir}/sf0.001", "order_lines_raw")
    ordered = raw.withColumn("_part", F.pmod(F.xxhash64(*RAW_COLUMNS), F.lit(parts)))
    folders = []
    for i in range(parts):
        folder = os.path.join(scratch_dir, f"part-{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _move_in(folder, inbox, i):
    os.makedirs(inbox, exist_ok=True)
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.link(os.path.join(folder, name), os.path.join(inbox, f"batch{i}-{name}"))


def test_clean_and_spend_resume(spark, data_dir, scratch_dir):
    folders = _split(spark, data_dir, scratch_dir)
    inbox = os.path.join(scratch_dir, "inbox")
    clean_paths = S.StreamPaths(os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "ck-clean"))
    spend_paths = S.StreamPaths(os.path.join(scratch_dir, "spend"), os.path.join(scratch_dir, "ck-spend"))
    rates = read_input(spark, f"{data_dir}/sf0.001", "fx_rates")
    for i, folder in enumerate(folders):
        _move_in(folder, inbox, i)
        for start, paths in [(S.start_clean, clean_paths)]:
            start(S.file_stream(spark, inbox, S.RAW_SCHEMA, glob="*.parquet"), paths).awaitTermination()
        S.start_customer_spend(S.file_stream(spark, inbox, S.RAW_SCHEMA, glob="*.parquet"), rates,
                               spend_paths).awaitTermination()
    root = f"{data_dir}/sf0.001"
    batch_clean = reports.clean_orders(spark, root)
    streamed = spark.read.parquet(clean_paths.output)
    assert streamed.count() == batch_clean.count()
    assert streamed.exceptAll(batch_clean).count() == 0
    batch_spend = reports.customer_spend_eur(spark, root)
    streamed_spend = read_latest(spark, spend_paths.output, ["customer_id"])
    assert sorted(map(tuple, streamed_spend.collect())) == sorted(map(tuple, batch_spend.collect()))
    compact_versions(spark, spend_paths.output, ["customer_id"])
    compacted = read_latest(spark, spend_paths.output, ["customer_id"])
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, batch_spend.collect()))


def test_rate_payloads_in_any_order(spark, data_dir, scratch_dir):
    """Fetches arrive newest first to one query; the latest fetch still wins."""
    from ordercraft.plans import rates as rate_jobs

    root = f"{data_dir}/sf0.001"
    payloads = read_input(spark, root, "rate_payloads")
    ids = [r.fetch_id for r in payloads.select("fetch_id").orderBy(F.desc("fetch_id")).collect()]
    staged, inbox = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "payload-inbox")
    chunks = [ids[: len(ids) // 3], ids[len(ids) // 3: 2 * len(ids) // 3], ids[2 * len(ids) // 3:]]
    paths = S.StreamPaths(os.path.join(scratch_dir, "rates"), os.path.join(scratch_dir, "ck-rates"))
    for i, chunk in enumerate(chunks):
        folder = os.path.join(staged, f"arrival-{i}")
        payloads.where(F.col("fetch_id").isin(chunk)).coalesce(1).write.parquet(folder)
        _move_in(folder, inbox, i)
        stream = S.file_stream(spark, inbox, S.PAYLOAD_SCHEMA, glob="*.parquet")
        S.start_rate_payloads(stream, paths).awaitTermination()
    got = read_latest(spark, paths.output, ["rate_date", "currency"])
    want = rate_jobs.load_fx_rates(spark, root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_malformed_page_stops_stream_without_landing(spark, scratch_dir):
    import datetime as dt
    import json

    inbox = os.path.join(scratch_dir, "pages-inbox")
    good = [(0, dt.datetime(2026, 9, 1), json.dumps([{c: "1" for c in RAW_COLUMNS}]))]
    # A truncated page body, made up for the test.
    bad = [(1, dt.datetime(2026, 9, 2), json.dumps([{c: "2" for c in RAW_COLUMNS}])),
           (2, dt.datetime(2026, 9, 2), '[{"order_id": "3"')]
    schema = "page_no bigint, fetched_at timestamp, body string"
    spark.createDataFrame(good, schema).coalesce(1).write.parquet(os.path.join(inbox, "a"))
    paths = S.StreamPaths(os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "ck-pages"))

    def run():
        q = S.start_ingest_pages(S.file_stream(spark, inbox + "/*", S.PAGE_SCHEMA, glob="*.parquet"), paths)
        q.awaitTermination()

    run()
    assert spark.read.parquet(paths.output).count() == 1
    spark.createDataFrame(bad, schema).coalesce(1).write.parquet(os.path.join(inbox, "b"))
    try:
        run()
        failed = False
    except Exception:
        failed = True
    assert failed
    assert spark.read.parquet(paths.output).count() == 1


def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch_dir):
    """A table written as a folder of part files streams like a single file."""
    from ordercraft.plans import streams

    root = os.path.join(scratch_dir, "tables")
    for name in ("order_lines_raw", "fx_rates"):
        read_input(spark, f"{data_dir}/sf0.001", name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    streamed = streams.stream_clean_orders(spark, root)
    batch = reports.clean_orders(spark, f"{data_dir}/sf0.001")
    assert streamed.count() == batch.count() and streamed.exceptAll(batch).count() == 0


def test_pages_to_spend_in_one_stream(spark, data_dir):
    from ordercraft.operators.asof import convert_currency
    from ordercraft.operators.cleaning import clean_lines
    from ordercraft.operators.reports import customer_spend
    from ordercraft.plans import streams
    from ordercraft.sources.pages import land_pages

    root = f"{data_dir}/sf0.01"
    got = streams.stream_pages_customer_spend(spark, root)
    lines = clean_lines(land_pages(read_input(spark, root, "order_pages")))
    want = customer_spend(convert_currency(lines, read_input(spark, root, "fx_rates")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
