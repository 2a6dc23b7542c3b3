"""Results do not depend on the session time zone."""

from pyspark.sql import functions as F

from ordercraft.plans import monitoring, reports


def _rows(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "timestamp"
            else F.col(f.name).cast("string") for f in df.schema.fields]
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_queries_ignore_session_zone(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    jobs = [monitoring.run_staleness, monitoring.missed_refresh_days, monitoring.refresh_sla_by_day,
            reports.clean_orders, reports.daily_revenue_eur]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = [_rows(job(spark, root)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["America/New_York"] == results["Asia/Kolkata"]
