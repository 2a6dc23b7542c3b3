"""Relations that must hold between queries."""

from ordercraft.plans import pages, reports
from ordercraft.sources.pages import land_pages
from ordercraft.sources.store import read_input


def test_lifetime_totals_match_spend(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    spend = {r.customer_id: r.total_spend_eur for r in reports.customer_spend_eur(spark, root).collect()}
    lifetime = {r.customer_id: r.total_spend_eur
                for r in reports.customer_lifetime_summary(spark, root).select("customer_id", "total_spend_eur").collect()}
    assert lifetime == spend


def test_converted_lines_keep_the_clean_row_count(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert reports.orders_clean_eur(spark, root).count() == reports.clean_orders(spark, root).count()


def test_landing_twice_gives_the_same_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = pages.ingest_order_pages(spark, root)
    second = land_pages(read_input(spark, root, "order_pages"))
    assert first.count() == second.count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
