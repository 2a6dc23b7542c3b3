"""What products have in common: orders that hold them, and prices that are no prices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions.parsing import parse_decimal
from ordercraft.operators.ordering import running_total
from ordercraft.operators.reports import completed_lines, money_sum
from ordercraft.sources.store import checkpoint_dir

#: Products of one order that are paired in one row; larger orders are cut into groups of about this size.
GROUP_PRODUCTS = 500


def bought_together(lines: DataFrame, group_products: int = GROUP_PRODUCTS) -> DataFrame:
    """All pairs of products that share an order, with counts of orders and the lift.

    The lift is how much more often both are in one order than if products were bought
    independently. Repeated lines and quantities do not count. Lines without an order or a
    product are left out.

    Pairs are formed inside the row of an order. An order with very many products is cut
    into groups, and each two groups meet in a row of their own.
    """
    checkpoint_dir(lines.sparkSession)
    held = lines.where("order_id is not null and sku is not null").select("order_id", "sku").distinct().checkpoint()
    sizes = held.groupBy("order_id").agg(F.ceil(F.count("sku") / group_products).alias("groups")).where("groups > 1")
    parted = held.join(sizes, "order_id", "left").withColumn(
        "part", F.when(F.col("groups").isNull(), 0).otherwise(F.pmod(F.xxhash64("sku"), "groups")))
    baskets = parted.groupBy("order_id", "groups", "part").agg(F.array_sort(F.collect_list("sku")).alias("skus"))
    inside = F.flatten(F.transform("skus", lambda a, i: F.transform(
        F.slice("skus", i + 2, F.size("skus")), lambda b: F.struct(a.alias("sku_a"), b.alias("sku_b")))))
    # Of two groups, both go to the row that is named for the two.
    first = baskets.where("part < groups - 1").select(
        "order_id", "part", F.explode(F.sequence(F.col("part") + 1, F.col("groups") - 1)).alias("other"), "skus")
    second = baskets.where("part > 0").select(
        "order_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("part") - 1)).alias("part"), F.col("part").alias("other"), F.col("skus").alias("more"))
    between = F.flatten(F.transform("skus", lambda a: F.transform(
        "more", lambda b: F.struct(F.least(a, b).alias("sku_a"), F.greatest(a, b).alias("sku_b")))))
    pairs = baskets.select(F.explode(inside).alias("pair")).union(
        first.join(second, ["order_id", "part", "other"]).select(F.explode(between).alias("pair")))
    both = pairs.groupBy("pair.sku_a", "pair.sku_b").agg(F.count(F.lit(1)).alias("orders_both"))
    single = held.groupBy("sku").agg(F.count(F.lit(1)).alias("orders"))
    orders = held.select("order_id").distinct().count()
    counted = both.join(single.select(F.col("sku").alias("sku_a"), F.col("orders").alias("orders_a")), "sku_a").join(
        single.select(F.col("sku").alias("sku_b"), F.col("orders").alias("orders_b")), "sku_b")
    lift = F.col("orders_both") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("sku_a", "sku_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def placeholder_prices(raw: DataFrame, times: int = 10, products: int = 2) -> DataFrame:
    """Prices found on several products at over ``times`` what each of them usually costs.

    The usual price is the median of a product's prices in one currency, the lower of two middle
    ones. It is found among counted prices, so a product that fills a third of the table
    weighs no more than the number of its different prices.
    """
    priced = raw.select("sku", "currency", "category", parse_decimal("unit_price").alias("unit_price")).where(
        "sku is not null and currency is not null and unit_price > 0")
    counted = priced.groupBy("sku", "currency", "unit_price", "category").agg(F.count(F.lit(1)).alias("n"))
    product = Window.partitionBy("sku", "currency")
    placed = counted.withColumns({
        "upto": F.sum("n").over(product.orderBy("unit_price").rangeBetween(Window.unboundedPreceding, Window.currentRow)),
        "all": F.sum("n").over(product)})
    usual = F.min(F.when(2 * F.col("upto") >= F.col("all"), F.col("unit_price"))).over(product)
    suspect = placed.withColumn("usual", usual).where(F.col("unit_price") > times * F.col("usual"))
    return suspect.groupBy("unit_price").agg(
        F.sum("n").alias("suspect_rows"), F.count_distinct("sku").alias("skus"), F.count_distinct("category").alias("categories")
    ).where(F.col("skus") >= products)


def abc_classes(converted: DataFrame, a_share: Decimal = Decimal("0.80"), b_share: Decimal = Decimal("0.95")) -> DataFrame:
    """Products by completed EUR revenue: A up to ``a_share`` of the total, B up to ``b_share``, else C.

    A product's class depends on the share of the products before it, so the first is always an A.
    Lines without a product, and products without revenue, are left out.
    """
    checkpoint_dir(converted.sparkSession)
    sold = completed_lines(converted).where("sku is not null").groupBy("sku").agg(money_sum().alias("revenue_eur")).where("revenue_eur > 0")
    cents = (F.col("revenue_eur") * 100).cast("long")
    sold = sold.withColumns({"_cents": cents, "_order": -cents}).checkpoint()
    total = F.lit(sold.agg(F.sum("_cents")).first()[0] or 0)
    order = ["_order", "sku"]
    placed = running_total(running_total(sold, order, name="_place"), order, "_cents", name="_before")

    def below(share: Decimal):
        return F.col("_before").cast("decimal(20,0)") < total.cast("decimal(20,0)") * F.lit(share)

    return placed.select(
        (F.col("_place") + 1).alias("position"), "sku", "revenue_eur",
        ((F.col("_before") + F.col("_cents")) / total).alias("cumulative_share"),
        F.when(below(a_share), "A").when(below(b_share), "B").otherwise("C").alias("class"))
