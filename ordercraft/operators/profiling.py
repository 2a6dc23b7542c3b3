"""Data-quality probes over the raw, all-text order lines.

Probes never type a value they have not first matched against its pattern, so
no probe can fail on bad text. Scalar probes are plain aggregates and can be
fused into one scan (:func:`scalar_probes`); grouped probes shuffle only the
columns they group on, after partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.functions import patterns as P
from ordercraft.functions.parsing import parse_order_ts
from ordercraft.operators.cleaning import RAW_COLUMNS, cast_failures
from ordercraft.operators.reports import ranked

CATEGORICAL = ["currency", "category", "status", "channel", "country"]
NULL_PROBED = {
    "null_order_id": "order_id", "null_customer_id": "customer_id", "null_qty": "qty",
    "null_price": "unit_price", "null_currency": "currency", "null_order_ts": "order_ts",
    "null_fx_date": "fx_reference_date", "null_category": "category",
}
# Expected shape of each probed column, matched against the whole text.
COLUMN_PATTERNS = {
    "qty": P.INTEGER,
    "unit_price": P.DECIMAL,
    "order_ts": P.ISO_PREFIX,
    "fx_reference_date": P.ISO_DATE,
    "customer_id": P.DIGITS,
}
DUPLICATE_KEY = ("order_id", "sku")
MAIN_FIELDS = ["order_id", "sku", "customer_id", "order_ts", "qty", "unit_price", "currency"]


def _well_formed_number(c: str, pattern: str) -> Column:
    """The numeric value of text matching ``pattern``, else NULL (never raises)."""
    return F.when(F.col(c).rlike(pattern), F.col(c).try_cast("double"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark type name, row count."""
    rows = [
        F.struct(
            F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*rows)), "row_count")


def sample_rows(df: DataFrame, n: int = 5, cols=RAW_COLUMNS) -> DataFrame:
    """The first ``n`` rows sorted on every column, NULL first: repeatable."""
    return df.select(*cols).orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(n)


def distinct_values(df: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """Every (column, value) occurring, NULL included, with its row count."""
    long = df.select(*cols).unpivot([], list(cols), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def null_counts(df: DataFrame, probes=NULL_PROBED) -> DataFrame:
    """NULL counts for several columns in one pass; '' is not NULL."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(name) for name, c in probes.items()])


def pattern_violations(df: DataFrame, patterns=COLUMN_PATTERNS) -> DataFrame:
    """Distinct non-NULL values failing their column's pattern, with row counts."""
    checks = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(c).alias("value"),
            (F.col(c).isNotNull() & ~F.col(c).rlike(p)).alias("bad"),
        )
        for c, p in patterns.items()
    ]
    long = df.select(F.inline(F.array(*checks))).where("bad")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def value_frequencies(df: DataFrame, categorical=CATEGORICAL, patterns=COLUMN_PATTERNS) -> DataFrame:
    """Row counts per (column, value) for every categorical value and every
    value breaking its column's pattern, in one scan and one shuffle.

    The categorical and pattern-checked columns are disjoint, so
    :func:`distinct_values`, :func:`value_counts` of ``status`` and
    :func:`pattern_violations` are all filters of this one table.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(True).alias("keep"))
               for c in categorical]
    entries += [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 (F.col(c).isNotNull() & ~F.col(c).rlike(p)).alias("keep"))
        for c, p in patterns.items()
    ]
    long = df.select(F.inline(F.array(*entries))).where("keep")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def nonpositive_counts(df: DataFrame) -> DataFrame:
    """Well-formed quantities and prices that are zero or negative."""
    return df.agg(
        F.count_if(_well_formed_number("qty", P.INTEGER) <= 0).alias("qty_nonpositive"),
        F.count_if(_well_formed_number("unit_price", P.DECIMAL) <= 0).alias("price_nonpositive"),
    )


def _later_date_flag(df_later: str = "fx_reference_date", earlier: str = "order_ts") -> Column:
    order_day = F.when(F.col(earlier).rlike(P.ISO_PREFIX), F.substring(earlier, 1, 10).try_cast("date"))
    ref_day = F.when(F.col(df_later).rlike(P.ISO_DATE), F.col(df_later).try_cast("date"))
    return ref_day > order_day


def date_order_violations(df: DataFrame) -> DataFrame:
    """Lines (ISO order times only) whose rate reference date is after the order date."""
    return df.agg(F.count_if(_later_date_flag()).alias("later_rows"))


def value_counts(df: DataFrame, col: str = "status") -> DataFrame:
    """Rows per exact value, NULL as its own group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_key_count(df: DataFrame, key=DUPLICATE_KEY) -> DataFrame:
    """Number of key groups (NULLs form groups) with more than one row."""
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return groups.agg(F.count(F.lit(1)).alias("groups"))


def duplicate_key_rows(df: DataFrame, key=DUPLICATE_KEY, cols=MAIN_FIELDS) -> DataFrame:
    """Every row whose non-NULL key occurs more than once, ordered by key.

    A semi join against the repeated keys: a hot key is split by adaptive
    skew handling instead of landing whole in one window partition.
    """
    non_null = df.where(F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull())
    repeated = non_null.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*key)
    return non_null.join(repeated, list(key), "left_semi").select(*cols).orderBy(*key)


def duplicate_groups(df: DataFrame, cols=MAIN_FIELDS) -> DataFrame:
    """Repeated combinations of the main fields (stored text) and their counts."""
    return (
        df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    )


def dependency_violations(df: DataFrame, key: str, value: str, out: str,
                          skip_null_values_first: bool = False) -> DataFrame:
    """Keys carrying more than one distinct non-NULL value."""
    src = df.where(F.col(value).isNotNull()) if skip_null_values_first else df
    return (
        src.groupBy(key).agg(F.count_distinct(value).alias(out)).where(F.col(out) > 1)
    )


def hygiene_violations(df: DataFrame) -> DataFrame:
    """Distinct categorical combinations with stray spaces or wrong case."""
    def differs(c: str, upper: bool) -> Column:
        cond = F.col(c) != F.trim(F.col(c))
        if upper:
            cond = cond | (F.col(c) != F.upper(F.col(c)))
        return F.coalesce(cond, F.lit(False))

    bad = differs("currency", True) | differs("status", False) | differs("channel", False) | differs("country", True)
    return df.where(bad).select("currency", "status", "channel", "country").distinct()


def numeric_range(df: DataFrame) -> DataFrame:
    """Min and max price and quantity over rows where both are well formed."""
    ok = F.col("unit_price").rlike(P.DECIMAL) & F.col("qty").rlike(P.INTEGER)
    price = F.col("unit_price").try_cast("double")
    qty = F.col("qty").try_cast("int")
    return df.where(ok).agg(
        F.min(price).alias("min_price"), F.max(price).alias("max_price"),
        F.min(qty).alias("min_qty"), F.max(qty).alias("max_qty"),
    )


def top_price_outliers(df: DataFrame, above: float = 10000, k: int = 20) -> DataFrame:
    """The ``k`` dearest lines priced above ``above``, by numeric price."""
    price = _well_formed_number("unit_price", P.DECIMAL)
    src = df.where(price > F.lit(above)).select(
        "order_id", "sku", "product_name", "unit_price", "qty", price.alias("_p")
    )
    order = [F.desc("_p")] + [F.asc_nulls_first(c) for c in ("order_id", "sku", "product_name", "unit_price", "qty")]
    return ranked(src, order, k).drop("_p")


def sentinel_count(df: DataFrame, value: str = str(P.SENTINEL_PRICE)) -> DataFrame:
    """Rows whose price text is exactly the sentinel (other spellings not counted)."""
    return df.agg(F.count_if(F.col("unit_price") == F.lit(value)).alias("rows"))


def timestamp_format(c: str = "order_ts") -> Column:
    """Text format of an order time: null, iso, day_first, epoch or other."""
    col = F.col(c)
    return (
        F.when(col.isNull(), "null")
        .when(col.rlike(P.ISO_PREFIX), "iso")
        .when(col.rlike(P.DAY_FIRST), "day_first")
        .when(col.rlike(P.DIGITS), "epoch")
        .otherwise("other")
    )


def timestamp_format_mix(df: DataFrame) -> DataFrame:
    """Rows per order-time format, unparsable rows, and the parsed time range."""
    parsed = parse_order_ts("order_ts")
    return (
        df.select(timestamp_format().alias("format"), parsed.alias("_t"))
        .groupBy("format")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_t").isNull()).alias("unparsed"),
            F.min("_t").alias("min_ts"),
            F.max("_t").alias("max_ts"),
        )
    )


def scalar_probes(df: DataFrame) -> DataFrame:
    """All single-number probes fused into one scan and one row."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(F.col(c).isNull()).alias(name) for name, c in NULL_PROBED.items()]
    aggs += [
        F.count_if(_well_formed_number("qty", P.INTEGER) <= 0).alias("qty_nonpositive"),
        F.count_if(_well_formed_number("unit_price", P.DECIMAL) <= 0).alias("price_nonpositive"),
        F.count_if(_later_date_flag()).alias("later_rows"),
        F.count_if(F.col("unit_price") == F.lit(str(P.SENTINEL_PRICE))).alias("sentinel_rows"),
    ]
    ok = F.col("unit_price").rlike(P.DECIMAL) & F.col("qty").rlike(P.INTEGER)
    price = F.when(ok, F.col("unit_price").try_cast("double"))
    qty = F.when(ok, F.col("qty").try_cast("int"))
    aggs += [F.min(price).alias("min_price"), F.max(price).alias("max_price"),
             F.min(qty).alias("min_qty"), F.max(qty).alias("max_qty")]
    return df.agg(*aggs)


def _labelled(probe: str, df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """A probe result in the long report shape (probe, detail, metric, value)."""
    detail = F.to_json(F.struct(*keys)) if keys else F.lit(None).cast("string")
    pairs = [F.struct(F.lit(v).alias("metric"), F.col(v).cast("string").alias("value")) for v in values]
    return df.select(F.lit(probe).alias("probe"), detail.alias("detail"), F.inline(F.array(*pairs)))


def _value_probes(freq: DataFrame) -> DataFrame:
    """distinct_values, status_counts and pattern_violations rows from one
    frequency table. The probe of each row is generated, not filtered for, so
    no filter is pushed into the shared aggregation and it runs once."""
    kind = F.when(F.col("column_name").isin(*CATEGORICAL), "distinct_values").otherwise("pattern_violations")
    status = F.when(
        F.col("column_name") == "status",
        F.struct(F.lit("status_counts").alias("probe"),
                 F.to_json(F.struct(F.col("value").alias("status"))).alias("detail")),
    )
    entries = F.array(
        F.struct(kind.alias("probe"), F.to_json(F.struct("column_name", "value")).alias("detail")), status
    )
    rows = freq.select(F.explode(entries).alias("e"), "rows").where(F.col("e").isNotNull())
    return rows.select("e.probe", "e.detail", F.lit("rows").alias("metric"), F.col("rows").cast("string").alias("value"))


def profile_report(raw: DataFrame) -> DataFrame:
    """Every probe over the raw lines, labelled, in one long table.

    Columns: ``probe`` (name), ``detail`` (the group as JSON, NULL for scalar
    probes), ``metric`` and ``value`` (as text). The scalar probes share one
    scan; the value probes share one frequency table; each other grouped probe
    adds one partially aggregated shuffle.
    """
    scalars = scalar_probes(raw)
    parts = [
        _labelled("scalar", scalars, [], scalars.columns),
        _labelled("column_profile", column_profile(raw), ["position", "column_name"], ["data_type"]),
        _value_probes(value_frequencies(raw)),
        _labelled("duplicate_key_count", duplicate_key_count(raw), [], ["groups"]),
        _labelled("duplicate_groups", duplicate_groups(raw), MAIN_FIELDS, ["rows"]),
        _labelled(
            "order_customer_conflicts",
            dependency_violations(raw, "order_id", "customer_id", "distinct_customers", True),
            ["order_id"], ["distinct_customers"],
        ),
        _labelled(
            "sku_name_conflicts",
            dependency_violations(raw, "sku", "product_name", "distinct_names"),
            ["sku"], ["distinct_names"],
        ),
        _labelled("hygiene_violations", hygiene_violations(raw).withColumn("n", F.lit(1)),
                  ["currency", "status", "channel", "country"], ["n"]),
        _labelled("cast_failures", cast_failures(raw), ["column_name"], ["failed_rows", "distinct_values"]),
        _labelled("timestamp_format_mix", timestamp_format_mix(raw), ["format"],
                  ["rows", "unparsed", "min_ts", "max_ts"]),
        _labelled("top_price_outliers", top_price_outliers(raw), ["rank", "order_id", "sku"],
                  ["unit_price", "qty"]),
        _labelled("sample_rows", sample_rows(raw).withColumn("n", F.lit(1)), list(RAW_COLUMNS), ["n"]),
        _labelled("duplicate_key_rows", duplicate_key_rows(raw).withColumn("n", F.lit(1)), MAIN_FIELDS, ["n"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
