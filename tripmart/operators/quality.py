"""Sanity checks and reconciliation reports over the warehouse layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _count(df: DataFrame) -> Column:
    """The row count of ``df`` as a scalar subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def layer_row_counts(staging: DataFrame, clean: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: stg_rows, clean_rows and fact_rows."""
    spark = staging.sparkSession
    return spark.range(1).select(
        _count(staging).alias("stg_rows"),
        _count(clean).alias("clean_rows"),
        _count(fact).alias("fact_rows"),
    )


FACT_KEYS = ["datetime_key", "vendor_key", "ratecode_key", "payment_type_key"]


def null_key_audit(fact: DataFrame) -> DataFrame:
    """NULLs per foreign key of the full fact; 0, not NULL, on an empty fact."""
    return fact.agg(*[F.count_if(F.col(k).isNull()).alias(f"null_{k}") for k in FACT_KEYS])


def amount_stats(fact: DataFrame) -> DataFrame:
    """Minimum, maximum and mean total; the mean is the exact decimal mean at 6 decimals."""
    return fact.agg(
        F.min("total_amount").alias("min_total_amount"),
        F.max("total_amount").alias("max_total_amount"),
        F.avg("total_amount").cast(T.DecimalType(14, 6)).alias("avg_total_amount"),
    )


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_amount_quantiles(fact: DataFrame, quantiles: list[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of total_amount; each value is a member of the data.

    The rank error is at most N / ``accuracy``.  One pass, with mergeable
    sketches per task, so no sort of the fact.
    """
    pct = F.percentile_approx("total_amount", list(quantiles), accuracy)
    one = fact.agg(pct.alias("_q"))
    rows = F.array(
        *[
            F.struct(F.lit(q).cast("double").alias("quantile"), F.col("_q")[i].alias("total_amount"))
            for i, q in enumerate(quantiles)
        ]
    )
    return one.select(F.inline(rows))


def stepwise_sanity_checks(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: clean and fact rows, NULLs per foreign key, and the range and mean of total amounts (NULL without facts)."""
    checks = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        *[F.count_if(F.col(k).isNull()).alias(f"null_{k}") for k in FACT_KEYS],
        *[f("total_amount").alias(f"{f.__name__}_total_amount") for f in (F.min, F.max, F.avg)],
    )
    return checks.select(_count(clean).alias("clean_rows"), "*")


def fact_join_loss_by_day(clean: DataFrame) -> DataFrame:
    """Per trip date: clean trips, those reaching the fact, and the trips and revenue lost to NULL codes."""
    kept = F.col("vendorid").isNotNull() & F.col("ratecodeid").isNotNull() & F.col("payment_type").isNotNull()
    out = clean.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("clean_trips"),
        F.count_if(kept).alias("fact_trips"),
        F.sum(F.when(~kept, F.col("total_amount"))).alias("_lost_revenue"),
    )
    return out.select(
        "trip_date",
        "clean_trips",
        "fact_trips",
        (F.col("clean_trips") - F.col("fact_trips")).alias("lost_trips"),
        F.coalesce(F.col("_lost_revenue"), F.lit(0)).cast(T.DecimalType(20, 2)).alias("lost_revenue"),
    )


def _rule(table: str, column: str, rule: str, violations: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        violations.cast("bigint").alias("violations"),
    )


def _table_rules(df: DataFrame, table: str, not_null: list[str], unique: list[str]) -> DataFrame:
    """NOT NULL and UNIQUE violation counts of one table in one aggregation.

    UNIQUE violations are the non-NULL values beyond the first of each value:
    the count of values minus the count of distinct values (exact).
    """
    checks = [_rule(table, c, "not_null", F.count_if(F.col(c).isNull())) for c in not_null]
    checks += [_rule(table, c, "unique", F.count(c) - F.count_distinct(c)) for c in unique]
    return df.agg(F.array(*checks).alias("_r")).select(F.inline("_r"))


def _fact_rules(fact: DataFrame, references: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """NOT NULL, UNIQUE and REFERENCES violation counts of the fact in one pass over its keys.

    ``references`` gives each foreign key's dimension and the key column there.
    """
    rows = fact.select("trip_key", *references)
    for fk, (dim, key) in references.items():
        rows = rows.join(dim.select(F.col(key).alias(fk), F.col(key).alias(f"_found_{fk}")).distinct(), fk, "left")
    table = "fact_taxi_trips"
    checks = [_rule(table, c, "not_null", F.count_if(F.col(c).isNull())) for c in ["trip_key", *references]]
    checks.append(_rule(table, "trip_key", "unique", F.count("trip_key") - F.count_distinct("trip_key")))
    checks += [
        _rule(table, fk, "references", F.count_if(F.col(fk).isNotNull() & F.col(f"_found_{fk}").isNull())) for fk in references
    ]
    return rows.agg(F.array(*checks).alias("_r")).select(F.inline("_r"))


def constraint_violations(
    dim_vendor: DataFrame,
    dim_rate_code: DataFrame,
    dim_payment_type: DataFrame,
    dim_datetime: DataFrame,
    fact: DataFrame,
    datetime_keys: DataFrame | None = None,
) -> DataFrame:
    """Violations of the incremental warehouse's declared NOT NULL, UNIQUE and REFERENCES rules.

    UNIQUE counts rows beyond the first per value.  A correct build gives 0
    everywhere.  ``dim_datetime`` may be only the members being added, with
    ``datetime_keys`` the whole dimension that fact references must find.
    """
    parts = [
        _table_rules(dim_vendor, "dim_vendor", ["vendor_key", "vendorid"], ["vendor_key", "vendorid"]),
        _table_rules(dim_rate_code, "dim_rate_code", ["ratecode_key", "ratecodeid"], ["ratecode_key", "ratecodeid"]),
        _table_rules(
            dim_payment_type, "dim_payment_type", ["payment_type_key", "payment_type"], ["payment_type_key", "payment_type"]
        ),
        _table_rules(dim_datetime, "dim_datetime", ["datetime_key", "pickup_datetime"], ["datetime_key", "pickup_datetime"]),
        _fact_rules(
            fact,
            {
                "vendor_key": (dim_vendor, "vendor_key"),
                "ratecode_key": (dim_rate_code, "ratecode_key"),
                "payment_type_key": (dim_payment_type, "payment_type_key"),
                "pickup_datetime_key": (dim_datetime if datetime_keys is None else datetime_keys, "datetime_key"),
            },
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ConstraintViolation(RuntimeError):
    """A write was blocked because declared rules are violated."""


def require_no_violations(report: DataFrame) -> None:
    """Raise, listing the broken rules, if any count is above 0."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        listed = ", ".join(f"{r['table_name']}.{r['column_name']} {r['rule']}: {r['violations']}" for r in bad)
        raise ConstraintViolation(f"declared rules violated: {listed}")


def data_dictionary(objects: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """One row per column of each named table or view: its place and type, the object's rows, and those with NULL there.

    ``objects`` maps names to their kind, ``table`` or ``view``, and rows.  Each is read once.
    """
    rows, spark = [], None
    for name, (kind, df) in objects.items():
        spark = df.sparkSession
        counts = df.agg(F.count(F.lit(1)), *(F.count(F.col(f"`{c}`")) for c in df.columns)).first()
        for place, ((column, dtype), filled) in enumerate(zip(df.dtypes, counts[1:], strict=True), 1):
            rows.append((name, kind, place, column, dtype, counts[0], counts[0] - filled))
    return spark.createDataFrame(
        rows, "object_name string, object_type string, column_position int, column_name string, data_type string, row_count bigint, null_count bigint"
    )
