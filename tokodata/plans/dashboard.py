"""The dashboard refresh and the nightly end-to-end warehouse run.

A dashboard refresh is nine panels under one shared year (by default the
newest order year) and four separate limits; the quarter reaches the trend
only. Panels are independent plans over the same tables; each reads only the
columns it needs, so nothing is cached by default. For a stacked, storable
form every panel row becomes one JSON object tagged with its panel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokodata.functions.dates import check_year
from tokodata.operators.key_filter import split_by_keys
from tokodata.plans import feed, maintenance, quality, reports
from tokodata.schema import DIM_CUSTOMER, DIM_EMPLOYEE, DIM_PRODUCT, FACT_SALES, WAREHOUSE_TABLES
from tokodata.sources.files import export_json, new_run_dir, read_back, write_concurrently
from tokodata.sources.warehouse import Warehouse, read_change_log, read_sales_feed, read_table

LATEST = "latest"


def resolve_year(wh: Warehouse, year):
    """'latest' becomes the newest order year (one number fetched), None keeps all years."""
    if year != LATEST:
        return check_year(year)
    row = reports.latest_year(wh).first()
    return row["year"] if row is not None else None


FACTS = ("fact_sales", "fact_shipment", "fact_rating")


def year_slice(spark: SparkSession, wh: Warehouse, year: int | None, target: str) -> Warehouse:
    """The warehouse with each fact cut to that year's orders (all if None) and given their dates, written under target.

    Facts are not stored by order date, so every panel would otherwise scan
    each fact in full and join it to the orders; this way both happen once.
    Rows of other years' orders are mostly dropped before the join.
    """
    facts = {name: wh.table(name) for name in FACTS}
    if year is not None:
        facts = {name: split_by_keys(df, "order_id", reports.orders(wh, year))[0] for name, df in facts.items()}
    written = write_concurrently(
        {name: (reports.with_order_date(wh, df, year), f"{target}/{name}") for name, df in facts.items()}
    )
    return wh.replace(**{name: read_back(spark, loc) for name, loc in written.items()})


def dashboard(
    wh: Warehouse,
    year=LATEST,
    quarter=None,
    n_categories=10,
    n_brands=10,
    n_customers=10,
    n_employees=10,
    slice_dir: str | None = None,
) -> dict[str, DataFrame]:
    """The nine dashboard panels for one period.

    With `slice_dir`, the period's fact rows are first joined to their orders
    and written there, and all panels read that slice.
    """
    y = resolve_year(wh, year)
    if slice_dir is not None:
        wh = year_slice(wh.table("dim_order").sparkSession, wh, y, slice_dir)
    return {
        "kpis": reports.sales_kpis(wh, y),
        "monthly_trend": reports.monthly_sales_trend(wh, y, quarter),
        "sales_by_category": reports.sales_by_category(wh, y, n_categories),
        "sales_by_brand": reports.sales_by_brand(wh, y, n_brands),
        "top_customers": reports.top_customers(wh, y, n_customers),
        "shipment_status": reports.shipment_status_distribution(wh, y),
        "courier_lead_time": reports.courier_lead_time(wh, y),
        "employee_performance": reports.employee_delivery_performance(wh, y, n_employees),
        "rating_distribution": reports.rating_distribution(wh, y),
    }


def stacked(panels: dict[str, DataFrame]) -> DataFrame:
    """All panels as (panel, row) with each row as a JSON object, nulls kept."""
    parts = [
        df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        for name, df in panels.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def nightly_refresh(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load, audit, apply the change log, ingest the feed, write snapshots, refresh and export the dashboard.

    Every output is a new folder under target. Returns one row per written
    output: step, name, location and stored rows.
    """
    wh = Warehouse.load(spark, path)
    written: list[tuple[str, str, str]] = []

    audits = write_concurrently(
        {
            "check_integrity": (quality.check_integrity(wh), f"{target}/audit/integrity"),
            "check_field_rules": (quality.check_field_rules(wh), f"{target}/audit/field_rules"),
        }
    )
    written += [("audit", name, loc) for name, loc in audits.items()]

    writable = (DIM_PRODUCT, DIM_CUSTOMER, DIM_EMPLOYEE, FACT_SALES)
    applied = maintenance.apply_change_log(
        spark, read_change_log(spark, path), {s.name: wh.table(s.name) for s in writable}, f"{target}/changes"
    )
    written.append(("changes", "outcomes", applied.outcomes))
    snapshots = {name: read_back(spark, p) for name, p in applied.snapshots.items()}

    ingested = feed.ingest(spark, read_sales_feed(spark, path), snapshots["fact_sales"], f"{target}/feed")
    written += [("feed", "quarantine", ingested["quarantine"]), ("feed", "outcomes", ingested["outcomes"])]
    snapshots["fact_sales"] = read_back(spark, ingested["fact_sales"])

    for spec in WAREHOUSE_TABLES:
        if spec.name not in snapshots:
            snapshots[spec.name] = read_table(spark, path, spec)
    refreshed = Warehouse.from_frames(snapshots)
    for name in ("dim_product", "dim_customer", "dim_employee", "fact_sales"):
        written.append(("snapshot", name, applied.snapshots[name] if name != "fact_sales" else ingested["fact_sales"]))

    panels = export_json(stacked(dashboard(refreshed, slice_dir=f"{target}/dashboard_slice")), f"{target}/dashboard")
    written.append(("dashboard", "panels", panels))

    counts = [
        (read_back(spark, loc, "json") if step == "dashboard" else read_back(spark, loc))
        .agg(F.count("*").alias("rows"))
        .select(F.lit(step).alias("step"), F.lit(name).alias("name"), F.lit(loc).alias("location"), "rows")
        for step, name, loc in written
    ]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- jobs over a folder of tables


def run_dashboard_refresh(spark: SparkSession, path: str) -> DataFrame:
    return stacked(dashboard(Warehouse.load(spark, path), slice_dir=new_run_dir(spark, "dashboard")))


def run_nightly_warehouse_refresh(spark: SparkSession, path: str) -> DataFrame:
    target = new_run_dir(spark, "nightly")
    return nightly_refresh(spark, path, target)
