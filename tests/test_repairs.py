"""Recovered orders, standard labels, erased customers, scores and brands as sold, against SQL, plain versions and laws."""

import datetime as dt
import json
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.fixtures import small_warehouse
from tests.oracle import assert_matches_sql
from tokodata.operators.changes import parse_changes
from tokodata.operators.ranking import score_of, score_starts
from tokodata.plans import as_sold, customers, erasure, repair, reports
from tokodata.plans.history import DIMENSIONS, dimension_history
from tokodata.plans.maintenance import apply_change_log
from tokodata.schema import CHANGE_LOG, DIM_CUSTOMER, DIM_PRODUCT
from tokodata.sources.files import read_back
from tokodata.sources.warehouse import Warehouse, read_change_log


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_missing_orders_complete_the_reports(spark, folder, tmp_path):
    wh = Warehouse.load(spark, folder)
    written = repair.recover_missing_orders(wh, str(tmp_path / "run"))
    assert_matches_sql(read_back(spark, written["missing"]), repair.RECOVER_MISSING_ORDERS_SQL, folder)
    whole = wh.replace(dim_order=read_back(spark, written["dim_order"]))
    assert rows_of(whole.dim_order) == rows_of(wh.dim_order) + rows_of(read_back(spark, written["missing"]))
    assert repair.missing_orders(whole).count() == 0
    totals = [r.line_total or 0 for r in wh.fact_sales.where("order_id is not null").select("line_total").collect()]
    assert reports.sales_kpis(whole).first().revenue == sum(totals)


def test_missing_orders_by_hand(spark):
    day = dt.date.fromisoformat
    dates = {"X1": ["2024-01-02", "2024-01-02", "2024-01-01", None, None, None], "X2": ["2024-03-05", "2024-03-04"], "X3": [None], None: ["2024-01-01"]}
    sales = [(f"S{o}{k}", None, None, o, 1, None, None, d and day(d), None) for o, held in dates.items() for k, d in enumerate(held)]
    wh = small_warehouse(spark)
    wh = wh.replace(fact_sales=spark.createDataFrame(sales, wh.fact_sales.schema))
    got = {r.order_id: r.order_date for r in repair.missing_orders(wh).collect()}
    assert got == {"X1": day("2024-01-02"), "X2": day("2024-03-04"), "X3": None, "O9": None}


def plain_spellings(wh):
    tidy = lambda text: " ".join(unicodedata.normalize("NFC", text).split())
    expected = []
    for table, columns in repair.LABELS.items():
        for column in columns:
            stored = Counter(r[0] for r in wh.table(table).select(column).collect() if r[0] is not None)
            forms = defaultdict(Counter)
            for spelling, n in stored.items():
                forms[tidy(spelling).lower()][tidy(spelling)] += n
            for spelling, n in stored.items():
                standard = min(forms[tidy(spelling).lower()].items(), key=lambda form: (-form[1], form[0]))[0]
                expected.append((table, column, spelling, standard, n))
    return sorted(expected)


def test_labels_get_one_spelling(spark, folder, tmp_path):
    wh = Warehouse.load(spark, folder)
    if folder.endswith("odd"):  # made-up spellings: a tie, another white space, and a composed letter beside a combining one
        names = ["acme", " Acme", "ACME", "Acme ", "Café  Co", "Café co", "cafe co", "", " ", None]
        rows = [(f"N{k}", None, name, None) for k, name in enumerate(names)]
        wh = wh.replace(dim_product=wh.dim_product.unionByName(spark.createDataFrame(rows, DIM_PRODUCT.schema)))
    written = repair.standardize_labels(wh, str(tmp_path / "run"))
    got = read_back(spark, written["spellings"])
    assert sorted(tuple(r) for r in got.collect()) == plain_spellings(wh)
    standard = {tuple(r)[:3]: r.standard for r in got.collect()}
    fixed = wh.replace(**{t: read_back(spark, written[t]) for t in repair.LABELS})
    for table, columns in repair.LABELS.items():
        names = wh.table(table).columns
        expected = Counter(
            tuple(standard.get((table, c, v), v) if c in columns else v for c, v in zip(names, row)) for row in wh.table(table).collect()
        )
        assert rows_of(fixed.table(table)) == expected
    assert repair.label_spellings(fixed).where("spelling != standard").count() == 0


def test_erased_customers_leave_the_log_working(spark, folder, tmp_path):
    log, people = read_change_log(spark, folder), read_back(spark, f"{folder}/dim_customer.parquet")
    written = erasure.erase_deleted_customers(spark, log, people, str(tmp_path / "run"))
    erased = read_back(spark, written["change_log"])
    assert erased.columns == [*CHANGE_LOG.column_names, "erased"]
    applied = [
        apply_change_log(spark, x, {"dim_customer": people}, str(tmp_path / name), specs=(DIM_CUSTOMER,))
        for name, x in (("before", log), ("after", erased.drop("erased")))
    ]
    outcomes, left = ([rows_of(read_back(spark, p)) for p in paths] for paths in zip(*((a.outcomes, a.snapshots["dim_customer"]) for a in applied)))
    assert outcomes[0] == outcomes[1] and left[0] == left[1]

    present = {row[0] for row in left[0]}
    gone = {key for _, _, op, key, status in outcomes[0] if op == "delete" and status == 200} - present
    parsed = {r.seq: r for r in parse_changes(log).select("seq", "entity", "key", "valid").collect()}
    stored = {r.seq: r for r in log.collect()}
    assert gone and erased.count() == len(stored)
    for row in erased.collect():
        change, before = parsed[row.seq], stored[row.seq]
        assert row.erased == (change.entity == "customer" and (change.key is None or change.key in gone))
        assert (row.entity, row.op, row.key, row.received_at) == (before.entity, before.op, before.key, before.received_at)
        if not row.erased:
            assert row.body == before.body
        elif not change.valid:
            assert row.body is None
        else:
            assert json.loads(row.body) == {k: v if k == "customer_id" else None for k, v in json.loads(before.body).items()}
    assert {r.customer_id for r in read_back(spark, written["dim_customer"]).collect()} == {r.customer_id for r in people.collect()} - gone
    again = erasure.erase_deleted_customers(spark, erased.drop("erased"), people, str(tmp_path / "again"))
    assert rows_of(read_back(spark, again["change_log"])) == rows_of(erased)


def test_customer_scores_match_sql(spark, folder, tmp_path):
    assert_matches_sql(customers.score_customers(Warehouse.load(spark, folder), str(tmp_path / "c")), customers.SCORE_CUSTOMERS_SQL, folder)


@pytest.mark.parametrize("ranges", [1, 3, 256])
@pytest.mark.parametrize("values", [[], [4], [1, 1, 1], [*range(23)], [0] * 50 + [*range(10)], [9] * 30 + [*range(9)]])
def test_scores_for_any_number_of_ranges(spark, values, ranges):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = df.join(score_starts(df, "v", ranges=ranges + 1)).select("v", score_of("v")).collect()
    assert Counter(map(tuple, got)) == Counter((v, 1 + 5 * sum(x < v for x in values) // len(values)) for v in values)


def plain_as_sold(wh, history, log):
    received = {r.seq: r.received_at.date() for r in log.collect()}
    versions = defaultdict(list)
    for row in sorted((r for r in history.collect() if r.entity == "product"), key=lambda r: r.version):
        before = versions[row.key][-1][1] if versions[row.key] else dt.date.min
        start = before if row.from_seq is None else max(before, received[row.from_seq])
        end = dt.date.max if row.to_seq is None else max(start, received[row.to_seq])
        versions[row.key].append((start, end, row["values"][2]))
    now = {key: held[-1][2] for key, held in versions.items() if held[-1][1] == dt.date.max}
    placed = {r.order_id: r.order_date for r in wh.dim_order.collect() if r.order_date}
    expected = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for line in wh.fact_sales.collect():
        if line.order_id in placed:
            day = placed[line.order_id]
            then = [brand for start, end, brand in versions.get(line.product_id, []) if start <= day < end]
            assert len(then) <= 1
            for k, brand in enumerate((then[0] if then else None, now.get(line.product_id))):
                expected[day.strftime("%Y-%m"), brand][k] += line.line_total or 0
    return dict(expected)


@pytest.mark.parametrize("shift", [0, 700])
def test_brands_as_sold(spark, folder, tmp_path, shift):
    wh = Warehouse.load(spark, folder)
    # with a shift, changes look older and out of order, so that they fall among the orders
    log = read_change_log(spark, folder).selectExpr(
        "seq", "entity", "op", "key", "body", f"received_at - make_dt_interval(if({shift} = 0, 0, {shift} + seq * 37 % 400)) as received_at"
    )
    history = read_back(spark, dimension_history(spark, log, {s.name: wh.table(s.name) for s in DIMENSIONS}, str(tmp_path / "run")))
    got = as_sold.brand_revenue_as_sold(wh, history, log).collect()
    assert {(r.month, r.brand): [r.revenue_as_sold, r.revenue_now] for r in got} == plain_as_sold(wh, history, log)
    monthly = {r.month: r.revenue or 0 for r in reports.monthly_sales_trend(wh).collect() if r.month}
    for column in ("revenue_as_sold", "revenue_now"):
        sums = defaultdict(Decimal)
        for r in got:
            sums[r.month] += r[column]
        assert sums == monthly
