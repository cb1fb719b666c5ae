"""Merged customers, retention and product pairs against plain versions and laws."""

import re
import unicodedata
from collections import Counter

import pytest

from tests.fixtures import small_warehouse
from tests.oracle import assert_matches_sql
from tokodata.plans import baskets as B
from tokodata.plans import customers as C
from tokodata.schema import DIM_CUSTOMER, FACT_SALES
from tokodata.sources.files import read_back
from tokodata.sources.warehouse import Warehouse


def plain_persons(rows):
    root = {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    seen = {}
    for customer_id, name, email, _, phone in rows:
        email = (email or "").strip().lower()
        digits = re.sub("^62", "0", re.sub("[^0-9]", "", phone or ""))
        name = " ".join(unicodedata.normalize("NFC", name or "").split()).lower()
        keys = [email] if re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", email) else []
        for key in keys + ([(digits, name)] if digits and name else []):
            a, b = find(customer_id), find(seen.setdefault(key, customer_id))
            root[max(a, b)] = min(a, b)
    persons = {c: find(c) for c in root}
    sizes = Counter(persons.values())
    return sorted((c, p, sizes[p]) for c, p in persons.items())


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_merged_customers_keep_every_sale(spark, request, folder, tmp_path):
    wh = Warehouse.load(spark, request.getfixturevalue(folder))
    written = C.merge_duplicate_customers(wh, str(tmp_path / "run"))
    persons = sorted(tuple(r) for r in read_back(spark, written["persons"]).collect())
    assert persons == plain_persons([tuple(r) for r in wh.dim_customer.collect()])
    person = {c: p for c, p, _ in persons}
    place = FACT_SALES.column_names.index("customer_id")
    moved = Counter((*r[:place], person.get(r[place], r[place]), *r[place + 1 :]) for r in wh.fact_sales.collect())
    assert Counter(tuple(r) for r in read_back(spark, written["fact_sales"]).select(*FACT_SALES.column_names).collect()) == moved
    kept = {r.customer_id: tuple(r) for r in read_back(spark, written["dim_customer"]).select(*DIM_CUSTOMER.column_names).collect()}
    assert kept == {r.customer_id: tuple(r) for r in wh.dim_customer.collect() if person[r.customer_id] == r.customer_id}


def test_a_long_chain_is_one_person(spark, tmp_path):
    # made-up people: each shares an address with the one before and a phone number and name with the one after
    rows = [(f"C{k:03}", f"N {k // 2}", f"u{(k + 1) // 2}@x.id", None, f"+62 81-{k // 2}") for k in range(120)]
    rows += [("D1", "N 3", None, "", ""), ("D2", "n  3 ", "-", "", "081-3"), ("D3", None, "a@b", None, "081-3")]
    got = C.same_persons(spark.createDataFrame(rows, DIM_CUSTOMER.schema), str(tmp_path / "run"))
    got = {r.customer_id: (r.person_id, r.ids) for r in got.collect()}
    assert got.pop("D1") == ("D1", 1) and got.pop("D3") == ("D3", 1)
    assert set(got.values()) == {("C000", 121)} and len(got) == 121


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_retention_and_pairs_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    wh = Warehouse.load(spark, path)
    assert_matches_sql(C.customer_retention(wh), C.CUSTOMER_RETENTION_SQL, path)
    assert_matches_sql(B.products_bought_together(wh), B.PRODUCTS_BOUGHT_TOGETHER_SQL, path)


def test_retention_by_hand(spark):
    got = sorted(tuple(map(str, r)) for r in C.customer_retention(small_warehouse(spark)).collect())
    assert got == [
        ("2022-06", "0", "1", "1", "100.00"),
        ("2022-06", "19", "1", "1", "100.00"),
        ("2022-06", "22", "1", "1", "100.00"),
        ("2023-01", "0", "1", "1", "100.00"),
        ("2023-12", "0", "1", "1", "100.00"),
    ]


def test_pairs_by_hand(spark):
    orders = {"O1": "ab", "O2": "abb", "O3": "ac", "O4": "a", "O5": "bc"}
    rows = [(f"{o}{k}", p, "C", o, 1, None, None, None, None) for o, held in orders.items() for k, p in enumerate(held)]
    wh = small_warehouse(spark).replace(fact_sales=spark.createDataFrame(rows, FACT_SALES.schema))
    got = sorted(tuple(r) for r in B.products_bought_together(wh, min_orders=2).collect())
    assert got == [("a", "b", 2, 2 / 4, pytest.approx(5 * 2 / 12)), ("b", "a", 2, 2 / 3, pytest.approx(5 * 2 / 12))]
