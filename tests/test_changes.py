"""The set-based change application equals applying changes one at a time."""

from collections import Counter

import pytest

from tests.fixtures import ROWS, small_warehouse
from tests.serial_model import serial_apply
from tokodata.plans import maintenance as M
from tokodata.schema import DIM_PRODUCT, WRITABLE_TABLES
from tokodata.sources.files import read_back
from tokodata.sources.warehouse import read_change_log, read_table

# A made-up change log; seq 11 is a body cut off on purpose, seq 12 an unknown op.
PRODUCT_LOG = [
    (1, "product", "insert", None, '{"product_id":"P6","product_name":"Lamp","brand":null,"subcategory_id":"B1"}'),
    (2, "product", "insert", None, '{"product_id":"P6","product_name":"Copy","brand":"Z","subcategory_id":"B2"}'),
    (3, "product", "insert", None, '{"product_id":"P7","product_name":"Mug","subcategory_id":"B1"}'),
    (4, "product", "update", "P1", '{"brand":null}'),
    (5, "product", "update", "P2", '{"product_id":"PX","colour":"red"}'),
    (6, "product", "update", "P7", '{"brand":"Z"}'),
    (7, "product", "delete", "P5", None),
    (8, "product", "DELETE ", "P5", None),
    (9, "product", "insert", None, '{"product_id":"P5","product_name":"Dock","brand":"Core","subcategory_id":"B1"}'),
    (10, "product", "update", "P6", '{"product_name":"Desk Lamp"}'),
    (11, "product", "insert", None, '{"product_id":"P8","product_name":"Cut'),
    (12, "product", "upsert", "P1", '{"brand":"Y"}'),
]


def _log(spark, rows):
    import datetime as dt

    return spark.createDataFrame(
        [(s, e, o, k, b, dt.datetime(2024, 8, 1)) for s, e, o, k, b in rows],
        "seq bigint, entity string, op string, key string, body string, received_at timestamp_ntz",
    )


def test_product_log_golden(spark, tmp_path):
    wh = small_warehouse(spark)
    applied = M.apply_change_log(
        spark, _log(spark, PRODUCT_LOG), {"dim_product": wh.dim_product}, str(tmp_path / "run"), specs=(DIM_PRODUCT,)
    )
    statuses = {r.seq: r.status for r in read_back(spark, applied.outcomes).collect()}
    assert statuses == {1: 201, 2: 409, 3: 400, 4: 200, 5: 400, 6: 404, 7: 200, 8: 404, 9: 201, 10: 200, 11: 400, 12: 400}
    table = sorted(tuple(r) for r in read_back(spark, applied.snapshots["dim_product"]).collect())
    assert table == [
        ("P1", "Phone X", None, "B1"),
        ("P2", "100% Cotton Tee", "Bolt", "B2"),
        ("P3", "usb_cable", "Acme", "B1"),
        ("P4", "Mystery Box", None, "B3"),
        ("P5", "Dock", "Core", "B1"),
        ("P6", "Desk Lamp", None, "B1"),
    ]


def test_insert_delete_insert_in_one_batch(spark, tmp_path):
    log = [
        (1, "product", "insert", None, '{"product_id":"P9","product_name":"A","brand":"b","subcategory_id":"B1"}'),
        (2, "product", "delete", "P9", None),
        (3, "product", "insert", None, '{"product_id":"P9","product_name":"C","brand":"d","subcategory_id":"B2"}'),
        (4, "product", "update", "P9", '{"brand":"e"}'),
    ]
    wh = small_warehouse(spark)
    applied = M.apply_change_log(
        spark, _log(spark, log), {"dim_product": wh.dim_product}, str(tmp_path / "run"), specs=(DIM_PRODUCT,)
    )
    assert sorted(tuple(r) for r in read_back(spark, applied.outcomes).select("seq", "status").collect()) == [
        (1, 201), (2, 200), (3, 201), (4, 200)
    ]
    rows = {r.product_id: tuple(r) for r in read_back(spark, applied.snapshots["dim_product"]).collect()}
    assert rows["P9"] == ("P9", "C", "e", "B2")
    assert len(rows) == len(ROWS["dim_product"]) + 1


def _serial_inputs(spark, path):
    tables = {s.name: [tuple(r) for r in read_table(spark, path, s).collect()] for s in WRITABLE_TABLES}
    changes = [r.asDict() for r in read_change_log(spark, path).collect()]
    return tables, changes


@pytest.fixture(scope="session")
def sf01(data_dir):
    return str(data_dir / "sf0.1")


@pytest.mark.parametrize("folder", ["sf001", "odd_dir", "sf01"])
def test_whole_log_equals_serial_model(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    tables, changes = _serial_inputs(spark, path)
    expected_outcomes, expected_tables = serial_apply(tables, changes)
    frames = {s.name: read_table(spark, path, s) for s in WRITABLE_TABLES}
    applied = M.apply_change_log(spark, read_change_log(spark, path), frames, str(tmp_path / "run"))
    got = {r.seq: (r.entity, r.op, r.key, r.status) for r in read_back(spark, applied.outcomes).collect()}
    diff = {s: (got.get(s), expected_outcomes[s]) for s in expected_outcomes if got.get(s) != expected_outcomes[s]}
    assert not diff, list(diff.items())[:10]
    assert len(got) == len(changes)
    for spec in WRITABLE_TABLES:
        got_rows = Counter(tuple(r) for r in read_back(spark, applied.snapshots[spec.name]).collect())
        assert got_rows == Counter(expected_tables[spec.name]), spec.name


@pytest.mark.parametrize("op", ["insert", "update", "delete"])
def test_single_op_jobs_equal_serial_model(spark, sf001, op, tmp_path):
    tables, changes = _serial_inputs(spark, sf001)
    for spec in WRITABLE_TABLES:
        expected, _ = serial_apply(tables, changes, ops={op}, entities={spec.entity})
        frames = {spec.name: read_table(spark, sf001, spec)}
        applied = M.apply_change_log(
            spark, read_change_log(spark, sf001), frames, str(tmp_path / f"{spec.name}-{op}"), specs=(spec,), ops=(op,)
        )
        got = {r.seq: (r.key, r.status) for r in read_back(spark, applied.outcomes).collect()}
        assert got == {s: (v[2], v[3]) for s, v in expected.items()}, spec.name


def test_whole_log_with_narrow_seq_ranges(spark, sf001, tmp_path):
    """Seq ranges of 7 make every busy key span many ranges, so the carry across ranges decides."""
    tables, changes = _serial_inputs(spark, sf001)
    expected_outcomes, expected_tables = serial_apply(tables, changes)
    frames = {s.name: read_table(spark, sf001, s) for s in WRITABLE_TABLES}
    applied = M.apply_change_log(spark, read_change_log(spark, sf001), frames, str(tmp_path / "run"), bucket=7)
    got = {r.seq: (r.entity, r.op, r.key, r.status) for r in read_back(spark, applied.outcomes).collect()}
    assert got == expected_outcomes
    for spec in WRITABLE_TABLES:
        got_rows = Counter(tuple(r) for r in read_back(spark, applied.snapshots[spec.name]).collect())
        assert got_rows == Counter(expected_tables[spec.name]), spec.name


def test_prefix_scan_property(spark):
    """last_event_before equals a brute-force scan for random histories and range widths."""
    import random

    from tokodata.operators.changes import last_event_before

    rng = random.Random(7)
    rows = []
    for key in ["hot"] * 400 + [f"k{i}" for i in range(60)]:
        rows.append((key, rng.randrange(0, 5000), rng.choice([True, False, None, None])))
    seen = set()
    rows = [r for r in rows if (r[0], r[1]) not in seen and not seen.add((r[0], r[1]))]
    df = spark.createDataFrame(rows, "key string, seq bigint, ev boolean")
    expected = {}
    for key, seq, _ in rows:
        earlier = sorted((s, e) for k, s, e in rows if k == key and s < seq and e is not None)
        expected[(key, seq)] = earlier[-1][1] if earlier else None
    for width in (1, 3, 50, 100000):
        got = {(r.key, r.seq): r.prior for r in last_event_before(df, ["key"], "seq", "ev", width).collect()}
        assert got == expected, width


def test_negative_and_zero_seqs(spark, tmp_path):
    """Seqs are only an order; patches with seq 0 or below apply like any other."""
    log = [
        (-5, "product", "update", "P1", '{"brand":"Neg"}'),
        (0, "product", "update", "P2", '{"brand":"Zero"}'),
        (-3, "product", "insert", None, '{"product_id":"P9","product_name":"N","brand":"b","subcategory_id":"B1"}'),
        (-2, "product", "update", "P9", '{"brand":"c"}'),
    ]
    wh = small_warehouse(spark)
    applied = M.apply_change_log(
        spark, _log(spark, log), {"dim_product": wh.dim_product}, str(tmp_path / "run"), specs=(DIM_PRODUCT,)
    )
    rows = {r.product_id: r.brand for r in read_back(spark, applied.snapshots["dim_product"]).collect()}
    assert rows["P1"] == "Neg" and rows["P2"] == "Zero" and rows["P9"] == "c"


def _random_log(seed: int, n: int = 300):
    """A made-up, collision-dense change log: few keys, every op, broken bodies, bad sale values."""
    import json
    import random

    rng = random.Random(seed)
    products = ["P1", "P2", "P3", "P9", "PX", None]
    sales = ["D1", "D2", "D3", "D8", "DX", None]
    rows = []
    for i, seq in enumerate(rng.sample(range(-200, 2000), n)):
        entity = rng.choice(["product", "sale", "product", "sale", "gift"])
        op = rng.choice(["insert", "update", "delete", " Insert ", "UPDATE", "merge"])
        keys = products if entity != "sale" else sales
        key = rng.choice(keys)
        if entity == "sale":
            body = {
                "sale_id": key,
                "product_id": rng.choice(["P1", "P2", None]),
                "customer_id": "C1",
                "order_id": rng.choice(["O1", "O3"]),
                "quantity": rng.choice([1, 2, "3", 2.0, 2.5, "x", None]),
                "unit_price": rng.choice([10, "12.345", 1e3, "abc", None]),
                "line_total": rng.choice([10.005, "20", None]),
                "sale_date": rng.choice(["2024-01-05", "2024-02-30", "05/01/2024", None]),
                "sale_status": rng.choice(["Pending", "Completed", "", None]),
            }
        else:
            body = {"product_id": key, "product_name": f"N{i}", "brand": rng.choice(["A", None, ""]), "subcategory_id": "B1"}
        for field in list(body):
            if rng.random() < 0.15:
                del body[field]
        text = json.dumps(body)
        shape = rng.random()
        if shape < 0.05:
            text = text[: len(text) // 2]
        elif shape < 0.08:
            text = None
        rows.append((seq, entity, op, key if "nsert" not in op else None, text))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_random_dense_logs_equal_serial_model(spark, tmp_path, seed):
    from tokodata.schema import FACT_SALES

    wh = small_warehouse(spark)
    log_rows = _random_log(seed)
    tables = {s.name: ROWS[s.name] for s in (DIM_PRODUCT, FACT_SALES)}
    changes = [dict(zip(["seq", "entity", "op", "key", "body"], r)) for r in log_rows]
    expected_outcomes, expected_tables = serial_apply(tables, changes, entities={"product", "sale", "gift"})
    applied = M.apply_change_log(
        spark,
        _log(spark, log_rows),
        {"dim_product": wh.dim_product, "fact_sales": wh.fact_sales},
        str(tmp_path / "run"),
        specs=(DIM_PRODUCT, FACT_SALES),
        bucket=5,
    )
    got = {r.seq: (r.entity, r.op, r.key, r.status) for r in read_back(spark, applied.outcomes).collect()}
    expected = {s: v for s, v in expected_outcomes.items() if v[0] in ("product", "sale")}
    assert got == expected
    for spec in (DIM_PRODUCT, FACT_SALES):
        got_rows = Counter(tuple(r) for r in read_back(spark, applied.snapshots[spec.name]).collect())
        assert got_rows == Counter(expected_tables[spec.name]), spec.name
