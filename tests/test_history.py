"""The history of records equals one kept while applying changes one at a time."""

import json
import random

import pytest

from tests.serial_model import _text, serial_apply
from tokodata.plans.history import DIMENSIONS, dimension_history
from tokodata.schema import ENTITY_TABLES
from tokodata.sources.files import read_back
from tokodata.sources.warehouse import read_change_log, read_table


def plain_history(tables, changes):
    outcomes, final = serial_apply(tables, changes, entities=[s.entity for s in DIMENSIONS])
    open_, done, count = {}, [], {}

    def start(entity, key, seq, values):
        count[entity, key] = count.get((entity, key), 0) + 1
        open_[entity, key] = (count[entity, key], seq, values)

    def end(entity, key, seq):
        version, begun, values = open_.pop((entity, key))
        done.append((entity, key, version, begun, seq, values))

    for spec in DIMENSIONS:
        for row in tables[spec.name]:
            start(spec.entity, row[0], None, list(row))
    for change in sorted(changes, key=lambda c: c["seq"]):
        entity, op, key, status = outcomes.get(change["seq"], (None, None, None, 400))
        if status not in (200, 201) or entity not in ENTITY_TABLES:
            continue
        columns = ENTITY_TABLES[entity].column_names
        sent = {c: _text(v) for c, v in json.loads(change["body"]).items()} if change["body"] and op != "delete" else {}
        if op == "insert":
            start(entity, key, change["seq"], [sent[c] for c in columns])
        elif op == "delete":
            end(entity, key, change["seq"])
        else:
            old = open_[entity, key][2]
            new = [old[0], *(sent.get(c, v) for c, v in zip(columns[1:], old[1:]))]
            if new != old:
                end(entity, key, change["seq"])
                start(entity, key, change["seq"], new)
    done += [(entity, key, version, begun, None, values) for (entity, key), (version, begun, values) in open_.items()]
    return done, final


def check(spark, log, frames, target, bucket):
    changes = [r.asDict() for r in log.collect()]
    tables = {name: [tuple(r) for r in df.collect()] for name, df in frames.items()}
    expected, final = plain_history(tables, changes)
    got = [tuple(r) for r in read_back(spark, dimension_history(spark, log, frames, str(target), bucket)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    for spec in DIMENSIONS:  # the current versions are the table after all changes
        current = [tuple(r[5]) for r in got if r[0] == spec.entity and r[4] is None]
        assert sorted(current, key=str) == sorted(final[spec.name], key=str)


@pytest.mark.parametrize("bucket", [1 << 16, 50])
def test_history_of_the_given_tables(spark, sf001, tmp_path, bucket):
    frames = {s.name: read_table(spark, sf001, s) for s in DIMENSIONS}
    check(spark, read_change_log(spark, sf001), frames, tmp_path / "run", bucket)


def test_one_record_with_most_of_the_log(spark, tmp_path):
    rng = random.Random(8)  # made-up changes: one busy product is patched, deleted and inserted again
    rows = []
    for seq in range(-50, 250):
        body = {c: rng.choice(["a", "b", None]) for c in ("product_name", "brand", "subcategory_id") if rng.random() < 0.6}
        op = rng.choices(["update", "delete", "insert"], [8, 1, 2])[0]
        if op == "insert":
            body = {"product_name": None, "brand": "a", "subcategory_id": "b"} | body | {"product_id": "P1"}
        rows.append((seq, "product", op, None if op == "insert" else "P1", None if op == "delete" else json.dumps(body)))
    log = spark.createDataFrame(rows, "seq long, entity string, op string, key string, body string")
    frames = {s.name: spark.createDataFrame([], s.schema) for s in DIMENSIONS}
    frames["dim_product"] = spark.createDataFrame([("P1", "a", None, "b"), ("P2", "x", "y", "z")], DIMENSIONS[0].schema)
    check(spark, log, frames, tmp_path / "run", 7)
