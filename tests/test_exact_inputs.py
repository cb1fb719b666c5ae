"""Hand-written cases for texts that look nearly right. All bodies, dates and names are made up for the tests."""

import datetime as dt
import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tokodata.functions.parsing import mixed_date
from tokodata.operators.changes import field_value, parse_changes
from tokodata.plans.quality import EMAIL_SHAPE, loose_name_key
from tokodata.schema import FACT_SALES

LOG = "seq bigint, entity string, op string, key string, body string, received_at timestamp_ntz"


def parsed(spark, bodies, entity="sale", op="insert"):
    rows = [(k, entity, op, None, body, None) for k, body in enumerate(bodies)]
    return parse_changes(spark.createDataFrame(rows, LOG))


def test_a_body_is_valid_only_as_one_json_object(spark):
    good = ['{"a":1}', '{"a":1}\n', '{"a":1}\t', ' {"a":1}\r\n', "{}", "{ }", '{"a":"}"}', '{"a":1,"a":2}']
    bad = ['{"a":1} xx }', '{"a":1}{}', '{"a":1},{"b":2}', "{'a':1}", "[1]", '"x"', "", '{"a":1', "null"]
    rows = {r.seq: r.valid for r in parsed(spark, good + bad).collect()}
    assert [rows[k] for k in range(len(rows))] == [True] * len(good) + [False] * len(bad)


@pytest.mark.parametrize(
    ("column", "sent", "stored"),
    [
        ("unit_price", '"251600,00"', None),
        ("unit_price", '"251600.00"', "251600.00"),
        ("unit_price", "1e3", "1000.00"),
        ("line_total", '"1,234"', None),
        ("quantity", '"1,5"', None),
        ("quantity", "3", "3"),
    ],
)
def test_numbers_with_commas_are_refused(spark, column, sent, stored):
    row = parsed(spark, [f'{{"{column}":{sent}}}']).select(field_value(FACT_SALES, column).cast("string").alias("x")).first()
    assert row.x == stored


def test_http_dates_are_checked_in_full(spark):
    good = "Mon, 15 Jan 2024 23:59:59 GMT"
    bad = ["Mon, 15 Jan 2024 99:99:99 GMT", "Foo, 15 Jan 2024 00:00:00 GMT", good + "\n", "2024-01-15\n", "Mon, 31 Feb 2024 00:00:00 GMT"]
    rows = spark.createDataFrame([(k, x) for k, x in enumerate([good, *bad])], "k int, x string")
    found = {r.k: r.d for r in rows.select("k", mixed_date(F.col("x")).alias("d")).collect()}
    assert found == {0: dt.date(2024, 1, 15)} | {k + 1: None for k in range(len(bad))}


def test_white_space_of_any_script_counts(spark):
    rows = spark.createDataFrame([("a@b.c",), ("a@b.c\n",), ("a\u00a0x@b.c",)], "x string")
    assert [r[0] for r in rows.select(F.col("x").rlike(EMAIL_SHAPE)).collect()] == [True, False, False]
    names = spark.createDataFrame([("Siti\u00a0\u2003Aminah\u00a0",), ("siti aminah",)], "x string")
    assert {r[0] for r in names.select(loose_name_key(F.col("x"))).collect()} == {"siti aminah"}


def test_submit_options_survive(tmp_path):
    script = tmp_path / "job.py"
    script.write_text(
        "import json\nfrom tokodata.session import build_session\ns = build_session()\n"
        "print('GOT', json.dumps([s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions')]))\n"
    )
    root = str(Path(__file__).resolve().parents[1])
    submit = "from pyspark.find_spark_home import _find_spark_home as f; print(f())"
    home = subprocess.run([sys.executable, "-c", submit], capture_output=True, text=True, check=True).stdout.strip()
    command = [f"{home}/bin/spark-submit", "--master", "local[2]", "--conf", "spark.ui.enabled=false", "--conf", "spark.sql.shuffle.partitions=13"]
    env = {**__import__("os").environ, "PYTHONPATH": root, "PYSPARK_PYTHON": sys.executable, "SPARK_HOME": home}
    said = subprocess.run([*command, str(script)], capture_output=True, text=True, env=env, timeout=120).stdout
    assert json.loads(said.split("GOT ")[1].splitlines()[0]) == ["local[2]", "13"]
