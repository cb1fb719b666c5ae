"""Rows are told apart by a set of keys without losing any."""

from tokodata.operators.key_filter import split_by_keys


def test_no_match_is_missed_and_few_others_pass(spark):
    rows = spark.range(20_000).selectExpr("if(id = 0, null, concat('K', id)) k", "id")
    keys = rows.where("id % 10 = 1").select("k")
    may_match, others = split_by_keys(rows, "k", keys)
    hits, rest = ({r.id for r in df.collect()} for df in (may_match, others))
    assert hits.isdisjoint(rest) and len(hits) + len(rest) == 20_000
    assert {i for i in range(20_000) if i % 10 == 1} <= hits and len(hits) < 2_050


def test_without_keys_nothing_matches(spark):
    rows = spark.createDataFrame([("a",), (None,)], "k string")
    may_match, others = split_by_keys(rows, "k", rows.where("false"))
    assert may_match.count() == 0 and others.count() == 2
