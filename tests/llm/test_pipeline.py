"""All stages in a row: what happens to every document. The texts, and the password in one, are made up for the test."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, marks string, __row long, `a.b` string, c0 string, n_chars long"


def run_stages(spark, tmp_path, rows, stages):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(i, t, "m", i, "dot", None, len(t or "")) for i, t in rows], COLUMNS)
    for name, stage in stages:
        path = str(tmp_path / name.replace(" ", "-"))
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def test_every_document_after_all_stages(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    stored_twice, original, passage = prose(120), prose(200), prose(40)
    one, other, begun, secret = prose(50), prose(60), prose(45), prose(30)
    near = original.replace(original.split()[100], "changed")
    rows = [
        (1, stored_twice),
        (1, stored_twice),
        (2, original),
        (3, near),
        (4, f"{one}\n{passage}\n{other}"),
        (5, f"{begun}\t{passage}"),
        (6, f"{secret}\npassword=hunter22hunter"),
        (7, None),
        (8, ""),
    ]
    kept = run_stages(spark, tmp_path, rows, corpus_pipeline.STAGES[:-1])
    assert kept.columns == ["doc_id", "text", "marks", "__row", "a.b", "c0", "n_chars"]
    got = {r["doc_id"]: r for r in kept.collect()}
    assert kept.count() == len(got) == 7
    texts = {i: r["text"] or "" for i, r in got.items()}
    assert texts == {
        1: stored_twice,
        2: original,
        4: f"{one}\n\n{other}",
        5: f"{begun}\t",
        6: f"{secret}\n[secret]",
        7: "",
        8: "",
    }
    assert all(r["marks"] == "m" and r["__row"] == i and r["a.b"] == "dot" and r["n_chars"] == len(texts[i]) for i, r in got.items())


def test_no_documents(spark, tmp_path):
    assert run_stages(spark, tmp_path, [], corpus_pipeline.STAGES).count() == 0
