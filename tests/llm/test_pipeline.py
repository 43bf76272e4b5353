"""The stages one after another on documents made for the test."""

from __future__ import annotations

import pytest

from tests.llm.conftest import make_text

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_takes_effect(spark, tmp_path):
    good = {at: "\n".join(make_text(20 * at + k, 25).replace("\n", " ") for k in range(12)) for at in range(200)}
    junk = {at: " ".join(f"@@{w} ### %%" for w in make_text(at, 80).split()) for at in range(200, 260)}
    passage = make_text(90_000, 40).replace("\n", " ")
    leaked = {at: make_text(70_000 + at, 150) + " " + passage + " " + make_text(80_000 + at, 150) for at in (260, 261)}
    copies = {at: good[at - 300] for at in range(300, 310)}
    near = {at: good[at - 290].replace("\n", "  ") for at in range(310, 315)}
    boilerplate = "\n".join(f"shared by many {make_text(at, 9)}".replace("\n", " ") for at in range(9))
    sharing = {at: "\n".join([*make_text(50_000 + at, 300).split("\n"), boilerplate]) for at in range(320, 323)}
    own = {at: make_text(60_000 + at, 60).replace("\n", " ") for at in range(330, 333)}
    mostly_shared = {at: f"{text}\n{boilerplate}" for at, text in own.items()}
    documents = {**sharing, **mostly_shared, **good, **junk, **leaked, **copies, **near, 400: ""}
    rows = [(at, text, "mine", len(text)) for at, text in documents.items()]
    spark.createDataFrame(rows, "doc_id long, text string, score string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(at, int(at < 200)) for at in range(260) if at % 5]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/stage-{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage-{number}")
        assert docs.where("score <> 'mine'").count() == 0
        kept.append({r.doc_id: r.text for r in docs.collect()})
    scored, lined, single, clean = kept
    assert not set(scored) & set(junk) and len(set(scored) & set(good)) >= 195
    assert set(lined) == set(scored)
    shared = [lined[at].count("shared by") for at in (320, 321, 322)]
    assert shared == [9, 0, 0]
    assert {at: lined[at] for at in own} == {at: single[at] for at in own} == own
    assert not set(single) & {*near, *copies} and set(good) & set(lined) <= set(single)
    assert set(single) - set(clean) == set(leaked)

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(clean)
