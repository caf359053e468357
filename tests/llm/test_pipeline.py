"""The corpus pipeline, stage by stage, on small tables with odd rows."""

import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: toxic ones, copies, benchmark passages, nulls and repeated rows; two extra columns."""
    path = str(tmp_path_factory.mktemp("corpus"))
    plain = [f"quiet words about subject{i} and number{i * 7} with place{i * 13} near river{i * 17} end" for i in range(120)]
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(i, text, "en", f"s{i % 3}") for i, text in enumerate(plain)]
    rows += [(200 + i, f"{text} vilename", "en", "s1") for i, text in enumerate(plain[:60])]
    rows += [(300, plain[0], "en", "s1"), (0, plain[0], "en", "s0"), (301, f"intro {passage} outro", "en", "s2"),
             (302, None, None, None), (303, "", "en", "s0"), (None, "no id at all here", None, "s2")]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, source string, size int, id string")
    documents.write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 300)) for i in [*range(120), *range(200, 260)]] + [(5000, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns, name
        ids[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    clean = set(range(120)) | {300, 301, 302, 303, None}
    assert set(ids["toxicity"]) == clean
    assert sorted(i for i in ids["near_duplicates"] if i is not None) == sorted(clean - {300, 303, None})
    assert set(ids["decontamination"]) == clean - {300, 301, 303}
    assert set(ids["mixing"]) <= set(ids["decontamination"]) - {302}


def test_mix_of_many_sources_holds_its_budget(spark):
    rows = [(i, "some plain words " * (1 + i % 9), f"s{i % 20}") for i in range(1000)]
    mixed = dict(corpus_pipeline.STAGES)["mixing"](spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    words = sum(len(text.split()) for _, text, _ in rows)
    assert sum(len(r.text.split()) for r in mixed.collect()) == pytest.approx(1.5 * words, rel=0.001)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_whole_run(spark, folder):
    rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert rows and all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
