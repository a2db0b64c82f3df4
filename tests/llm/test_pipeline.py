"""The corpus pipeline on a few made-up documents beside the tables' own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from textlens.llm.queries import read


def test_stages_keep_columns_and_clean_documents(spark, sf_small):
    docs = read(spark, sf_small, "documents")
    item = read(spark, sf_small, "benchmark").orderBy(F.length("text").desc()).first().text
    clean = "Sunny meadow number {} held a quiet row of tall poplar trees near the old stone bridge all summer long. "
    # Made up: copies, a passage of the benchmark, a null and an empty text.
    texts = [clean.format(1) * 3, clean.format(1) * 3, "".join(clean.format(i) for i in range(2, 30)) + item, None, ""]
    added = spark.createDataFrame([(-1 - i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)], docs.schema)
    docs = docs.unionByName(added)
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, sf_small).persist()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before.columns
            assert docs.count() <= before.count()
        if name == "decontamination":
            kept = {r.doc_id: r for r in docs.where("doc_id < 0").collect()}
            assert set(kept) == {-1, -3, -5} or set(kept) == {-1, -3, -4}
            assert item.split()[3:9] != kept[-3].text.split()[-6:] and item not in kept[-3].text
            assert kept[-3].n_chars == len(kept[-3].text)
    assert docs.where("n_tokens > 0").count() > 700


@pytest.mark.parametrize("stage, first", [(corpus_pipeline.drop_copies, 5), (corpus_pipeline.drop_near_copies, 4)])
def test_each_text_stays_once_whatever_the_ids(spark, sf_small, stage, first):
    # Made up: missing ids, a row delivered twice, an id with two texts, and copies with different ids.
    rows = [
        (None, "a lone text without any number"), (None, "two copies that both lack numbers"), (None, "two copies that both lack numbers"),
        (1, "this row was delivered two times"), (1, "this row was delivered two times"),
        (2, "quiet rivers run under old bridges"), (2, "copies of it have other numbers too"), (3, "copies of it have other numbers too"),
        (None, "only one of these is numbered here"), (4, "only one of these is numbered here"), (5, "only one of these is numbered here"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = stage(spark, docs, sf_small)
    assert kept.columns == docs.columns
    got = [tuple(r) for r in kept.collect()]
    assert sorted(t for _, t in got) == sorted({t for _, t in rows})
    ids = {t: i for i, t in got}
    assert ids["a lone text without any number"] is None and ids["only one of these is numbered here"] == first
    assert ids["copies of it have other numbers too"] == (3 if first == 5 else 2)


TAKEN = ["label", "toxicity", "found", "row_number", "ROW_NUMBER_", "key", "host", "removed", "n_tokens"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_extra_columns_and_empty_tables(spark, sf_small, name, stage):
    docs = read(spark, sf_small, "documents").where("doc_id < 60")
    docs = docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in TAKEN])
    kept = stage(spark, docs, sf_small)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len(rows) > 30 and all(r[c] == f"{c} {r.doc_id}" for r in rows for c in TAKEN)
    assert stage(spark, docs.limit(0), sf_small).count() == 0


def test_stopped_run_continues(spark, sf_tiny, scratch, monkeypatch):
    class StoppedRun(Exception):
        pass

    def stop(*_):
        raise StoppedRun

    whole = sorted(map(repr, corpus_pipeline.run(spark, sf_tiny).collect()))
    stages = corpus_pipeline.STAGES
    for finished in range(len(stages)):
        # Finished stages would stop the run if it started them again.
        again = [(n, s if i == finished else stop) for i, (n, s) in enumerate(stages)]
        monkeypatch.setattr(corpus_pipeline, "STAGES", again)
        if finished < len(stages) - 1:
            with pytest.raises(StoppedRun):
                corpus_pipeline.run(spark, sf_tiny, scratch)
    assert sorted(map(repr, corpus_pipeline.run(spark, sf_tiny, scratch).collect())) == whole
