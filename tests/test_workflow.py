"""The resumable workflow: stops after any step, changed input, repeated runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textlens.jobs import run_workflow as job
from textlens.operators.workflow import run_workflow
from textlens.plans import cleaning, corpus, splits
from textlens.plans import workflow as P
from textlens.sources.tables import read_table
from textlens.steps import Steps

ORDER = ["profile", "cleaned", "split", "model", "predictions", "metrics", "scores"]


class StoppedRun(Exception):
    pass


class StoppingSteps(Steps):
    """Stops when a step has written its output, before or after the step is announced as done."""

    def __init__(self, spark, folder, announced: bool):
        super().__init__(spark, folder)
        self.announced = announced

    def _announce(self, note, output):
        if self.announced:
            super()._announce(note, output)
        raise StoppedRun


def contents(table):
    return sorted(map(repr, table.collect()))


@pytest.fixture(scope="module")
def inputs(spark, sf_tiny):
    return read_table(spark, sf_tiny, "labelled_tweets"), read_table(spark, sf_tiny, "score_requests")


def test_stopped_after_every_step_ends_the_same(spark, inputs, scratch):
    whole = run_workflow(Steps(spark, f"{scratch}/whole"), *inputs)
    for done in (True, False):
        with pytest.raises(StoppedRun):
            run_workflow(StoppingSteps(spark, f"{scratch}/stopped", done), *inputs)
    for _ in ORDER[1:]:
        with pytest.raises(StoppedRun):
            run_workflow(StoppingSteps(spark, f"{scratch}/stopped", True), *inputs)
    last = Steps(spark, f"{scratch}/stopped")
    resumed = run_workflow(last, *inputs)
    assert last.ran == []
    assert {n: contents(t) for n, t in resumed.items()} == {n: contents(t) for n, t in whole.items()}


def test_changed_input_runs_what_depends_on_it(spark, inputs, scratch):
    raw, requests = inputs
    first = Steps(spark, scratch)
    run_workflow(first, raw, requests)
    assert first.ran == ORDER
    fewer = Steps(spark, scratch)
    tables = run_workflow(fewer, raw, requests.where("request_id % 2 = 0"))
    assert fewer.ran == ["scores"]
    assert tables["scores"].where("request_id % 2 = 1").count() == 0
    relabelled = Steps(spark, scratch)
    tables = run_workflow(relabelled, raw.withColumn("label", F.lit(1.0)), requests)
    assert relabelled.ran == ORDER and tables["eval"].where("label != 1").count() == 0


def test_report_counts_the_written_tables(spark, sf_tiny, scratch, capsys):
    rows = {r.table_name: r.rows for r in P.run_workflow(spark, sf_tiny, scratch).collect()}
    assert rows["profile"] == corpus.corpus_profile(spark, sf_tiny).count()
    assert rows["cleaned"] == cleaning.clean_tweets_effective(spark, sf_tiny).count() == rows["train"] + rows["eval"]
    assert rows["eval"] == rows["predictions"] == splits.split_train_eval(spark, sf_tiny).where("split = 'eval'").count()
    assert rows["scores"] == read_table(spark, sf_tiny, "score_requests").select("request_id").distinct().count()
    job.main(["--input", f"{sf_tiny}/labelled_tweets.parquet", "--requests", f"{sf_tiny}/score_requests.parquet",
              "--output", scratch])
    assert f"scores\t{rows['scores']}\t" in capsys.readouterr().out
