"""Training in rounds: stops in the middle, the kept state, and its log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textlens.operators import models as M
from textlens.operators.checkpoints import train_with_checkpoints
from textlens.operators.training_log import best_checkpoints
from textlens.plans import models as PM
from textlens.steps import Steps


class StoppedRun(Exception):
    pass


class StoppingSteps(Steps):
    """Stops once a number of steps have run."""

    def __init__(self, spark, folder, left: int):
        super().__init__(spark, folder)
        self.left = left

    def _announce(self, note, output):
        if not self.left:
            raise StoppedRun
        self.left -= 1
        super()._announce(note, output)


@pytest.fixture(scope="module")
def rows(spark, sf_small):
    train, evaluation = PM.prepared_splits(spark, sf_small)
    return train.unionByName(evaluation)


def lines(run):
    return [(r.run_id, r.step, pytest.approx(r.eval_loss, abs=1e-9), r.eval_accuracy) for r in run.log.orderBy("step").collect()]


def test_stopped_run_ends_like_one_never_stopped(spark, rows, scratch):
    whole = train_with_checkpoints(Steps(spark, f"{scratch}/whole"), rows, every=4, evaluations=3)
    for left in (3, 2):
        with pytest.raises(StoppedRun):
            train_with_checkpoints(StoppingSteps(spark, f"{scratch}/stopped", left), rows, every=4, evaluations=3)
    last = Steps(spark, f"{scratch}/stopped")
    resumed = train_with_checkpoints(last, rows, every=4, evaluations=3)
    assert last.ran == ["evaluation", "state", "evaluation", "log", "best_model"]
    assert lines(resumed) == lines(whole) and resumed.best_step == whole.best_step
    assert [r.step for r in whole.log.orderBy("step").collect()] == [4, 8, 12]

    kept = best_checkpoints(whole.log).first()
    found = M.metrics(M.predict(M.load(whole.model_path), rows.where("split = 'eval'"), ["labels"])).first()
    assert kept.best_step == whole.best_step
    assert (found.cross_entropy, found.accuracy) == pytest.approx((kept.best_eval_loss, kept.best_eval_accuracy), abs=1e-9)


def test_quality_and_kept_row(spark, sf_small):
    rounds = PM.train_with_checkpoints(spark, sf_small).collect()
    _, evaluation = PM.prepared_splits(spark, sf_small)
    common = evaluation.groupBy("labels").count().agg(F.max("count") / F.sum("count")).first()[0]
    kept = [r for r in rounds if r.kept]
    assert len(kept) == 1 and kept[0].eval_loss == min(r.eval_loss for r in rounds)
    assert kept[0].eval_accuracy >= common + 0.05
    # Every round goes on from the one before, so the first rounds' loss falls.
    by_step = [r.eval_loss for r in sorted(rounds, key=lambda r: r.step)]
    assert len(by_step) == 6 and by_step[1] < by_step[0]
