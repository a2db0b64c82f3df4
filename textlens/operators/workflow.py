"""The whole sentiment workflow as one job: profile, clean, split, train, evaluate, score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.operators import models as M
from textlens.operators.cleaning import clean_tweets_effective
from textlens.operators.corpus import complete_rows, corpus_profile
from textlens.operators.ordering import stratified_split
from textlens.operators.scoring import unique_requests
from textlens.sources.tables import content_key, spread_rows
from textlens.steps import Steps


def run_workflow(steps: Steps, raw: DataFrame, requests: DataFrame,
                 settings: M.ModelSettings | None = None) -> dict[str, DataFrame]:
    """Run all steps that aren't done yet and return the written tables by name.

    ``raw`` is the labelled corpus, ``requests`` the texts to score. The tables
    are ``profile``, ``cleaned``, ``train`` and ``eval``, ``predictions`` (the
    eval rows classified by the trained model), ``metrics`` (its accuracy and
    mean cross-entropy) and ``scores`` (every request once). A changed corpus runs everything
    again, changed requests only the scoring.
    """
    settings = settings or M.ModelSettings()
    corpus_key, request_key = content_key(raw), content_key(requests)
    profile = steps.table("profile", lambda: corpus_profile(complete_rows(raw)), corpus_key)
    cleaned = steps.table("cleaned", lambda: clean_tweets_effective(raw), corpus_key)
    split = steps.table("split", lambda: stratified_split(steps.read(cleaned)), cleaned)
    rows = steps.read(split)
    sides = {side: rows.where(F.col("split") == side) for side in ("train", "eval")}

    def prepared(side: str) -> DataFrame:
        return spread_rows(M.training_rows(rows)).where(F.col("split") == side)

    model = steps.run("model", lambda path: M.save(M.fit(prepared("train"), settings), path), split, repr(settings))
    predictions = steps.table(
        "predictions", lambda: M.predict(M.load(model.path), prepared("eval"), ["tweet_id", "labels"]), model)
    metrics = steps.table("metrics", lambda: M.metrics(steps.read(predictions)), predictions)
    scores = steps.table(
        "scores", lambda: M.score_texts(M.load(model.path), unique_requests(requests), ["request_id", "client_id"]),
        model, request_key)
    written = {"profile": profile, "cleaned": cleaned, "predictions": predictions, "metrics": metrics, "scores": scores}
    return {**{name: steps.read(output) for name, output in written.items()}, **sides}
