"""Word importance for the trained classifier against scoring each shortened text."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators import models as M
from textlens.operators import scoring as SC
from textlens.plans import models as PM
from textlens.sources.tables import read_table


@pytest.mark.parametrize("features", ["hashed", "counted"])
def test_equals_scoring_without_the_word(spark, sf_tiny, features):
    train, _ = PM.prepared_splits(spark, sf_tiny)
    model = M.fit(train, M.ModelSettings(features=features, max_iter=8))
    requests = SC.unique_requests(read_table(spark, sf_tiny, "score_requests")).where("length(text) < 300")
    masked = requests.select("request_id", tx.mask_mentions_links(F.col("text")).alias("text"))
    words = masked.select(F.explode(SC.scoring_tokens(F.col("text"))).alias("term")).distinct()
    found = SC.token_attribution(requests, M.TermShares(model, words)).collect()

    texts = {r.request_id: r.text for r in masked.collect()}
    assert len(found) == sum(len(re.findall(r"\S+", t or "")) for t in texts.values())
    chosen = random.Random(6).sample(found, 400)
    pairs = []
    for i, r in enumerate(chosen):
        word = list(re.finditer(r"\S+", texts[r.request_id]))[r.position]
        assert word[0].lower() == r.token
        pairs += [(i, 0, texts[r.request_id]), (i, 1, texts[r.request_id][: word.start()] + texts[r.request_id][word.end() :])]
    scored = M.predict(model, spark.createDataFrame(pairs, "i int, without int, text string"), ["i", "without"])
    by_key = {(r.i, r.without): r for r in scored.collect()}
    for i, r in enumerate(chosen):
        whole, shorter = by_key[i, 0], by_key[i, 1]
        assert r.attribution == pytest.approx(whole.probability[whole.predicted] - shorter.probability[whole.predicted], abs=1e-9)
