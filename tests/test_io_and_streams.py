"""CSV round trips, split folders, submitted jobs and streaming restarts."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from textlens.jobs import clean_corpus
from textlens.operators import scoring as SC
from textlens.operators.cleaning import clean_tweets_effective, clean_tweets_full
from textlens.plans import cleaning, corpus, scoring, splits, streams
from textlens.schemas import CLEANED_TWEETS, LABELLED_TWEETS
from textlens.sources.delimited import read_delimited, read_splits, write_delimited, write_splits
from textlens.streaming import jobs as J

# Made-up rows with every value a CSV writer can lose.
TRICKY = [
    ("a", "  outer spaces  ", 1.0, 0.1 + 0.2),
    ("b", "", 0.0, float("nan")),
    ("c", None, None, 1e-300),
    ("d", 'quote " comma , backslash \\ newline\nand\ttab', -1.0, 2.0 / 3.0),
    ("e", "\\N", -0.0, 1.0),
    ("f", "émoji 😷 “curly”", 2.0, 0.333333),
]


def rows_of(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def test_csv_round_trip_loses_nothing(spark, scratch):
    df = spark.createDataFrame(TRICKY, LABELLED_TWEETS)
    target = "file://" + os.path.join(scratch, "csv")
    write_delimited(df, target)
    assert rows_of(read_delimited(spark, target, LABELLED_TWEETS)) == rows_of(df)


def test_csv_roundtrip_query_equals_input(spark, sf_small):
    assert rows_of(corpus.csv_roundtrip(spark, sf_small)) == rows_of(corpus.corpus(spark, sf_small))


def test_split_folders_and_charsets(spark, scratch):
    df = spark.createDataFrame(
        [("a", "é", 0.0, 1.0, "train"), ("b", "ascii", 1.0, 1.0, "eval")],
        "tweet_id string, clean_text string, label double, agreement double, split string",
    )
    target = os.path.join(scratch, "splits")
    write_splits(df, target)
    assert rows_of(read_splits(spark, target, CLEANED_TWEETS)) == rows_of(df)
    latin = {r["tweet_id"]: r["clean_text"] for r in read_splits(spark, target, CLEANED_TWEETS, charset="ISO-8859-1").collect()}
    assert latin == {"a": "Ã©", "b": "ascii"}
    with pytest.raises(Exception):
        read_splits(spark, os.path.join(scratch, "missing"), CLEANED_TWEETS).collect()


def test_empty_split_still_has_a_folder(spark, scratch):
    df = spark.createDataFrame([("a", "x", 0.0, 1.0, "train")],
                               "tweet_id string, clean_text string, label double, agreement double, split string")
    target = os.path.join(scratch, "one")
    write_splits(df, target)
    back = read_splits(spark, target, CLEANED_TWEETS)
    assert back.where("split = 'eval'").count() == 0 and back.count() == 1


def test_read_splits_query_equals_split(spark, sf_small):
    assert rows_of(splits.read_splits(spark, sf_small)) == rows_of(splits.split_train_eval(spark, sf_small))


def test_clean_job_writes_tsv_and_refuses_existing(spark, sf_small, scratch):
    out = os.path.join(scratch, "clean")
    src = os.path.join(sf_small, "labelled_tweets.parquet")
    clean_corpus.main(["--input", src, "--output", out])
    back = read_delimited(spark, out, CLEANED_TWEETS, sep="\t")
    assert rows_of(back) == rows_of(cleaning.clean_tweets_effective(spark, sf_small))
    with open(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv"))) as fh:
        assert fh.readline().rstrip("\n").split("\t") == ["tweet_id", "clean_text", "label", "agreement"]
    with pytest.raises(Exception):
        clean_corpus.main(["--input", src, "--output", out])


def _write_parts(frame: pd.DataFrame, folder: str, parts: list[slice], prefix: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        frame.iloc[part].to_parquet(os.path.join(folder, f"{prefix}-{i:03d}.parquet"), index=False)


def test_clean_stream_survives_restart(spark, sf_small, scratch):
    raw = pd.read_parquet(os.path.join(sf_small, "labelled_tweets.parquet"))
    src, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    n = len(raw)
    _write_parts(raw, src, [slice(0, n // 3), slice(n // 3, n // 2)], "a")
    J.clean_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    _write_parts(raw, src, [slice(n // 2, 3 * n // 4), slice(3 * n // 4, n)], "b")
    J.clean_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    J.clean_stream(spark, src, out, ckpt)
    got = read_delimited(spark, out, CLEANED_TWEETS, sep="\t")
    assert rows_of(got) == rows_of(cleaning.clean_tweets_effective(spark, sf_small))


def test_clean_full_stream_matches_batch(spark, sf_small, scratch):
    raw = pd.read_parquet(os.path.join(sf_small, "labelled_tweets.parquet"))
    src, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    n = len(raw)
    words = cleaning.stop_words(spark, sf_small)
    _write_parts(raw, src, [slice(0, n // 2)], "a")
    J.clean_full_stream(spark, src, out, ckpt, words)
    _write_parts(raw, src, [slice(n // 2, n)], "b")
    J.clean_full_stream(spark, src, out, ckpt, words)
    assert rows_of(spark.read.parquet(out)) == rows_of(clean_tweets_full(corpus.corpus(spark, sf_small), words))


@pytest.fixture()
def foldered(sf_tiny, scratch):
    """The smallest tables, those that streams read being folders of several files."""
    for name in ("stop_words.parquet", "scorer_weights.parquet"):
        os.symlink(os.path.join(sf_tiny, name), os.path.join(scratch, name))
    for name in ("labelled_tweets.parquet", "score_requests.parquet"):
        rows = pd.read_parquet(os.path.join(sf_tiny, name))
        _write_parts(rows, os.path.join(scratch, name), [slice(0, len(rows) // 3), slice(len(rows) // 3, len(rows))], "part")
    return scratch


def test_clean_streams_read_tables_of_several_files(spark, sf_tiny, foldered):
    for folder in (sf_tiny, foldered):
        assert rows_of(streams.clean_tweets_stream(spark, folder)) == rows_of(cleaning.clean_tweets_effective(spark, sf_tiny))
        assert rows_of(streams.clean_full_stream(spark, folder)) == rows_of(cleaning.clean_tweets_full(spark, sf_tiny))


def test_hourly_stream_reads_a_table_of_several_files(spark, sf_tiny, foldered):
    got = rows_of(streams.hourly_sentiment_stream(spark, foldered))
    assert got and got == rows_of(streams.hourly_sentiment_stream(spark, sf_tiny))


def test_score_stream_reads_a_table_of_several_files(spark, sf_tiny, foldered):
    columns = ["request_id", "client_id", "masked", "predicted"]
    got = streams.score_requests_stream(spark, foldered).select(columns)
    assert rows_of(got) == rows_of(scoring.score_sentiment(spark, sf_tiny).select(columns))


def test_score_stream_once_per_request_across_batches_and_restarts(spark, sf_small, scratch):
    reqs = pd.read_parquet(os.path.join(sf_small, "score_requests.parquet"))
    src, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    # Redeliver the first 50 requests again in a later file.
    first = reqs.iloc[: len(reqs) // 2]
    second = pd.concat([reqs.iloc[len(reqs) // 2:], reqs.iloc[:50]])
    os.makedirs(src)
    first.to_parquet(os.path.join(src, "p-000.parquet"), index=False)
    # Made up: between the runs the weight table grows by many terms that no text holds.
    weights = scoring.read_table(spark, sf_small, "scorer_weights")
    more = spark.range(20_000).selectExpr("concat('unseen ', id) term", "0 class_index", "9.0D weight")
    sc, grown = SC.LinearScorer(weights), SC.LinearScorer(weights.select("term", "class_index", "weight").union(more))
    J.score_stream(spark, src, out, ckpt, sc)
    second.to_parquet(os.path.join(src, "p-001.parquet"), index=False)
    J.score_stream(spark, src, out, ckpt, grown)
    got = J.read_scored(spark, out)
    assert got.count() == got.select("request_id").distinct().count() == reqs.request_id.nunique()
    batch = scoring.score_sentiment(spark, sf_small).select("request_id", "predicted", "masked")
    diff = got.select("request_id", "predicted", "masked").exceptAll(batch)
    assert diff.count() == 0


def test_first_arrival_weeks_late_is_scored_once(spark, sf_small, scratch):
    reqs = pd.read_parquet(os.path.join(sf_small, "score_requests.parquet")).drop_duplicates("request_id")
    oldest_first = reqs.sort_values("received_at")
    late, others = oldest_first.iloc[:20], oldest_first.iloc[20:]
    assert others.received_at.max() - late.received_at.max() > pd.Timedelta(days=10)
    src, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    scorer = scoring.scorer(spark, sf_small)
    # The old requests come after all others, then once more together with some of the others.
    for i, part in enumerate([others, late, pd.concat([late, others.iloc[:100]])]):
        _write_parts(part, src, [slice(0, len(part))], f"p{i}")
        J.score_stream(spark, src, out, ckpt, scorer)
    got = sorted(r.request_id for r in J.read_scored(spark, out).select("request_id").collect())
    assert got == sorted(reqs.request_id)


def test_replayed_batch_finds_the_same_first_arrivals(spark, scratch):
    seen = J.SeenRequests(os.path.join(scratch, "seen"))
    # Made up: requests 2 and 3 come again in the second batch, one without a time of arrival.
    batches = [[(1, "2026-03-01 10:00:00"), (2, None), (3, "2026-03-02 00:00:00")],
               [(2, None), (3, "2026-03-02 00:00:00"), (4, "2026-03-01 10:00:00"), (4, "2026-03-01 10:00:00")]]
    frames = [spark.createDataFrame(b, "request_id long, at string").selectExpr("request_id", "timestamp(at) received_at") for b in batches]
    for batch_id, expected in [(0, [1, 2, 3]), (1, [4]), (1, [4])]:
        got = seen.first_arrivals(frames[batch_id], batch_id).collect()
        assert sorted(r.request_id for r in got) == expected


def test_hourly_stream_counts_each_request_once(spark, sf_small, scratch):
    reqs = pd.read_parquet(os.path.join(sf_small, "score_requests.parquet"))
    src, out, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "ckpt"))
    os.makedirs(src)
    reqs.iloc[: len(reqs) // 2].to_parquet(os.path.join(src, "p-000.parquet"), index=False)
    # Made up: between the runs the weight table grows by many terms that no text holds.
    weights = scoring.read_table(spark, sf_small, "scorer_weights")
    more = spark.range(20_000).selectExpr("concat('unseen ', id) term", "0 class_index", "9.0D weight")
    sc, grown = SC.LinearScorer(weights), SC.LinearScorer(weights.select("term", "class_index", "weight").union(more))
    J.hourly_sentiment_stream(spark, src, out, ckpt, sc)
    pd.concat([reqs.iloc[len(reqs) // 2:], reqs.iloc[:30]]).to_parquet(os.path.join(src, "p-001.parquet"), index=False)
    J.hourly_sentiment_stream(spark, src, out, ckpt, grown)
    got = J.read_hourly(spark, out)
    scored = scoring.score_sentiment(spark, sf_small).join(
        scoring.requests(spark, sf_small).select("request_id", "sent_at", "received_at", "text"), "request_id")
    hour = F.date_trunc("hour", F.coalesce("sent_at", "received_at"))
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    want = scored.groupBy(hour.alias("hour")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("text").isNotNull()).alias("scored"),
        F.count_if(F.col("predicted") == 0).alias("negative"), F.count_if(F.col("predicted") == 1).alias("neutral"),
        F.count_if(F.col("predicted") == 2).alias("positive"))
    assert rows_of(got) == rows_of(want.select(*got.columns))


def test_effective_cleaning_plan_has_no_python_and_no_exchange(spark, sf_small):
    df = clean_tweets_effective(corpus.corpus(spark, sf_small))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
    full = clean_tweets_full(corpus.corpus(spark, sf_small), ["the", "a"])
    plan = full._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_validate_job_routes_every_row_once(spark, sf_small, scratch):
    from textlens.jobs import validate_corpus
    kept, quarantine = os.path.join(scratch, "kept"), os.path.join(scratch, "q")
    validate_corpus.main(["--input", os.path.join(sf_small, "labelled_tweets.parquet"),
                          "--kept", kept, "--quarantine", quarantine])
    k, q = spark.read.parquet(kept), spark.read.parquet(quarantine)
    checked = corpus.validate_tweets(spark, sf_small)
    assert k.count() + q.count() == corpus.corpus(spark, sf_small).count()
    assert rows_of(k) == rows_of(checked.where("reason IS NULL").drop("reason"))
    assert rows_of(q) == rows_of(checked.where("reason IS NOT NULL"))


def test_encode_job_writes_model_inputs(spark, sf_tiny, scratch):
    from textlens.jobs import encode_corpus
    out = os.path.join(scratch, "enc")
    encode_corpus.main(["--input", os.path.join(sf_tiny, "labelled_tweets.parquet"),
                        "--vocab", os.path.join(sf_tiny, "wordpiece_vocab.parquet"), "--output", out])
    back = spark.read.parquet(out)
    assert set(back.columns) == {"tweet_id", "input_ids", "attention_mask", "token_type_ids", "labels",
                                 "position", "split"}
    assert back.where(F.size("input_ids") != 512).count() == 0
    assert back.count() == splits.split_train_eval(spark, sf_tiny).count()


def test_from_pandas_and_export(spark):
    from textlens.sources.frames import export_result, from_pandas
    frame = pd.DataFrame({"tweet_id": ["a", "b"], "safe_text": ["x", float("nan")], "label": [1.0, float("nan")],
                          "agreement": [1.0, 0.5]})
    df = from_pandas(spark, frame, LABELLED_TWEETS)
    rows = df.orderBy("tweet_id").collect()
    assert rows[1]["safe_text"] is None and rows[1]["label"] is None
    assert len(export_result(df.groupBy("tweet_id").count())) == 2
    with pytest.raises(ValueError):
        export_result(df, limit=1)


def test_inferred_read(spark, scratch):
    target = os.path.join(scratch, "inferred")
    write_delimited(spark.createDataFrame([(1, 2.5, "t")], "i int, d double, s string"), target)
    inferred = read_delimited(spark, target, None)
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "double", "string"]


def test_stream_job_once(spark, sf_small, scratch):
    from textlens.jobs import stream
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    raw = pd.read_parquet(os.path.join(sf_small, "labelled_tweets.parquet"))
    raw.to_parquet(os.path.join(src, "part-0.parquet"), index=False)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    stream.main(["clean", "--source", src, "--output", out, "--checkpoint", ckpt, "--once"])
    assert rows_of(read_delimited(spark, out, CLEANED_TWEETS, sep="\t")) == rows_of(
        cleaning.clean_tweets_effective(spark, sf_small))


def test_profile_split_and_score_jobs(spark, sf_tiny, scratch):
    from textlens.jobs import profile_corpus, score_requests, split_corpus
    src = os.path.join(sf_tiny, "labelled_tweets.parquet")
    out = os.path.join(scratch, "profile")
    profile_corpus.main(["--input", src, "--output", out, "--stop-words", os.path.join(sf_tiny, "stop_words.parquet")])
    assert rows_of(spark.read.parquet(f"{out}/profile")) == rows_of(corpus.corpus_profile(spark, sf_tiny))
    assert spark.read.parquet(f"{out}/length_density").count() == 200
    assert spark.read.parquet(f"{out}/term_weights").count() == cleaning.term_weights(spark, sf_tiny).count()
    assert spark.read.parquet(f"{out}/length_histogram").count() == corpus.length_histogram(spark, sf_tiny).count()
    split_out = os.path.join(scratch, "splits")
    split_corpus.main(["--input", src, "--output", split_out])
    assert rows_of(read_splits(spark, split_out, CLEANED_TWEETS)) == rows_of(splits.split_train_eval(spark, sf_tiny))
    scored = os.path.join(scratch, "scored")
    score_requests.main(["--input", os.path.join(sf_tiny, "score_requests.parquet"), "--output", scored,
                         "--weights", os.path.join(sf_tiny, "scorer_weights.parquet")])
    want = scoring.score_sentiment(spark, sf_tiny).select("request_id", "predicted", "masked")
    assert rows_of(spark.read.parquet(scored).select("request_id", "predicted", "masked")) == rows_of(want)
