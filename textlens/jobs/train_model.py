"""Fit the sentiment classifier on the train split and save it with its text preparation.

    spark-submit textlens/jobs/train_model.py --input IN --model MODEL --output OUT

IN is the raw corpus. The job cleans and splits it, fits on train rows only,
saves the model to MODEL, writes eval predictions to OUT/predictions and
accuracy and mean cross-entropy to OUT/metrics. If MODEL already holds a
completely saved model fitted on the same rows with the same settings (a run
stopped after saving), it is loaded rather than fitted again.
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from textlens.jobs.common import parser, read_input, session
from textlens.operators import models as M
from textlens.operators.cleaning import clean_tweets_effective
from textlens.operators.ordering import stratified_split
from textlens.schemas import LABELLED_TWEETS


def main(argv=None) -> None:
    p = parser("Train the sentiment classifier")
    p.add_argument("--model", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--features", default="hashed", choices=["hashed", "counted"])
    p.add_argument("--weight-by-agreement", action="store_true")
    args = p.parse_args(argv)
    spark = session("train-model")
    split_path = f"{args.output}/split"
    cleaned = clean_tweets_effective(read_input(spark, args.input, args.input_format, LABELLED_TWEETS))
    stratified_split(cleaned).write.mode("overwrite").parquet(split_path)
    rows = M.training_rows(spark.read.parquet(split_path))
    train, evaluation = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "eval")
    settings = M.ModelSettings(features=args.features,
                               weight_col="agreement" if args.weight_by_agreement else None)
    model = M.load_or_fit(train, settings, args.model)
    predictions = M.predict(model, evaluation, ["tweet_id", "labels"])
    predictions.write.mode("overwrite").parquet(f"{args.output}/predictions")
    M.metrics(spark.read.parquet(f"{args.output}/predictions")).write.mode("overwrite").parquet(f"{args.output}/metrics")


if __name__ == "__main__":
    main(sys.argv[1:])
