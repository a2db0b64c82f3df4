"""Split the effectively cleaned corpus 80/20 within each label and save one CSV folder per split.

    spark-submit textlens/jobs/split_corpus.py --input IN --output OUT [--seed 42]
"""

from __future__ import annotations

import sys

from textlens.jobs.common import parser, read_input, session
from textlens.operators.cleaning import clean_tweets_effective
from textlens.operators.ordering import stratified_split
from textlens.schemas import LABELLED_TWEETS
from textlens.sources.delimited import write_splits


def main(argv=None) -> None:
    p = parser("Stratified train/eval split")
    p.add_argument("--output", required=True)
    p.add_argument("--seed", type=int, default=42)
    args = p.parse_args(argv)
    spark = session("split-corpus")
    cleaned = clean_tweets_effective(read_input(spark, args.input, args.input_format, LABELLED_TWEETS))
    write_splits(stratified_split(cleaned, args.seed), args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
