"""Clean a labelled corpus and write it as a tab-separated folder with a header.

    spark-submit textlens/jobs/clean_corpus.py --input IN --output OUT [--chain effective|full --stop-words SW]

Fails if OUT exists. Reading OUT back with the cleaned schema gives the same
rows, spaces, quotes, tabs, newlines and empty strings included.
"""

from __future__ import annotations

import sys

from textlens.jobs.common import parser, read_input, read_words, session
from textlens.operators.cleaning import clean_tweets_effective, clean_tweets_full
from textlens.schemas import LABELLED_TWEETS
from textlens.sources.delimited import write_delimited


def main(argv=None) -> None:
    p = parser("Clean a labelled corpus")
    p.add_argument("--output", required=True)
    p.add_argument("--chain", default="effective", choices=["effective", "full"])
    p.add_argument("--stop-words", default=None)
    args = p.parse_args(argv)
    spark = session("clean-corpus")
    raw = read_input(spark, args.input, args.input_format, LABELLED_TWEETS)
    if args.chain == "effective":
        cleaned = clean_tweets_effective(raw)
    else:
        cleaned = clean_tweets_full(raw, read_words(spark, args.stop_words))
    write_delimited(cleaned, args.output, sep="\t")


if __name__ == "__main__":
    main(sys.argv[1:])
