"""Profile a labelled corpus and write the report tables.

    spark-submit textlens/jobs/profile_corpus.py --input IN --output OUT [--stop-words SW]

Writes OUT/profile, OUT/length_histogram, OUT/length_density and
OUT/term_weights as Parquet.
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from textlens.jobs.common import parser, read_input, read_words, session
from textlens.operators import corpus as C
from textlens.operators import histograms as H
from textlens.operators import terms as TM
from textlens.schemas import LABELLED_TWEETS


def main(argv=None) -> None:
    p = parser("Profile a labelled corpus")
    p.add_argument("--output", required=True)
    p.add_argument("--stop-words", default=None, help="Parquet table of stop words")
    args = p.parse_args(argv)
    spark = session("profile-corpus")
    complete = C.complete_rows(read_input(spark, args.input, args.input_format, LABELLED_TWEETS))
    C.corpus_profile(complete).write.mode("errorifexists").parquet(f"{args.output}/profile")
    lengths = complete.select(F.length("safe_text").alias("len"))
    H.length_histogram(lengths)[0].write.parquet(f"{args.output}/length_histogram")
    H.length_density(lengths).write.parquet(f"{args.output}/length_density")
    TM.term_weights(complete, read_words(spark, args.stop_words)).write.parquet(f"{args.output}/term_weights")


if __name__ == "__main__":
    main(sys.argv[1:])
