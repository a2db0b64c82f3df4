"""Check every raw row and route it to the kept table or to a quarantine with its reason.

    spark-submit textlens/jobs/validate_corpus.py --input IN --kept KEPT --quarantine Q

Each row is checked once; valid rows go to KEPT (the four corpus columns) and
failing rows to Q (the four columns plus the first failed check), both as
Parquet. The two outputs together hold every input row exactly once.
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from textlens.jobs.common import parser, read_input, session
from textlens.operators.corpus import CORPUS_COLUMNS, validation_reason
from textlens.schemas import LABELLED_TWEETS


def route(checked, kept: str, quarantine: str) -> None:
    """Write valid rows and failing rows.

    The checks are cheap and deterministic, so each output scans the input
    again rather than writing the whole checked table an extra time.
    """
    checked.where(F.col("reason").isNull()).select(*CORPUS_COLUMNS).write.mode("errorifexists").parquet(kept)
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine)


def main(argv=None) -> None:
    p = parser("Validate a labelled corpus")
    p.add_argument("--kept", required=True)
    p.add_argument("--quarantine", required=True)
    args = p.parse_args(argv)
    spark = session("validate-corpus")
    checked = validation_reason(read_input(spark, args.input, args.input_format, LABELLED_TWEETS))
    route(checked, args.kept, args.quarantine)


if __name__ == "__main__":
    main(sys.argv[1:])
