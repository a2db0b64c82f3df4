"""Split, encode and write the model-ready training table.

    spark-submit textlens/jobs/encode_corpus.py --input IN --vocab VOCAB --output OUT [--max-len 512]

IN is the raw corpus and VOCAB the WordPiece vocabulary table (token_id,
token). OUT receives tweet_id, split, input_ids, attention_mask,
token_type_ids, labels and position, partitioned by split; text, raw label
and agreement are not part of the model input.
"""

from __future__ import annotations

import sys

from textlens.functions.wordpiece import Vocabulary
from textlens.jobs.common import parser, read_input, session
from textlens.operators.cleaning import clean_tweets_effective
from textlens.operators.encoding import training_table
from textlens.operators.ordering import stratified_split
from textlens.schemas import LABELLED_TWEETS, WORDPIECE_VOCAB


def main(argv=None) -> None:
    p = parser("Encode the training table")
    p.add_argument("--vocab", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--max-len", type=int, default=512)
    p.add_argument("--seed", type=int, default=10)
    args = p.parse_args(argv)
    spark = session("encode-corpus")
    cleaned = clean_tweets_effective(read_input(spark, args.input, args.input_format, LABELLED_TWEETS))
    vocab = Vocabulary(spark.read.schema(WORDPIECE_VOCAB).parquet(args.vocab))
    split = stratified_split(cleaned, expand=False)
    table = training_table(split, vocab, args.max_len, args.seed, copies_col="copies")
    table.write.mode("errorifexists").partitionBy("split").parquet(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
