"""Declared schemas of every table the library reads.

Scans never infer types: a declared schema keeps dirty values (for example a
label written as text) from changing a column's type between files, and lets
the Parquet reader prune columns before any row is decoded.
"""

from pyspark.sql import types as T

LABELLED_TWEETS = T.StructType(
    [
        T.StructField("tweet_id", T.StringType()),
        T.StructField("safe_text", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("agreement", T.DoubleType()),
    ]
)

CLEANED_TWEETS = T.StructType(
    [
        T.StructField("tweet_id", T.StringType()),
        T.StructField("clean_text", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("agreement", T.DoubleType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

EVAL_LOGITS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("tweet_id", T.StringType()),
        T.StructField("logits", T.ArrayType(T.DoubleType())),
        T.StructField("labels", T.IntegerType()),
    ]
)

TRAIN_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("step", T.LongType()),
        T.StructField("epoch", T.DoubleType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("eval_loss", T.DoubleType()),
        T.StructField("eval_accuracy", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

WORDPIECE_VOCAB = T.StructType(
    [T.StructField("token_id", T.IntegerType()), T.StructField("token", T.StringType())]
)

BPE_BYTES = T.StructType([T.StructField("byte", T.LongType()), T.StructField("symbol", T.StringType())])

BPE_MERGES = T.StructType(
    [T.StructField("rank", T.LongType()), T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]
)

BPE_VOCAB = T.StructType([T.StructField("token_id", T.LongType()), T.StructField("token", T.StringType())])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

SYNONYM_GROUPS = T.StructType(
    [
        T.StructField("variant", T.StringType()),
        T.StructField("canonical", T.StringType()),
        T.StructField("group_name", T.StringType()),
    ]
)

HASHTAG_EXCLUSIONS = T.StructType(
    [T.StructField("tag", T.StringType()), T.StructField("reason", T.StringType())]
)

SCORER_WEIGHTS = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("class_index", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

TABLES = {
    "labelled_tweets": LABELLED_TWEETS,
    "score_requests": SCORE_REQUESTS,
    "eval_logits": EVAL_LOGITS,
    "train_log": TRAIN_LOG,
    "wordpiece_vocab": WORDPIECE_VOCAB,
    "bpe_bytes": BPE_BYTES,
    "bpe_merges": BPE_MERGES,
    "bpe_vocab": BPE_VOCAB,
    "stop_words": STOP_WORDS,
    "synonym_groups": SYNONYM_GROUPS,
    "hashtag_exclusions": HASHTAG_EXCLUSIONS,
    "scorer_weights": SCORER_WEIGHTS,
    "embeddings": EMBEDDINGS,
}
