"""Scoring requests with the fixed linear scorer, and evaluating stored logits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import scoring as SC
from textlens.operators import terms as TM
from textlens.plans.corpus import complete
from textlens.session import scratch_path
from textlens.sources.tables import read_table, shuffles_for, spread_by_key


def scorer(spark: SparkSession, sf_dir: str) -> SC.LinearScorer:
    return SC.LinearScorer(read_table(spark, sf_dir, "scorer_weights"))


def requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return SC.unique_requests(spread_by_key(read_table(spark, sf_dir, "score_requests"), "request_id"))


def score_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Masked text, logits, named probabilities and predicted class per distinct request."""
    scored = SC.score_texts(requests(spark, sf_dir), scorer(spark, sf_dir))
    return scored.select("request_id", "client_id", "masked", "logits", "scores", "predicted")


def token_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Leave-one-token-out change in the predicted class's probability."""
    return SC.token_attribution(requests(spark, sf_dir), scorer(spark, sf_dir))


def client_sentiment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests, scored requests and predicted classes per client."""
    rows = requests(spark, sf_dir).select("request_id", "client_id", "text")
    return SC.client_summary(SC.predict_classes(rows, scorer(spark, sf_dir)))


def scorer_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accuracy of the fixed scorer per label and overall."""
    return SC.scored_label_accuracy(complete(spark, sf_dir), scorer(spark, sf_dir))


def approx_top_hashtags(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """Approximate most frequent hashtags of the requests, minus the exclusion list."""
    return TM.approx_top_hashtags(requests(spark, sf_dir), read_table(spark, sf_dir, "hashtag_exclusions"), k)


def logits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "eval_logits")


USABLE_LOGITS_SQL = """
    WITH d AS (SELECT DISTINCT * FROM eval_logits),
    u AS (SELECT *, logits IS NOT NULL AND len(logits) = 3
                 AND list_bool_and(list_transform(logits, lambda x: x IS NOT NULL AND NOT isnan(x))) AS ok FROM d),
    p AS (SELECT *, CASE WHEN ok THEN list_transform(logits, lambda x: exp(x - list_max(logits))) END AS e FROM u),
    q AS (SELECT *, CASE WHEN ok THEN list_transform(e, lambda x: x / list_sum(e)) END AS probabilities,
                 CASE WHEN ok THEN CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) END AS predicted FROM p)
"""

EVALUATE_PREDICTIONS_SQL = USABLE_LOGITS_SQL + """
    , r AS (SELECT *, ok AND labels IN (0, 1, 2) AS usable FROM q)
    SELECT model_name, count(*) FILTER (WHERE usable) AS rows, count(*) FILTER (WHERE NOT usable OR usable IS NULL) AS skipped,
           avg(CASE WHEN usable THEN CAST(predicted = labels AS DOUBLE) END) AS accuracy,
           avg(CASE WHEN usable THEN -ln(greatest(probabilities[labels + 1], 1e-15)) END) AS cross_entropy
    FROM r GROUP BY model_name
"""


def evaluate_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accuracy and mean cross-entropy of stored logits per model."""
    return SC.evaluate_predictions(logits(spark, sf_dir))


CONFUSION_COUNTS_SQL = USABLE_LOGITS_SQL + """
    SELECT model_name, labels, predicted, count(*) AS rows FROM q
    WHERE ok AND labels IN (0, 1, 2) GROUP BY ALL
"""


def confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usable predictions per (model, true class, predicted class)."""
    return SC.confusion_counts(logits(spark, sf_dir))


LOGIT_PROBABILITIES_SQL = USABLE_LOGITS_SQL + """
    SELECT row_id, model_name, probabilities, predicted,
           CASE WHEN ok THEN MAP {'Negative': probabilities[1], 'Neutral': probabilities[2], 'Positive': probabilities[3]}
           END AS scores
    FROM q
"""


def logit_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Softmax probabilities, predicted class and named scores per distinct output row."""
    return SC.logit_probabilities(logits(spark, sf_dir)).withColumn("predicted", F.col("predicted").cast("int"))


MODEL_AGREEMENT_SQL = USABLE_LOGITS_SQL + """
    , r AS (SELECT tweet_id, labels, predicted FROM q WHERE ok AND labels IN (0, 1, 2)),
    t AS (SELECT tweet_id, count(*) AS models, count(DISTINCT predicted) AS classes, min(labels) AS labels
          FROM r GROUP BY tweet_id HAVING count(*) >= 2 AND min(labels) = max(labels))
    SELECT labels, count(*) AS posts, count(*) FILTER (WHERE classes = 1) AS all_agree,
           count(*) FILTER (WHERE classes = 1) / count(*) AS agreement
    FROM t GROUP BY labels
"""


def model_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per true class, how often all stored models predict the same class for a post."""
    return SC.model_agreement(logits(spark, sf_dir))


REQUEST_LATENESS_SQL = """
    WITH d AS (SELECT DISTINCT * FROM score_requests),
    x AS (SELECT *, (epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0 AS delay FROM d)
    SELECT client_id, count(*) AS requests, count(*) FILTER (WHERE sent_at IS NULL) AS missing_sent_at,
           count(*) FILTER (WHERE delay > 600) AS late, count(*) FILTER (WHERE delay < 0) AS clock_skew,
           max(delay) AS max_delay_seconds
    FROM x GROUP BY client_id
"""


def accuracy_by_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each model's accuracy by how many annotators agreed on the post, to tell model errors from doubtful labels."""
    return SC.accuracy_by_agreement(logits(spark, sf_dir), read_table(spark, sf_dir, "labelled_tweets"))


def topic_sentiment_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sentiment of the scored requests per topic and day, with the negative share of the last seven days."""
    groups = read_table(spark, sf_dir, "synonym_groups").where("group_name is not null and variant <> ''")
    rows = groups.groupBy("group_name").agg(F.collect_set("variant").alias("words")).collect()
    masked = read_table(spark, sf_dir, "score_requests").withColumn("masked", SC.tx.mask_mentions_links(F.col("text")))
    # Topics are looked up before requests are dealt by id: rows that have been through Python would be dealt again.
    marked = SC.mark_topics(masked, {r["group_name"]: r["words"] for r in rows}).select("request_id", "masked", "topics", "day")
    unique = SC.unique_requests(spread_by_key(marked, "request_id"))
    return SC.topic_trend(SC.predict_classes(unique, scorer(spark, sf_dir), "masked"))


def request_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per client: requests, missing send times, arrivals over ten minutes late, clock skew, largest delay."""
    return SC.request_lateness(requests(spark, sf_dir))


def label_noise_candidates(spark: SparkSession, sf_dir: str, min_confidence: float = 0.9) -> DataFrame:
    """Labelled rows the fixed scorer confidently assigns to another class, for review before training."""
    return SC.label_noise_candidates(complete(spark, sf_dir), scorer(spark, sf_dir), min_confidence)


def hashtag_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hashtag of the scored requests, how the requests using it were classified."""
    scored = SC.score_texts(requests(spark, sf_dir), scorer(spark, sf_dir))
    return SC.hashtag_sentiment(scored)


def vocabulary_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, the share of request tokens that never occur in the labelled corpus."""
    corpus_tokens = complete(spark, sf_dir, spread=True).select(
        F.explode_outer(SC.scoring_tokens(SC.tx.mask_mentions_links(F.col("safe_text")))).alias("token")
    ).where(F.col("token").isNotNull())
    return SC.vocabulary_drift(requests(spark, sf_dir), corpus_tokens)


def annotation_queue(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Request texts that nobody has labelled yet, written in order of the scorer's confidence, least sure first."""
    target = output or scratch_path(spark, "annotation-queue")
    rows, posts = requests(spark, sf_dir), read_table(spark, sf_dir, "labelled_tweets")
    with shuffles_for(read_table(spark, sf_dir, "score_requests"), posts):
        queue = SC.annotation_queue(rows, posts, scorer(spark, sf_dir))
        queue.orderBy("confidence", "masked").write.parquet(target)
    return spark.read.parquet(target)
