"""Scoring with a fixed linear model, and evaluation of model outputs.

The fixed scorer is a table of (term, class, weight). Whatever its size, token
occurrences are joined to the weights on the term and summed back per text;
Spark broadcasts a small weight table by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions import scores as S
from textlens.functions import text as tx
from textlens.functions.phrases import fold, mentions_udf
from textlens.session import materialize

BIAS_TERM = "[BIAS]"
N_CLASSES = 3


def weight_vectors(weights: DataFrame) -> DataFrame:
    """One row per term with its weights for classes 0, 1 and 2 (absent weights are 0)."""
    return weights.dropDuplicates(["term", "class_index"]).groupBy("term").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("class_index") == c, F.col("weight"))), F.lit(0.0))
                  for c in range(N_CLASSES)]).alias("w")
    )


class LinearScorer:
    """Bag-of-tokens linear scorer: logits = bias + sum of token weights."""

    def __init__(self, weights: DataFrame):
        self.vectors = weight_vectors(weights)
        bias = self.vectors.where(F.col("term") == BIAS_TERM).select("w").first()
        self.bias = [float(x) for x in bias["w"]] if bias else [0.0] * N_CLASSES

    def term_weights(self) -> DataFrame:
        """(term, __w0, __w1, __w2) without the bias row."""
        return self.vectors.where(F.col("term") != BIAS_TERM).select(
            "term", *[F.col("w")[c].alias(f"__w{c}") for c in range(N_CLASSES)]
        )


def scoring_tokens(masked: Column) -> Column:
    """Lower-cased whitespace tokens of the masked text, every occurrence kept."""
    return tx.split_tokens(F.lower(masked))


def softmax3(l0: Column, l1: Column, l2: Column) -> tuple[Column, Column, Column]:
    """Softmax of three scalar logits, as plain arithmetic (code-generated, no array lambdas)."""
    m = F.greatest(l0, l1, l2)
    e0, e1, e2 = F.exp(l0 - m), F.exp(l1 - m), F.exp(l2 - m)
    total = e0 + e1 + e2
    return e0 / total, e1 / total, e2 / total


def argmax3(a: Column, b: Column, c: Column) -> Column:
    """Index of the largest of three values, the first on ties."""
    return F.when((a >= b) & (a >= c), F.lit(0)).when(b >= c, F.lit(1)).otherwise(F.lit(2))


_INTERNAL = {f"__{k}{c}" for k in "lp" for c in range(N_CLASSES)}


def _with_outputs(df: DataFrame, text_col: str) -> DataFrame:
    """From scalar logits __l0..__l2: logits, scores and predicted, NULL for NULL text."""
    p0, p1, p2 = softmax3(F.col("__l0"), F.col("__l1"), F.col("__l2"))
    has = F.col(text_col).isNotNull()
    out = df.withColumn("__p0", p0).withColumn("__p1", p1).withColumn("__p2", p2)
    return out.select(
        *[c for c in df.columns if c not in _INTERNAL],
        F.when(has, F.array("__l0", "__l1", "__l2")).alias("logits"),
        F.when(has, S.named_scores(F.array("__p0", "__p1", "__p2"))).alias("scores"),
        F.when(has, argmax3(F.col("__p0"), F.col("__p1"), F.col("__p2"))).alias("predicted"),
    )


def score_texts(df: DataFrame, scorer: LinearScorer, text_col: str = "text", key: str = "request_id") -> DataFrame:
    """Add masked, logits, scores and predicted; NULL text gives NULL for all four.

    ``key`` identifies a row. Token weights are summed by key alone, in hash maps
    of a few numbers for each text, and the sums are joined to the rows. Texts and
    other columns are never sorted or copied along with their tokens. Input
    already partitioned by its key (after de-duplication) is joined where it is.
    """
    masked = tx.mask_mentions_links(F.col(text_col))
    tokens = df.select(key, F.explode_outer(scoring_tokens(masked)).alias("term"))
    sums = tokens.join(scorer.term_weights(), "term").groupBy(key).agg(
        *[F.sum(f"__w{c}").alias(f"__s{c}") for c in range(N_CLASSES)])
    # Keys are joined by equality, which keeps their partitioning; the row without a key takes the sums without one.
    no_key = F.col(key).isNull()
    rows = df.where(~no_key).join(sums, key, "left").unionByName(
        df.where(no_key).join(sums.where(no_key).drop(key), how="left"))
    logits = [(F.lit(b) + F.coalesce(f"__s{c}", F.lit(0.0))).alias(f"__l{c}") for c, b in enumerate(scorer.bias)]
    return _with_outputs(rows.select(*df.columns, masked.alias("masked"), *logits), text_col)


def predict_classes(df: DataFrame, scorer: LinearScorer, text_col: str = "text", key: str = "request_id") -> DataFrame:
    """The columns of ``df`` without its text, and ``predicted`` as in :func:`score_texts`.

    Each token carries the other columns, which should be short. So rows are read
    and shuffled once, and their sums aren't joined back to them.
    """
    others = [c for c in df.columns if c not in (key, text_col)]
    tokens = df.select(key, *others, F.col(text_col).isNotNull().alias("__has"),
                       F.explode_outer(scoring_tokens(tx.mask_mentions_links(F.col(text_col)))).alias("term"))
    logits = [F.lit(b) + F.coalesce(F.sum(f"__w{c}"), F.lit(0.0)) for c, b in enumerate(scorer.bias)]
    summed = tokens.join(scorer.term_weights(), "term", "left").groupBy(key, *others, "__has").agg(
        *[x.alias(f"__l{c}") for c, x in enumerate(logits)])
    predicted = argmax3(*softmax3(F.col("__l0"), F.col("__l1"), F.col("__l2")))
    return summed.select(key, *others, F.when(F.col("__has"), predicted).alias("predicted"))


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; redelivered rows are exact copies, so any one is kept."""
    return requests.dropDuplicates(["request_id"])


def token_attribution(requests: DataFrame, scorer: LinearScorer) -> DataFrame:
    """Per token occurrence: the drop in the predicted class's probability when that token is left out.

    Token occurrences are joined to the term weights; a window over each
    request (already clustered by request_id after de-duplication) sums the
    logits, and the leave-one-out probabilities are scalar arithmetic.
    """
    base = requests.where(F.col("text").isNotNull()).select(
        "request_id", scoring_tokens(tx.mask_mentions_links(F.col("text"))).alias("tokens")
    )
    occurrences = base.select("request_id", F.posexplode_outer("tokens").alias("position", "token")).where(
        F.col("position").isNotNull()
    )
    weights = scorer.term_weights().withColumnRenamed("term", "token")
    occ = occurrences.join(weights, "token", "left").select(
        "request_id", "position", "token", *[F.coalesce(F.col(f"__w{c}"), F.lit(0.0)).alias(f"__w{c}") for c in range(N_CLASSES)]
    )
    per_request = Window.partitionBy("request_id")
    occ = occ.select("*", *[(F.lit(b) + F.sum(f"__w{c}").over(per_request)).alias(f"__l{c}")
                            for c, b in enumerate(scorer.bias)])
    l0, l1, l2 = (F.col(f"__l{c}") for c in range(N_CLASSES))
    w0, w1, w2 = (F.col(f"__w{c}") for c in range(N_CLASSES))
    p0, p1, p2 = softmax3(l0, l1, l2)
    q0, q1, q2 = softmax3(l0 - w0, l1 - w1, l2 - w2)
    occ = occ.withColumn("__c", argmax3(p0, p1, p2))
    c = F.col("__c")
    attribution = (F.when(c == 0, p0 - q0).when(c == 1, p1 - q1).otherwise(p2 - q2))
    return occ.select("request_id", F.col("position").cast("int").alias("position"), "token",
                      attribution.alias("attribution"))


def _score_distinct(rows: DataFrame, scorer: LinearScorer) -> DataFrame:
    """Score rows without an id column; they are written once so that a generated id stays fixed."""
    keyed = materialize(rows).withColumn("__row_id", F.monotonically_increasing_id())
    return score_texts(keyed, scorer, key="__row_id").drop("__row_id")


def annotation_queue(requests: DataFrame, labelled: DataFrame, scorer: LinearScorer) -> DataFrame:
    """Masked request texts that no labelled row has, with their requests and the scorer's confidence.

    Equal texts are counted first and scored once. Texts of white space only are left out.
    """
    known = labelled.where(F.col("label").isNotNull() & ~F.isnan("label")).select(
        tx.mask_mentions_links(F.col("safe_text")).alias("text")).distinct()
    texts = requests.select(tx.mask_mentions_links(F.col("text")).alias("text")).where(F.col("text").rlike(r"(?U)\S"))
    counted = texts.groupBy("text").agg(F.count(F.lit(1)).alias("requests"))
    scored = _score_distinct(counted.join(known, "text", "left_anti"), scorer)
    return scored.select(F.col("text").alias("masked"), "requests", F.array_max(F.map_values("scores")).alias("confidence"))


def label_noise_candidates(complete: DataFrame, scorer: LinearScorer, min_confidence: float = 0.9) -> DataFrame:
    """Labelled rows the fixed scorer assigns to another class with at least ``min_confidence``.

    Identical (id, text, label) rows are scored once and reported with their
    number of copies.
    """
    rows = complete.groupBy("tweet_id", F.col("safe_text").alias("text"), "label").agg(
        F.count(F.lit(1)).alias("copies"))
    scored = _score_distinct(rows, scorer)
    truth = S.encode_label(F.col("label"))
    confidence = F.element_at(F.map_values("scores"), F.col("predicted") + 1)
    return scored.select(
        "tweet_id", "label", truth.alias("labels"), "predicted", confidence.alias("confidence"),
        "copies", F.col("text").alias("safe_text"),
    ).where((F.col("predicted") != F.col("labels")) & (F.col("confidence") >= min_confidence))


def scored_label_accuracy(complete: DataFrame, scorer: LinearScorer) -> DataFrame:
    """Accuracy of the scorer per label, plus an all-rows row with label NULL."""
    pairs = complete.groupBy("label", F.col("safe_text").alias("text")).agg(F.count(F.lit(1)).alias("__n"))
    scored = _score_distinct(pairs, scorer)
    truth = S.encode_label(F.col("label"))
    marked = scored.select("label", "__n", (F.col("predicted") == truth).alias("ok"))
    labels = materialize(marked.groupBy("label").agg(
        F.sum("__n").alias("rows"), F.sum(F.when(F.col("ok"), F.col("__n")).otherwise(0)).alias("correct")))
    total = labels.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "correct")])
    return (
        labels.unionByName(total, allowMissingColumns=True)
        .withColumn("accuracy", F.try_divide("correct", "rows"))
    )


def client_summary(scored: DataFrame) -> DataFrame:
    """Per client: requests, scored requests and predictions per class."""
    p = F.col("predicted")
    return scored.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(p.isNotNull()).alias("scored"),
        F.count_if(p == 0).alias("negative"),
        F.count_if(p == 1).alias("neutral"),
        F.count_if(p == 2).alias("positive"),
    ).withColumn("negative_share", F.when(F.col("scored") > 0, F.col("negative") / F.col("scored")))


# --- evaluation of stored model outputs -------------------------------------

def logit_probabilities(logits: DataFrame) -> DataFrame:
    """Per distinct row_id: softmax probabilities, predicted class and named scores."""
    rows = logits.dropDuplicates(["row_id"]).withColumn("__ok", S.usable_logits(F.col("logits")))
    rows = rows.withColumn("probabilities", F.when(F.col("__ok"), S.softmax(F.col("logits"))))
    return rows.select(
        "row_id", "model_name", "probabilities",
        F.when(F.col("__ok"), S.argmax(F.col("logits"))).alias("predicted"),
        F.when(F.col("__ok"), S.named_scores(F.col("probabilities"))).alias("scores"),
    )


def usable_predictions(logits: DataFrame) -> DataFrame:
    """Distinct rows flagged usable (three finite logits, label 0-2), with predicted class and loss."""
    rows = logits.dropDuplicates(["row_id"])
    ok = S.usable_logits(F.col("logits")) & F.col("labels").isin(0, 1, 2)
    rows = rows.withColumn("usable", F.coalesce(ok, F.lit(False)))
    rows = rows.withColumn("__p", F.when(F.col("usable"), S.softmax(F.col("logits"))))
    return rows.select(
        "model_name", "labels", "usable",
        F.when(F.col("usable"), S.argmax(F.col("logits"))).alias("predicted"),
        F.when(F.col("usable"), S.true_class_log_loss(F.col("__p"), F.col("labels"))).alias("loss"),
    )


def evaluate_predictions(logits: DataFrame) -> DataFrame:
    rows = usable_predictions(logits)
    u = F.col("usable")
    return rows.groupBy("model_name").agg(
        F.count_if(u).alias("rows"),
        F.count_if(~u).alias("skipped"),
        F.avg(F.when(u, (F.col("predicted") == F.col("labels")).cast("double"))).alias("accuracy"),
        F.avg(F.when(u, F.col("loss"))).alias("cross_entropy"),
    )


def confusion_counts(logits: DataFrame) -> DataFrame:
    rows = usable_predictions(logits).where("usable")
    return rows.groupBy("model_name", "labels", "predicted").agg(F.count(F.lit(1)).alias("rows"))


def accuracy_by_agreement(logits: DataFrame, posts: DataFrame) -> DataFrame:
    """Per model and number of annotators who agreed on the post: usable rows, correct ones and their share.

    ``agreement`` is a third for each annotator. Posts without one clear number
    get NULL. Model outputs are summed per post before the join.
    """
    per_post = usable_predictions_by_post(logits).groupBy("model_name", "tweet_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("predicted") == F.col("labels")).alias("correct"))
    thirds = F.round(F.col("agreement") * 3).try_cast("int")
    near = thirds.isin(1, 2, 3) & (F.abs(F.col("agreement") - thirds / 3) <= 1e-6)
    agreed = posts.where(near).groupBy("tweet_id").agg(
        F.min(thirds).alias("annotators"), F.max(thirds).alias("most"))
    clear = agreed.where("annotators = most").drop("most")
    return per_post.join(clear, "tweet_id", "left").groupBy("model_name", "annotators").agg(
        F.sum("rows").alias("rows"), F.sum("correct").alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def mark_topics(rows: DataFrame, topics: dict[str, list[str]]) -> DataFrame:
    """Add ``topics``, those that the masked text mentions, and ``day``, the UTC day of the request.

    ``topics`` maps a topic to the words that mark it, matched whole and in any case.
    """
    by_word: dict[str, list[str]] = {}
    for topic, words in topics.items():
        for word in words:
            by_word.setdefault(fold(word), []).append(topic)
    sent = F.coalesce("sent_at", "received_at")
    return rows.withColumns({
        "topics": mentions_udf(rows.sparkSession, by_word)(F.col("masked")),
        "day": F.date_from_unix_date(F.floor(F.unix_seconds(sent) / 86400).cast("int"))})


def topic_trend(scored: DataFrame, topics: dict[str, list[str]] | None = None) -> DataFrame:
    """Per topic and UTC day: scored requests by class, and the share of negative ones over the last seven days.

    A request counts once in every topic that it mentions. Without ``topics``,
    the rows have been through :func:`mark_topics` before they were scored.
    """
    marked = scored if topics is None else mark_topics(scored, topics)
    mentions = marked.where(F.col("predicted").isNotNull()).select(F.explode("topics").alias("group_name"), "day", "predicted")
    p = F.col("predicted")
    daily = mentions.groupBy("group_name", "day").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(p == 0).alias("negative"),
        F.count_if(p == 1).alias("neutral"), F.count_if(p == 2).alias("positive"))
    recent = Window.partitionBy("group_name").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("negative_share_7d", F.sum("negative").over(recent) / F.sum("requests").over(recent))


def model_agreement(logits: DataFrame) -> DataFrame:
    """Per true class: posts scored by two or more models and how often all their predictions agree.

    One grouped pass per post (distinct predicted classes among its usable
    model outputs), then one per class; no pairing of models is materialised.
    """
    rows = usable_predictions_by_post(logits)
    per_post = rows.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("models"),
        F.count_distinct("predicted").alias("classes"),
        F.min("labels").alias("labels"),
        F.max("labels").alias("__max_label"),
    ).where((F.col("models") >= 2) & (F.col("labels") == F.col("__max_label")))
    return per_post.groupBy("labels").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("classes") == 1).alias("all_agree"),
    ).withColumn("agreement", F.col("all_agree") / F.col("posts"))


def usable_predictions_by_post(logits: DataFrame) -> DataFrame:
    """Usable distinct rows with tweet_id, model_name, labels and the arg-max class."""
    rows = logits.dropDuplicates(["row_id"])
    ok = S.usable_logits(F.col("logits")) & F.col("labels").isin(0, 1, 2)
    return rows.where(F.coalesce(ok, F.lit(False))).select(
        "tweet_id", "model_name", "labels", S.argmax(F.col("logits")).alias("predicted")
    )


def request_lateness(requests: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per client: distinct requests, missing send times, late arrivals, clock skew and the largest delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    return requests.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("sent_at").isNull()).alias("missing_sent_at"),
        F.count_if(delay > late_after_seconds).alias("late"),
        F.count_if(delay < 0).alias("clock_skew"),
        F.max(delay).alias("max_delay_seconds"),
    )


def hashtag_sentiment(scored: DataFrame, text_col: str = "text") -> DataFrame:
    """Per hashtag of scored requests: requests using it and how many were predicted in each class.

    A request counts once per distinct tag; tags are normalised as for
    hashtag frequencies. One grouped pass, combined on the map side.
    """
    tags = scored.where(F.col("predicted").isNotNull()).select(
        "predicted", F.explode_outer(F.array_distinct(tx.frequency_tags(F.col(text_col)))).alias("tag")
    ).where(F.col("tag").isNotNull())
    p = F.col("predicted")
    return tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(p == 0).alias("negative"),
        F.count_if(p == 1).alias("neutral"),
        F.count_if(p == 2).alias("positive"),
    ).withColumn("negative_share", F.col("negative") / F.col("requests"))


def vocabulary_drift(requests: DataFrame, corpus_tokens: DataFrame) -> DataFrame:
    """Per UTC day of arrival: request tokens, and how many of them never occur in the labelled corpus.

    Tokens are the scorer's (masked, lower-cased). The corpus vocabulary is a
    distinct token table; the request tokens are counted per (day, token)
    first, so the anti-join runs on that aggregate rather than on every token.
    """
    per_day = (
        requests.where(F.col("text").isNotNull())
        .select(F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")).alias("day"),
                F.explode_outer(scoring_tokens(tx.mask_mentions_links(F.col("text")))).alias("token"))
        .where(F.col("token").isNotNull())
        .groupBy("day", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    vocab = corpus_tokens.select(F.col("token")).distinct()
    unseen = per_day.join(vocab, "token", "left_anti").groupBy("day").agg(
        F.sum("n").alias("unseen_tokens"), F.count(F.lit(1)).alias("unseen_distinct"))
    totals = per_day.groupBy("day").agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct_tokens"))
    return totals.join(unseen, "day", "left").select(
        "day", "tokens", "distinct_tokens",
        F.coalesce("unseen_tokens", F.lit(0)).cast("long").alias("unseen_tokens"),
        F.coalesce("unseen_distinct", F.lit(0)).cast("long").alias("unseen_distinct"),
        (F.coalesce("unseen_tokens", F.lit(0)) / F.col("tokens")).alias("unseen_share"),
    )
