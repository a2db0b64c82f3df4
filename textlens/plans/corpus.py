"""Profiles and checks of the raw labelled corpus, one function per report.

Each function takes a session and the folder holding the tables and returns
a DataFrame. SQL constants next to a function state the same result over
the raw tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import corpus as C
from textlens.operators import histograms as H
from textlens.operators.encoding import encode_labels as _encode_labels
from textlens.operators.ordering import approx_stratified_sample as _sample
from textlens.schemas import LABELLED_TWEETS
from textlens.session import scratch_path
from textlens.sources.delimited import qualified_uri, read_delimited, write_delimited
from textlens.sources.tables import read_table

COMPLETE_SQL = """
    SELECT * FROM labelled_tweets
    WHERE tweet_id IS NOT NULL AND safe_text IS NOT NULL AND label IS NOT NULL AND agreement IS NOT NULL
      AND NOT isnan(label) AND NOT isnan(agreement)
"""


def corpus(spark: SparkSession, sf_dir: str, spread: bool = False) -> DataFrame:
    """The raw corpus; ``spread`` for plans whose per-row text work dominates."""
    return read_table(spark, sf_dir, "labelled_tweets", spread=spread)


def complete(spark: SparkSession, sf_dir: str, spread: bool = False) -> DataFrame:
    return C.complete_rows(corpus(spark, sf_dir, spread))


def lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    return complete(spark, sf_dir).select(F.length("safe_text").alias("len"))


LABEL_COUNTS_SQL = f"""
    WITH c AS ({COMPLETE_SQL})
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, label) AS INTEGER) AS rank, label, count(*) AS count
    FROM c GROUP BY label
"""


def label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per label, largest first (the label bar chart)."""
    return C.ranked_counts(complete(spark, sf_dir), "label", order="count")


AGREEMENT_COUNTS_SQL = f"""
    WITH c AS ({COMPLETE_SQL})
    SELECT CAST(row_number() OVER (ORDER BY agreement DESC) AS INTEGER) AS rank, agreement, count(*) AS count
    FROM c GROUP BY agreement
"""


def agreement_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per agreement level, highest level first (the agreement bar chart)."""
    return C.ranked_counts(complete(spark, sf_dir), "agreement", order="key")


TEXT_LENGTHS_SQL = f"""
    WITH c AS ({COMPLETE_SQL})
    SELECT tweet_id, label, CAST(length(safe_text) AS INTEGER) AS review_length FROM c
"""


def text_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length in code points of every complete row's text."""
    return complete(spark, sf_dir).select("tweet_id", "label", F.length("safe_text").alias("review_length"))


CORPUS_PROFILE_SQL = f"""
    WITH c AS ({COMPLETE_SQL})
    SELECT 'rows' AS measure, CAST(NULL AS DOUBLE) AS group_value, count(*) AS value FROM c
    UNION ALL SELECT 'label', label, count(*) FROM c GROUP BY label
    UNION ALL SELECT 'agreement', agreement, count(*) FROM c GROUP BY agreement
    UNION ALL SELECT 'max_length', NULL, max(length(safe_text)) FROM c HAVING count(*) > 0
    UNION ALL SELECT 'min_length', NULL, min(length(safe_text)) FROM c HAVING count(*) > 0
"""


def corpus_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, rows per label and agreement level, shortest and longest text, as one table."""
    return C.corpus_profile(complete(spark, sf_dir))


ENCODE_LABELS_SQL = f"""
    WITH c AS ({COMPLETE_SQL})
    SELECT tweet_id, label,
           CAST(CASE WHEN label = -1 THEN 0 WHEN label = 0 THEN 1 WHEN label = 1 THEN 2 ELSE 0 END AS INTEGER) AS labels
    FROM c
"""


def encode_labels(spark: SparkSession, sf_dir: str, unknown: str = "negative") -> DataFrame:
    """Class index per complete row; unknown labels become 0 or NULL."""
    return _encode_labels(complete(spark, sf_dir), unknown)


VALIDATE_TWEETS_SQL = """
    SELECT tweet_id, safe_text, label, agreement,
      CASE WHEN tweet_id IS NULL THEN 'null_tweet_id'
           WHEN safe_text IS NULL THEN 'null_text'
           WHEN label IS NULL OR isnan(label) THEN 'missing_label'
           WHEN label NOT IN (-1, 0, 1) THEN 'bad_label'
           WHEN agreement IS NULL OR isnan(agreement) THEN 'missing_agreement'
           WHEN NOT (abs(agreement - 1.0/3) <= 1e-6 OR abs(agreement - 2.0/3) <= 1e-6 OR abs(agreement - 1) <= 1e-6)
             THEN 'bad_agreement'
      END AS reason
    FROM labelled_tweets
"""


def validate_tweets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw row with the first failed check as ``reason`` (NULL when valid)."""
    return C.validation_reason(corpus(spark, sf_dir))


MISSING_COUNTS_SQL = """
    SELECT 'tweet_id' AS column_name, count(*) FILTER (WHERE tweet_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans,
           count(*) FILTER (WHERE tweet_id IS NULL) AS missing FROM labelled_tweets
    UNION ALL SELECT 'safe_text', count(*) FILTER (WHERE safe_text IS NULL), 0,
           count(*) FILTER (WHERE safe_text IS NULL) FROM labelled_tweets
    UNION ALL SELECT 'label', count(*) FILTER (WHERE label IS NULL), count(*) FILTER (WHERE isnan(label)),
           count(*) FILTER (WHERE label IS NULL OR isnan(label)) FROM labelled_tweets
    UNION ALL SELECT 'agreement', count(*) FILTER (WHERE agreement IS NULL), count(*) FILTER (WHERE isnan(agreement)),
           count(*) FILTER (WHERE agreement IS NULL OR isnan(agreement)) FROM labelled_tweets
"""


def missing_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULLs and NaNs per column of the raw table, before anything is dropped."""
    return C.missing_counts(corpus(spark, sf_dir))


DUPLICATE_GROUPS_SQL = """
    SELECT tweet_id, safe_text, label, agreement, count(*) AS occurrences
    FROM labelled_tweets GROUP BY ALL HAVING count(*) > 1
"""


def duplicate_groups(spark: SparkSession, sf_dir: str, subset=None) -> DataFrame:
    """Whole rows (or ``subset`` values) that occur more than once, with their count."""
    return C.duplicate_groups(corpus(spark, sf_dir), subset)


DUPLICATE_COUNT_SQL = """
    SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM labelled_tweets)) AS distinct_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labelled_tweets)) AS repeats
    FROM labelled_tweets
"""


def duplicate_count(spark: SparkSession, sf_dir: str, subset=None) -> DataFrame:
    """Rows, distinct rows and the repeats between them."""
    return C.duplicate_count(corpus(spark, sf_dir), subset)


TABLE_PROFILE_SQL = """
    SELECT 1 AS position, 'tweet_id' AS column_name, 'string' AS data_type, count(tweet_id) AS non_null,
           count(*) AS rows FROM labelled_tweets
    UNION ALL SELECT 2, 'safe_text', 'string', count(safe_text), count(*) FROM labelled_tweets
    UNION ALL SELECT 3, 'label', 'double', count(label), count(*) FROM labelled_tweets
    UNION ALL SELECT 4, 'agreement', 'double', count(agreement), count(*) FROM labelled_tweets
"""


def table_profile(spark: SparkSession, sf_dir: str, table: str = "labelled_tweets") -> DataFrame:
    """Position, name, type and present values of each column of a table (the corpus by default)."""
    return C.table_profile(read_table(spark, sf_dir, table))


CONFLICTING_LABELS_SQL = f"""
    WITH c AS ({COMPLETE_SQL})
    SELECT 'tweet_id' AS kind, tweet_id AS key_value, count(*) AS rows, list_sort(list(DISTINCT label)) AS labels
    FROM c GROUP BY tweet_id HAVING count(DISTINCT label) >= 2
    UNION ALL
    SELECT 'text', safe_text, count(*), list_sort(list(DISTINCT label))
    FROM c GROUP BY safe_text HAVING count(DISTINCT label) >= 2
"""


def conflicting_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids and texts with more than one label among complete rows."""
    return C.conflicting_labels(complete(spark, sf_dir))


LABEL_AGREEMENT_CROSSTAB_SQL = f"""
    WITH c AS ({COMPLETE_SQL}), cells AS (SELECT label, agreement, count(*) AS rows FROM c GROUP BY ALL)
    SELECT label, agreement, rows, rows / sum(rows) OVER (PARTITION BY label) AS share_of_label FROM cells
"""


def label_agreement_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per (label, agreement) with each cell's share of its label."""
    return C.label_agreement_crosstab(complete(spark, sf_dir))


LENGTH_STATS_BY_LABEL_SQL = f"""
    WITH c AS ({COMPLETE_SQL})
    SELECT label, count(*) AS rows, CAST(min(length(safe_text)) AS INTEGER) AS min_length,
           CAST(max(length(safe_text)) AS INTEGER) AS max_length, avg(length(safe_text)) AS mean_length
    FROM c GROUP BY label
"""


def length_stats_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, shortest, longest and mean text length per label."""
    return C.length_stats_by_label(complete(spark, sf_dir))


CORPUS_CONCAT_SQL = f"""
    WITH c AS ({COMPLETE_SQL})
    SELECT label, count(*) AS texts, string_agg(safe_text, ' ' ORDER BY tweet_id, safe_text) AS corpus
    FROM c GROUP BY label
"""


def corpus_concat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All texts of each label joined with spaces, ordered by id then text."""
    return C.corpus_concat(complete(spark, sf_dir))


CORPUS_PARTS_SQL = f"""
    WITH c AS ({COMPLETE_SQL}), placed AS (
        SELECT label, safe_text, sum(length(safe_text) + 1) OVER (
            PARTITION BY label ORDER BY tweet_id, safe_text ROWS UNBOUNDED PRECEDING) - length(safe_text) - 1 AS begins
        FROM c)
    SELECT label, CAST(begins // 100000 AS BIGINT) AS part, CAST(min(begins) AS BIGINT) AS first_char, count(*) AS texts,
        string_agg(safe_text, ' ' ORDER BY begins) AS corpus
    FROM placed GROUP BY label, part
"""


def corpus_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same texts in ordered parts of about 100,000 characters, for labels of any size."""
    return C.corpus_parts(complete(spark, sf_dir))


def length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text-length histogram with automatically sized bins (Sturges / Freedman-Diaconis)."""
    return H.length_histogram(lengths(spark, sf_dir))[0]


def length_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gaussian kernel density of text lengths on 200 points, also scaled to counts."""
    return H.length_density(lengths(spark, sf_dir))


AGREEMENT_HISTOGRAM_SQL = f"""
    WITH c AS ({COMPLETE_SQL}),
    b AS (SELECT CASE WHEN min(agreement) = max(agreement) THEN min(agreement) - 0.5 ELSE min(agreement) END AS lo,
                 CASE WHEN min(agreement) = max(agreement) THEN max(agreement) + 0.5 ELSE max(agreement) END AS hi
          FROM c HAVING count(*) > 0),
    bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 10 AS lower, lo + i * (hi - lo) / 10 AS upper
             FROM b, range(1, 11) r(i))
    SELECT bin, lower, upper,
           (SELECT count(*) FROM c WHERE c.agreement >= lower AND (c.agreement < upper OR (bin = 10 AND c.agreement <= upper)))
             AS count
    FROM bins
"""


def agreement_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Agreement of complete rows in ten equal-width bins."""
    return H.agreement_histogram(complete(spark, sf_dir).select("agreement"))


def cast_failures(spark: SparkSession, sf_dir: str, targets: list[tuple[str, str]] | None = None) -> DataFrame:
    """Values that a conversion would lose: by default every column to string, and the label to int."""
    rows = corpus(spark, sf_dir)
    return C.cast_failures(rows, targets or [*((c, "string") for c in rows.columns), ("label", "int")])


def approx_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-pass approximate length quantiles at 0.1, 0.25, 0.5, 0.75 and 0.9."""
    return H.approx_quantiles(lengths(spark, sf_dir))


def approx_stratified_sample(spark: SparkSession, sf_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A seeded sample keeping about ``fraction`` of each label, independent of partitioning."""
    return _sample(complete(spark, sf_dir), fraction, seed)


def csv_roundtrip(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Write the raw corpus as CSV under a file-system URI and read it back with the declared schema."""
    target = qualified_uri(spark, location or scratch_path(spark, "csv-roundtrip"))
    write_delimited(corpus(spark, sf_dir), target)
    return read_delimited(spark, target, LABELLED_TWEETS)


CONSOLIDATE_LABELS_SQL = f"""
    WITH r AS (SELECT DISTINCT tweet_id, safe_text, label, CAST(round(agreement * 3) AS INTEGER) AS votes
               FROM ({VALIDATE_TWEETS_SQL}) WHERE reason IS NULL),
    l AS (SELECT safe_text, label, sum(votes) AS votes FROM r GROUP BY ALL),
    t AS (SELECT safe_text, min(tweet_id) AS tweet_id, count(*) AS ratings FROM r GROUP BY safe_text),
    m AS (SELECT safe_text, votes, min(label) AS low, max(label) AS high FROM l
          WHERE (safe_text, votes) IN (SELECT (safe_text, max(votes)) FROM l GROUP BY safe_text) GROUP BY ALL)
    SELECT tweet_id, safe_text, CASE WHEN low = high THEN low END AS label,
           votes / (3.0 * ratings) AS agreement, ratings
    FROM t JOIN m USING (safe_text)
"""


def consolidate_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per distinct post text with the label most annotators chose, so no text is trained under two labels."""
    return C.consolidate_labels(validate_tweets(spark, sf_dir).where("reason IS NULL"))
