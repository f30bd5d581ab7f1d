"""Article sentiment: labels to scores and daily aggregation.

Landed classifier labels are joined to clean articles by id.  When no label
source exists every article is neutral.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import label_score, normalized_label
from .news import CLEAN_NEWS_CTE

SCORED_COLUMNS = ["seq", "ticker", "id", "date", "sentiment_label", "sentiment_score"]
DAILY_SCHEMA = "ticker string, date date, sent_mean double, sent_sum double, sent_count bigint"


def label_to_score(scores: DataFrame) -> DataFrame:
    """One row per distinct raw label (null included) with its normalised label, score and row count."""
    return (scores.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("sentiment_label", normalized_label("label"))
            .withColumn("sentiment_score", label_score("sentiment_label"))
            .select("label", "sentiment_label", "sentiment_score", "n_rows"))


def latest_label_per_article(scores: DataFrame) -> DataFrame:
    """(id, label) of the latest scoring of each id; ties on scored_at take the greatest label."""
    latest = F.max(F.struct("scored_at", "label")).alias("_latest")
    return scores.where(F.col("id").isNotNull()).groupBy("id").agg(latest).select("id", "_latest.label")


def score_news(news: DataFrame, scores: DataFrame) -> DataFrame:
    """Attach sentiment_label and sentiment_score to every clean article from landed labels."""
    return attach_labels(news, latest_label_per_article(scores))


def attach_labels(news: DataFrame, labels: DataFrame) -> DataFrame:
    """Score articles from a one-row-per-id (id, label) table; unmatched or null ids are neutral."""
    joined = news.join(labels.select("id", "label"), "id", "left")
    return (joined.withColumn("sentiment_label", normalized_label("label"))
            .withColumn("sentiment_score", label_score("sentiment_label"))
            .drop("label"))


def neutral_sentiment(news: DataFrame) -> DataFrame:
    """Fallback scoring: every article neutral with score 0."""
    return news.withColumns({"sentiment_label": F.lit("neutral"), "sentiment_score": F.lit(0.0)})


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Mean, sum and count of article scores per (ticker, UTC day); quiet days have no row."""
    return (scored.groupBy("ticker", "date")
            .agg(F.avg("sentiment_score").alias("sent_mean"),
                 F.sum("sentiment_score").alias("sent_sum"),
                 F.count("sentiment_score").alias("sent_count")))


# Reference SQL (DuckDB) for the sentiment operators, on the clean news CTE.
LABEL_SCORE_SQL_EXPR = """CASE WHEN contains(sentiment_label, 'positive') THEN 1.0::DOUBLE
     WHEN contains(sentiment_label, 'negative') THEN -1.0::DOUBLE ELSE 0.0::DOUBLE END"""

LABEL_TO_SCORE_SQL = f"""WITH labels AS (
  SELECT label, coalesce(lower(label), 'neutral') AS sentiment_label, count(*) AS n_rows
  FROM article_scores GROUP BY label)
SELECT label, sentiment_label, {LABEL_SCORE_SQL_EXPR} AS sentiment_score, n_rows FROM labels"""

SCORED_NEWS_CTE = CLEAN_NEWS_CTE + f""",
latest_labels AS (
  SELECT id, label FROM (SELECT DISTINCT id, label, scored_at FROM article_scores WHERE id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scored_at DESC, label DESC NULLS LAST) = 1),
labelled_news AS (
  SELECT n.seq, n.ticker, n.id, n.date, coalesce(lower(l.label), 'neutral') AS sentiment_label
  FROM clean_news n LEFT JOIN latest_labels l ON n.id = l.id
  WHERE n.date IS NOT NULL),
scored_news AS (
  SELECT seq, ticker, id, date, sentiment_label, {LABEL_SCORE_SQL_EXPR} AS sentiment_score FROM labelled_news),
daily_sentiment AS (
  SELECT ticker, date, avg(sentiment_score) AS sent_mean, sum(sentiment_score) AS sent_sum,
         count(sentiment_score) AS sent_count
  FROM scored_news GROUP BY ticker, date)"""

SCORE_NEWS_SQL = f"WITH {SCORED_NEWS_CTE} SELECT * FROM scored_news"
DAILY_SENTIMENT_SQL = f"WITH {SCORED_NEWS_CTE} SELECT * FROM daily_sentiment"
NEUTRAL_SENTIMENT_SQL = (f"WITH {CLEAN_NEWS_CTE} SELECT seq, ticker, date, 'neutral' AS sentiment_label, "
                         f"0.0::DOUBLE AS sentiment_score FROM clean_news WHERE date IS NOT NULL")


def news_sentiment_drift(scored: DataFrame, months: int = 12) -> DataFrame:
    """Per ticker and UTC month: article count, mean score, and drift from the trailing mean.

    trailing_mean is the article-weighted mean score over the ``months`` calendar
    months before the month (NULL when none of them has articles); drift is the
    month's mean minus it.  The window runs over one row per (ticker, month), a
    series bounded by the calendar.
    """
    monthly = (scored.withColumn("month", F.trunc("date", "month"))
               .groupBy("ticker", "month")
               .agg(F.count(F.lit(1)).alias("n_articles"), F.sum("sentiment_score").alias("_sum"))
               .withColumn("_m", F.year("month") * 12 + F.month("month")))
    w = Window.partitionBy("ticker").orderBy("_m").rangeBetween(-int(months), -1)
    trailing = F.try_divide(F.sum("_sum").over(w), F.sum("n_articles").over(w))
    out = monthly.select("ticker", "month", "n_articles", (F.col("_sum") / F.col("n_articles")).alias("mean_score"),
                         trailing.alias("trailing_mean"))
    return out.withColumn("drift", F.col("mean_score") - F.col("trailing_mean"))
