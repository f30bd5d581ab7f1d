"""A sentiment classifier of our own, trained on the labels that landed.

It labels the articles an external classifier never scored.  A naive Bayes model
over hashed words needs one pass over the labelled articles: each executor sums
the word counts of each label, and only these sums (labels x ``HASHED_WORDS``
numbers, whatever the number of articles) reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import label_score, normalized_label
from .news import news_text
from .sentiment import latest_label_per_article

HASHED_WORDS = 1 << 16
# By sentiment score, from -1 to 1.
LABELS = ["negative", "neutral", "positive"]


def with_landed_labels(news: DataFrame, scores: DataFrame) -> DataFrame:
    """Add ``landed_label``: the sentiment of an article's latest landed label, NULL where it has none."""
    score = label_score(normalized_label("label"))
    label = F.element_at(F.array(*map(F.lit, LABELS)), score.cast("int") + 2)
    return (news.join(latest_label_per_article(scores), "id", "left")
            .withColumn("landed_label", F.when(F.col("label").isNotNull(), label)).drop("label"))


def train_sentiment_classifier(labelled: DataFrame) -> PipelineModel | None:
    """Fit the model on rows with ``landed_label``, title and description; None without any such row.

    Repeated articles count each time.
    """
    labelled = labelled.where("landed_label IS NOT NULL")
    present = sorted(r.landed_label for r in labelled.select("landed_label").distinct().collect())  # three at most
    if not present:
        return None
    number = F.array_position(F.array(*map(F.lit, present)), F.col("landed_label")) - 1
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=HASHED_WORDS),
        NaiveBayes(featuresCol="counts", labelCol="number"),
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=present),
    ]).fit(news_text(labelled).select("text", number.cast("double").alias("number")))


def label_articles(news: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_label`` to every article: neutral without a model."""
    if model is None:
        return news.withColumn("predicted_label", F.lit("neutral"))
    return model.transform(news_text(news)).select(*news.columns, "predicted_label")
