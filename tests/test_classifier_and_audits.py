"""The sentiment classifier, the audit of arrival order, feeds without ids and the names of stored runs."""

import random
from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel

from alphaloom.config import DEFAULT_PARAMS
from alphaloom.operators import news, text_classifier, validation
from alphaloom.plans import jobs
from alphaloom.sources.warehouse import Warehouse


def test_classifier_halves_the_errors_of_the_commonest_label(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    clean = jobs.clean_news_job(spark, data_dir).select("seq", "date", "title", "description")
    rows = jobs.train_sentiment_classifier_job(spark, data_dir).join(clean, "seq").toPandas()
    assert len(rows) == clean.count() and set(rows.predicted_label) <= set(text_classifier.LABELS)
    later = rows.date.map(str) >= "2025-01-01"
    commonest = rows[~later].landed_label.mode()[0]
    held_out = rows[later & rows.landed_label.notna()]
    errors = (held_out.predicted_label != held_out.landed_label).mean()
    assert errors <= 0.5 * (held_out.landed_label != commonest).mean()
    assert rows.fillna("").groupby(["title", "description"]).predicted_label.nunique().max() == 1


def test_stored_classifier_labels_alike_and_no_rows_give_neutral(spark, tmp_path):
    schema = "seq long, title string, description string, landed_label string"
    rows = [(1, "profit up", None, "positive"), (2, None, "big loss", "negative"), (3, None, None, None), (4, "up", "profit", None)]
    articles = spark.createDataFrame(rows, schema)
    model = text_classifier.train_sentiment_classifier(articles)
    model.write().save(str(tmp_path / "model"))
    found = [text_classifier.label_articles(articles, m).orderBy("seq").collect() for m in (model, PipelineModel.load(str(tmp_path / "model")))]
    assert found[0] == found[1] and [r.predicted_label for r in found[0]][::3] == ["positive", "positive"]
    untrained = text_classifier.train_sentiment_classifier(articles.where("seq = 3"))
    assert untrained is None
    assert {r.predicted_label for r in text_classifier.label_articles(articles, untrained).collect()} == {"neutral"}


def test_date_order_over_many_ranges_of_one_ticker(spark):
    chance = random.Random(2)
    # One ticker holds most rows; another arrived in order.
    days = [max(0, i // 4 + chance.choice((0, 0, 0, 0, -3, 2))) for i in range(3_000)]
    rows = [("HOT", 10 * i, d) for i, d in enumerate(days)] + [("CALM", 10 * i + 1, i // 2) for i in range(50)]
    bars = spark.createDataFrame(rows, "ticker string, seq long, day int").selectExpr("ticker", "seq", "date_add(date'2020-01-01', day) AS date")
    found = {r.ticker: r for r in validation.audit_date_order(bars, Warehouse.for_run(spark, "order-test")).collect()}
    late = [i for i, d in enumerate(days) if i and d < max(days[:i])]
    assert tuple(found["HOT"])[1:] == (3_000, sum(b < a for a, b in zip(days, days[1:])), len(late), 10 * late[0], False)
    assert tuple(found["CALM"])[1:] == (50, 0, 0, None, True)
    report = spark.createDataFrame(list(found.values()))
    validation.assert_dates_in_order(report.where("ticker = 'CALM'"))
    with pytest.raises(validation.AuditError, match="HOT"):
        validation.assert_dates_in_order(report)


def test_missing_and_empty_links_are_one_article(spark):
    feed = spark.createDataFrame([(1, "A", None), (2, "A", ""), (3, "A", "u"), (4, "A", "U"), (5, "B", "")], "seq long, ticker string, article_url string")
    assert sorted(r.seq for r in news.dedup_news(feed).collect()) == [1, 3, 4, 5]


def test_stored_runs_are_named_by_nested_files_and_settings(spark, tmp_path):
    (tmp_path / "part" / "deep").mkdir(parents=True)

    def root(settings=DEFAULT_PARAMS):
        return Warehouse.for_inputs(spark, "x", [str(tmp_path)], settings).root

    before = root()
    assert root() == before and root(replace(DEFAULT_PARAMS, z_window=30)) != before
    (tmp_path / "part" / "deep" / "file").write_text("new")
    assert root() != before
