"""Models: held-out quality and output shape."""

from pyspark.sql import functions as F

from giftmart.plans import modelling


def test_sentiment_beats_majority_on_held_out_reviews(spark, sf01, tmp_path):
    row = modelling.run_review_sentiment_classifier(spark, sf01, out=str(tmp_path / "m")).first()
    assert row.n_train > 0 and row.n_test > 0
    assert row.accuracy >= row.majority_share + 0.10
    assert (tmp_path / "m" / "stages").exists()


def test_churn_model_ranks_better_than_chance(spark, sf01, tmp_path):
    scores = modelling.run_customer_churn_model(spark, sf01, out=str(tmp_path / "c"))
    first = scores.first()
    assert first.test_auc > 0.6
    assert scores.where(~F.col("churn_probability").between(0, 1)).count() == 0


def test_segments_cover_every_customer_once(spark, sf001):
    seg = modelling.run_customer_segments(spark, sf001, k=3)
    assert seg.count() == seg.select("CustomerID").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}


def test_forecast_one_row_per_code_for_the_next_month(spark, sf001):
    fc = modelling.run_product_demand_forecast(spark, sf001)
    assert fc.count() == fc.select("StockCode").distinct().count()
    assert fc.select("forecast_month").distinct().count() == 1
    assert fc.where(F.col("forecast_units") < 0).count() == 0


def test_saved_sentiment_model_scores_new_reviews(spark, sf001, tmp_path):
    from pyspark.ml import PipelineModel

    from giftmart.operators.models import score_sentiment
    path = str(tmp_path / "model")
    modelling.run_review_sentiment_classifier(spark, sf001, out=path)
    model = PipelineModel.load(path)
    # Made-up reviews to score.
    new = spark.createDataFrame([("Lovely, sturdy and great value, would buy again",),
                                 ("Arrived broken and flimsy, disappointed",), (None,)], "text string")
    scored = score_sentiment(model, new).collect()
    assert len(scored) == 2
    assert all(0.0 <= r.p_positive <= 1.0 for r in scored)


def test_churn_features_ignore_what_came_after_the_cutoff(spark):
    from giftmart.operators.models import churn_examples
    lines = spark.sql("""SELECT '1' InvoiceNo, '7' CustomerID, DATE'2011-06-01' InvoiceDate, 1 Quantity, 2.0D UnitPrice""")
    reviews = spark.createDataFrame([(7, 1.0, 1_309_000_000_000), (7, 5.0, 1_309_478_400_000), (7, 5.0, None)],
                                    "user_id long, rating float, timestamp long")
    row = churn_examples(lines, reviews).first()
    assert (row.n_reviews, row.avg_rating_given, row.label) == (1, 1.0, 1.0)
