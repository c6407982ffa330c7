"""Models over sales and reviews, trained and scored with Spark ML.

Features are built with DataFrame aggregations (one row per customer or per
product and month), so training data grows with the number of customers and
products, never with a single group's lines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer, StandardScaler, VectorAssembler,
)
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftmart import DEFAULT_END, DEFAULT_START
from giftmart.functions.money import sales_sum
from giftmart.operators.enrich import review_key
from giftmart.operators.marts import in_date_range, month_text
from giftmart.operators.reviews import review_millis, reviews_before
from giftmart.operators.sales import customer_rfm, is_cancellation, known_customer
from giftmart.session import cut_lineage

# Reviews before this instant (2011-07-01 UTC, epoch ms) train the sentiment model.
SENTIMENT_SPLIT_MILLIS = 1_309_478_400_000


# Review sentiment ---------------------------------------------------------------------

def sentiment_examples(reviews: DataFrame) -> DataFrame:
    """Labelled reviews: text, positive (rating >= 4) and whether the review is for training."""
    rows = reviews.where(F.col("text").isNotNull() & F.col("timestamp").isNotNull()
                         & F.col("rating").between(1, 5))
    return rows.select(
        "text",
        (F.col("rating") >= 4).cast("double").alias("label"),
        (review_millis() < F.lit(SENTIMENT_SPLIT_MILLIS)).alias("is_train"))


def sentiment_pipeline(features: int = 1 << 18) -> Pipeline:
    """Words and word pairs, hashed and IDF-weighted, into a logistic regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+",
                       toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.02),
    ])


def train_sentiment(examples: DataFrame) -> PipelineModel:
    """Fit the sentiment pipeline on the training reviews."""
    return sentiment_pipeline().fit(examples.where("is_train"))


def checkpointed_examples(reviews: DataFrame) -> DataFrame:
    """Labelled reviews, written once so training and testing passes reuse them."""
    return sentiment_examples(reviews).transform(cut_lineage)


def sentiment_report(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """One row: train and test sizes, majority-label share of the test rows, test accuracy."""
    scored = model.transform(examples.where(~F.col("is_train")))
    test = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("label").alias("positive_share"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    train = examples.where("is_train").agg(F.count(F.lit(1)).alias("n_train"))
    n_train = train.first().n_train
    return test.select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint"),
        F.greatest("positive_share", 1 - F.col("positive_share")).alias("majority_share"),
        "accuracy")


def score_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Reviews with a predicted ``positive`` flag and its probability."""
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(reviews.where(F.col("text").isNotNull()))
    return (scored.withColumn("positive", F.col("prediction") == 1.0)
            .withColumn("p_positive", F.element_at(vector_to_array("probability"), 2)))


# Customers ----------------------------------------------------------------------------

def review_behaviour(reviews: DataFrame) -> DataFrame:
    """Per matchable customer id: number of reviews and mean rating given."""
    return (reviews.select(review_key(reviews).alias("CustomerID"), "rating")
            .where(F.col("CustomerID").isNotNull())
            .groupBy("CustomerID").agg(
                F.count(F.lit(1)).alias("n_reviews"),
                F.avg(F.col("rating").cast("double")).alias("avg_rating_given")))


def customer_features(lines: DataFrame, reviews: DataFrame, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """RFM per customer plus review behaviour (0 reviews and NULL mean when none)."""
    rfm = customer_rfm(lines, start, end)
    return (rfm.join(review_behaviour(reviews), "CustomerID", "left")
            .withColumn("n_reviews", F.coalesce("n_reviews", F.lit(0)).cast("bigint")))


SEGMENT_INPUTS = ["log_recency", "log_frequency", "log_monetary", "log_reviews", "rating_gap"]


def customer_segments(lines: DataFrame, reviews: DataFrame, k: int = 4, seed: int = 7,
                      start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """K-means segments over log-scaled recency, frequency, money and review behaviour.

    Features are standardised, so no single measure dominates the distances.
    """
    # One row per customer; checkpointed so the fitting passes do not recompute it.
    feats = customer_features(lines, reviews, start, end).withColumns({
        "log_recency": F.log1p(F.greatest("recency_days", F.lit(0))),
        "log_frequency": F.log1p("frequency"),
        "log_monetary": F.log1p(F.greatest(F.coalesce("monetary", F.lit(0.0)), F.lit(0.0))),
        "log_reviews": F.log1p("n_reviews"),
        "rating_gap": F.coalesce(F.col("avg_rating_given") - 3.0, F.lit(0.0)),
    }).transform(cut_lineage)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_INPUTS, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ]).fit(feats)
    return (model.transform(feats)
            .select("CustomerID", "recency_days", "frequency", "monetary", "n_reviews",
                    "avg_rating_given", F.col("segment").cast("int")))


def churn_examples(lines: DataFrame, reviews: DataFrame, cutoff: str = "2011-07-01",
                   start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Customers who bought before ``cutoff``, their history then, and whether they churned.

    A customer churned when they made no purchase from ``cutoff`` to ``end``.
    Features use only lines and reviews from before ``cutoff``.
    """
    known_reviews = reviews_before(reviews, F.lit(cutoff).cast("date"))
    buys = in_date_range(lines, start, end).where(~is_cancellation() & known_customer())
    before = buys.where(F.col("InvoiceDate") < F.lit(cutoff).cast("date"))
    after = (buys.where(F.col("InvoiceDate") >= F.lit(cutoff).cast("date"))
             .select("CustomerID").distinct().withColumn("returned", F.lit(1)))
    history = before.groupBy("CustomerID").agg(
        F.datediff(F.lit(cutoff).cast("date"), F.max("InvoiceDate")).alias("recency_days"),
        F.datediff(F.lit(cutoff).cast("date"), F.min("InvoiceDate")).alias("tenure_days"),
        F.countDistinct("InvoiceNo").alias("frequency"),
        F.count(F.lit(1)).alias("n_lines"),
        sales_sum().alias("monetary"))
    return (history.join(review_behaviour(known_reviews), "CustomerID", "left")
            .join(after, "CustomerID", "left")
            .select("CustomerID", "recency_days", "tenure_days", "frequency", "n_lines",
                    F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
                    F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
                    "avg_rating_given",
                    F.when(F.col("returned").isNull(), 1.0).otherwise(0.0).alias("label"),
                    # A stable hash keeps the same customers held out on every run.
                    (F.pmod(F.xxhash64("CustomerID"), F.lit(5)) == 0).alias("is_test")))


CHURN_INPUTS = ["recency_days", "tenure_days", "log_frequency", "log_lines", "log_monetary",
                "log_reviews", "rating_given"]


def churn_model(examples: DataFrame):
    """Fit a logistic churn model on the training customers; return (model, test AUC)."""
    feats = examples.withColumns({
        "log_frequency": F.log1p("frequency"),
        "log_lines": F.log1p("n_lines"),
        "log_monetary": F.log1p(F.greatest("monetary", F.lit(0.0))),
        "log_reviews": F.log1p("n_reviews"),
        "rating_given": F.coalesce("avg_rating_given", F.lit(3.0)),
    }).transform(cut_lineage)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_INPUTS, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(feats.where(~F.col("is_test")))
    scored = model.transform(feats)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction") \
        .evaluate(scored.where("is_test"))
    return model, scored, auc


def churn_scores(scored: DataFrame) -> DataFrame:
    """Per customer: churn probability, prediction, outcome and whether held out."""
    from pyspark.ml.functions import vector_to_array
    return scored.select(
        "CustomerID", "recency_days", "frequency", "monetary", "n_reviews",
        F.element_at(vector_to_array("probability"), 2).alias("churn_probability"),
        (F.col("prediction") == 1.0).alias("predicted_churn"),
        (F.col("label") == 1.0).alias("churned"),
        "is_test")


# Product demand -------------------------------------------------------------------------

def monthly_units(lines: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Net units per (StockCode, month) with months without sales filled as 0.

    Each code's months run from its first month with sales to the last month of
    the data, at most the number of months in the range.
    """
    rows = in_date_range(lines, start, end).where(F.col("StockCode").isNotNull())
    per_month = rows.groupBy("StockCode", F.trunc("InvoiceDate", "month").alias("month")).agg(
        F.sum("Quantity").cast("double").alias("units"))
    last = per_month.select(F.max("month")).scalar()
    spans = per_month.groupBy("StockCode").agg(F.min("month").alias("lo"))
    grid = spans.select("StockCode", F.explode(F.sequence("lo", last, F.expr("interval 1 month")))
                        .alias("month"))
    return (grid.join(per_month, ["StockCode", "month"], "left")
            .withColumn("units", F.coalesce("units", F.lit(0.0))))


def product_ratings(lines: DataFrame, reviews: DataFrame, start: str = DEFAULT_START,
                    end: str = DEFAULT_END) -> DataFrame:
    """Mean rating and rating count over each stock code's joined rows (its buyers' reviews)."""
    from giftmart.operators.marts import fanout_products
    per_code = fanout_products(lines, reviews, start, end, by="StockCode")
    return per_code.select(
        "StockCode",
        F.try_divide(F.col("rating_sum"), F.col("review_count")).alias("avg_rating"),
        F.col("review_count").alias("n_ratings"))


DEMAND_INPUTS = ["lag1", "lag2", "lag3", "mean3", "month_of_year", "rating", "log_ratings"]


def demand_features(monthly: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per code and month: the three previous months' units, calendar month and rating.

    Each code also gets one row for the month after the last month of the data
    (``units`` NULL), the month to forecast. Windows run within one code's months.
    """
    nxt = (monthly.groupBy("StockCode").agg(F.add_months(F.max("month"), 1).alias("month"))
           .withColumn("units", F.lit(None).cast("double")))
    w = Window.partitionBy("StockCode").orderBy("month")
    return (monthly.unionByName(nxt)
            .withColumns({"lag1": F.lag("units", 1).over(w), "lag2": F.lag("units", 2).over(w),
                          "lag3": F.lag("units", 3).over(w)})
            .fillna(0.0, ["lag1", "lag2", "lag3"])
            .withColumn("mean3", (F.col("lag1") + F.col("lag2") + F.col("lag3")) / 3.0)
            .withColumn("month_of_year", F.month("month").cast("double"))
            .join(ratings, "StockCode", "left")
            .withColumn("rating", F.coalesce("avg_rating", F.lit(3.5)))
            .withColumn("log_ratings", F.log1p(F.coalesce("n_ratings", F.lit(0)))))


def forecast_demand(lines: DataFrame, reviews: DataFrame, start: str = DEFAULT_START,
                    end: str = DEFAULT_END, seed: int = 11) -> DataFrame:
    """Next month's units per stock code from its sales history and ratings.

    A random forest learns units from the three previous months, the calendar
    month and the product's rating. The last month of the data is held out to
    report the model's error beside the naive "same as last month" forecast;
    the model is then refitted on all months and applied to the next month.
    """
    monthly = monthly_units(lines, start, end).transform(cut_lineage)
    last = monthly.select(F.max("month")).scalar()
    # The held-out month's own sales and reviews must not reach the ratings that predict it.
    earlier = product_ratings(lines.where(F.col("InvoiceDate") < last), reviews_before(reviews, last), start, end)
    past = demand_features(monthly, earlier).where(F.col("units").isNotNull()).transform(cut_lineage)
    feats = demand_features(monthly, product_ratings(lines, reviews, start, end)).transform(cut_lineage)

    def pipeline() -> Pipeline:
        return Pipeline(stages=[
            VectorAssembler(inputCols=DEMAND_INPUTS, outputCol="features"),
            RandomForestRegressor(featuresCol="features", labelCol="units", numTrees=40,
                                  maxDepth=6, seed=seed)])

    holdout = pipeline().fit(past.where(F.col("month") < last))
    tested = holdout.transform(past.where(F.col("month") == last))
    errors = tested.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("units")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("lag1") - F.col("units")) ** 2)).alias("naive_rmse")).first()
    model = pipeline().fit(feats.where(F.col("units").isNotNull()))
    return (model.transform(feats.where(F.col("units").isNull()))
            .select("StockCode", month_text(F.col("month")).alias("forecast_month"),
                    F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_units"),
                    F.col("lag1").alias("last_month_units"),
                    F.lit(errors.rmse).alias("holdout_rmse"),
                    F.lit(errors.naive_rmse).alias("holdout_naive_rmse")))
