"""A trained text-sentiment classifier, as an alternative scorer for the fact table.

Naive Bayes over word presence, in the spirit of the enhanced Naive Bayes
sentiment method (word presence rather than counts): tokens are the lexicon
scorer's tokens, hashed into a fixed-size binary feature vector.  Adding word
pairs was tried and lowered held-out balanced accuracy on the review data.
Labels come from star ratings (1-2 negative, 4-5 positive); classes are
weighted by inverse frequency so the rarer class is not drowned out.  Hashing
needs no vocabulary pass and training is one distributed aggregation, so the
model scales with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.columns import NEGATIVE, POSITIVE
from revscope.functions.text import TOKEN_PATTERN
from revscope.sources.tables import run_dir, stage

HOLDOUT_MODULUS = 5
NUM_FEATURES = 1 << 18


def star_labels(reviews: DataFrame) -> DataFrame:
    """Reviews with a clear rating, labelled ``negative`` (1-2) or ``positive`` (4-5)."""
    o = F.col("overall")
    label = F.when(o.isin(1.0, 2.0), F.lit(NEGATIVE)).when(o.isin(4.0, 5.0), F.lit(POSITIVE))
    return reviews.withColumn("label", label).where(F.col("label").isNotNull())


def is_held_out(modulus: int = HOLDOUT_MODULUS):
    return F.col("review_id") % modulus == 0


def sentiment_pipeline(num_features: int = NUM_FEATURES, smoothing: float = 1.0) -> Pipeline:
    tokenizer = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=TOKEN_PATTERN, gaps=False,
                               toLowercase=True, minTokenLength=1)
    features = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=num_features, binary=True)
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", weightCol="_weight", smoothing=smoothing,
                    modelType="multinomial", predictionCol="_prediction", probabilityCol="_probability",
                    rawPredictionCol="_raw")
    return Pipeline(stages=[tokenizer, features, nb])


def with_class_weights(labelled: DataFrame) -> DataFrame:
    """Numeric label and an inverse-frequency weight per class (two counts reach the driver)."""
    counts = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = float(sum(counts.values())) or 1.0
    weight = F.lit(1.0)
    for lab, n in counts.items():
        weight = F.when(F.col("label") == lab, F.lit(total / (len(counts) * n))).otherwise(weight)
    return labelled.withColumn("_label", (F.col("label") == POSITIVE).cast("double")).withColumn("_weight", weight)


def train(labelled_training: DataFrame, num_features: int = NUM_FEATURES) -> PipelineModel:
    text = labelled_training.where(F.col("reviewText").isNotNull()).withColumn("_text", F.col("reviewText"))
    return sentiment_pipeline(num_features).fit(with_class_weights(text))


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Append ``predicted_sentiment`` (negative or positive) from text alone."""
    scored = model.transform(reviews.withColumn("_text", F.coalesce(F.col("reviewText"), F.lit(""))))
    label = F.when(F.col("_prediction") == 1.0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE))
    return scored.select(*reviews.columns, label.alias("predicted_sentiment"))


class TrainedScorer:
    """Scorer interface for the fact table backed by a fitted pipeline."""

    def __init__(self, model: PipelineModel):
        self.model = model

    def add_score(self, df: DataFrame, text: str = "reviewText", score_col: str = "score",
                  label_col: str = "predicted_sentiment") -> DataFrame:
        renamed = df.withColumnRenamed(text, "reviewText") if text != "reviewText" else df
        out = predict(self.model, renamed).withColumnRenamed("predicted_sentiment", label_col)
        return out.withColumnRenamed("reviewText", text) if text != "reviewText" else out


def train_and_label_held_out(clean_reviews_df: DataFrame, model_path: str) -> DataFrame:
    """Train on star labels of the non-held-out rows, save the model to the new
    path ``model_path``, reload it and label the held-out rows from their text."""
    labelled = star_labels(clean_reviews_df).select("review_id", "reviewText", "label")
    # Class counts, training and scoring each read the labelled texts.
    labelled = stage(labelled, run_dir(labelled.sparkSession, "labelled-reviews"))
    model = train(labelled.where(~is_held_out()))
    model.write().save(model_path)
    reloaded = PipelineModel.load(model_path)
    held = labelled.where(is_held_out())
    return predict(reloaded, held).select("review_id", "label", "predicted_sentiment")
