"""Predict a post's category from its text and tags with a Spark ML pipeline.

Training reads the serving table's history; the fitted pipeline is saved so that
the stream job can load it and score new posts. Features are hashed word counts
of the title, the description and the tags, so the feature space has a fixed size
whatever the vocabulary; multinomial naive Bayes trains in one pass over the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import split_tags, trim_space
from postflow.plans.common import serving, topic_posts
from postflow.session import run_dir


def post_text(title, description, tags) -> F.Column:
    """One text of a post's title, description and tag list (tags as an array)."""
    return F.concat_ws(
        " ",
        F.coalesce(title, F.lit("")),
        F.coalesce(description, F.lit("")),
        F.array_join(F.coalesce(tags, F.array()), " "),
    )


def category_pipeline(num_features: int = 1 << 18, smoothing: float = 1e-4) -> Pipeline:
    """Tokens of ``text`` hashed into counts, then multinomial naive Bayes on ``y``."""
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="y", modelType="multinomial", smoothing=smoothing)
    return Pipeline(stages=[tokens, tf, nb])


def training_rows(stored: DataFrame) -> DataFrame:
    """Labelled examples: category trimmed and lower-cased; features from text only."""
    return stored.filter(F.col("category").isNotNull()).select(
        F.lower(trim_space("category")).alias("label"),
        post_text(F.col("title"), F.col("description"), F.col("tag_list")).alias("text"),
    )


def train_category_model(stored: DataFrame, path: str) -> PipelineModel:
    """Fit the model on serving rows and save it at ``path``.

    The saved pipeline maps ``text`` to ``predicted_category`` and needs no label.
    """
    rows = training_rows(stored)
    labels = StringIndexer(inputCol="label", outputCol="y").fit(rows)
    fitted = category_pipeline().fit(labels.transform(rows))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels.labels)
    model = PipelineModel(stages=[*fitted.stages, to_label])
    model.write().overwrite().save(path)
    return model


def predict_categories(model: PipelineModel, posts: DataFrame, keys=("partition", "offset")) -> DataFrame:
    """Label posts (raw fields: title, description, tag_list text) with a category."""
    text = post_text(F.col("title"), F.col("description"), split_tags("tag_list"))
    scored = model.transform(posts.select(*keys, text.alias("text")))
    return scored.select(*keys, "predicted_category")


def category_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Train on the serving table, save the model, label the topic's posts."""
    path = f"{run_dir(spark, 'category_model')}/model"
    train_category_model(serving(spark, base), path)
    model = PipelineModel.load(path)
    posts = topic_posts(spark, base, ("category", "title", "description", "tag_list")).filter(
        F.col("category").isNotNull()
    )
    return predict_categories(model, posts)
