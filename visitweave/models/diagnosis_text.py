"""Predict diagnosis groups from free-text notes, so that uncoded visits can be counted too."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from visitweave.functions.clinical import diagnosis_group, holds
from visitweave.functions.times import timestamp_ntz_literal
from visitweave.operators.prepare import dedupe_episodes
from visitweave.schema import DIAGNOSIS
from visitweave.storage import checkpoint
from visitweave.visits import Visits

_NUM_FEATURES = 2**15
_SMOOTHING = 0.1


def _char_ngrams(note: Column) -> Column:
    """Extract all character 4-grams from a note. A typo leaves most of them intact."""
    normalised = regexp_replace(
        concat(lit(" "), note, lit(" ")), r"[^\p{L}\p{N}]+", " "
    )
    return regexp_extract_all(normalised, lit("(?=(.{4}))"), 1)


def classify_diagnosis_text(visits: Visits, cutoff_date: date) -> DataFrame:
    """Predict a diagnosis group for every note outside the training set, using naive Bayes.

    The model is trained on coded visits that arrived before `cutoff_date`. If there are none,
    `predicted_group` is null.
    """
    episodes = dedupe_episodes(visits.records("text_dx", DIAGNOSIS)).dropna(
        subset="text_dx"
    )
    known_group = diagnosis_group(col(DIAGNOSIS))
    is_training = known_group.isNotNull() & holds(
        col("arrival_dtg") < timestamp_ntz_literal(cutoff_date)
    )
    notes = checkpoint(
        episodes.select(
            "source_row",
            known_group.alias("known_group"),
            lower("text_dx").alias("note"),
            is_training.alias("teaches"),
        )
    )
    # Many visits share a note, so tokenize and hash each distinct note once and weight it by count.
    training_df = checkpoint(
        notes.where("teaches").groupBy("note", "known_group").count()
    )
    scoring_df = notes.where(~col("teaches"))
    if training_df.isEmpty():
        predictions = scoring_df.withColumn("predicted_group", lit(None).cast("string"))
    else:
        terms = _char_ngrams(col("note"))
        label_indexer = StringIndexer(inputCol="known_group", outputCol="label").fit(
            training_df
        )
        stages = [
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=_SMOOTHING, weightCol="count"),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_group",
                labels=label_indexer.labels,
            ),
        ]
        model = Pipeline(stages=stages).fit(
            label_indexer.transform(training_df).withColumn("terms", terms)
        )
        predictions = model.transform(scoring_df.withColumn("terms", terms))
    return predictions.select("source_row", "known_group", "predicted_group")
