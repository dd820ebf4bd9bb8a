"""Backoff classifiers that impute a ticket's missing category from the most specific feature seen in training.

The model is a table with one row per feature value, so it scales to every address in a country while still
being trained with a group-by and applied with a join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.text import normalize_for_comparison, words
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.ordering import first_per_key
from ticketmill.schema import TICKET_KEY
from ticketmill.storage.scratch import materialize


@dataclass(frozen=True)
class BackoffClassifier:
    """Predicts ``label`` from the text columns in ``inputs``, normalizing case and whitespace.

    ``clues`` maps the normalized inputs to backoff levels, from most to least specific; each level is an array of
    features. A final fallback level that matches every ticket is appended automatically.
    """

    label: str
    inputs: tuple[str, ...]
    clues: Callable[..., list[Column]]

    def learn(self, tickets: DataFrame) -> DataFrame:
        """Return the most frequent label (``predicted``) and its ``confidence`` for each ``level`` and ``clue``.

        Confidence is the label's relative frequency, smoothed by adding one to the denominator to avoid
        overconfidence in features seen only once or twice.
        """
        input_counts = (
            tickets.dropna(subset=self.label).groupBy(*self.inputs, self.label).count()
        )
        label_counts = (
            self._with_clues(input_counts)
            .groupBy("level", "clue", self.label)
            .agg(F.sum("count").alias("votes"))
        )
        return label_counts.groupBy("level", "clue").agg(
            F.min(F.struct(-F.col("votes"), self.label))[self.label].alias("predicted"),
            (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
        )

    def predict(self, model: DataFrame, tickets: DataFrame) -> DataFrame:
        """Return each ticket's id, ``actual`` label, ``predicted`` label and ``confidence``.

        The prediction and confidence are null if the model is empty. Many tickets share the same inputs,
        so each distinct combination is scored only once.
        """
        distinct_inputs = (
            tickets.select(*self.inputs)
            .distinct()
            .withColumn("case", F.struct(*self.inputs))
        )
        candidates = join_lookup(
            self._with_clues(distinct_inputs).select("case", "level", "clue"),
            model,
            ["level", "clue"],
            "case",
        )
        priority_order = [
            F.isnull("predicted"),
            F.asc("level"),
            F.desc("confidence"),
            F.asc("predicted"),
        ]
        predictions = first_per_key(candidates, ["case"], priority_order).select(
            "case.*", "predicted", "confidence"
        )
        labelled = join_lookup(
            tickets,
            materialize(predictions, "verdicts"),
            self.inputs,
            spread_by=TICKET_KEY,
        )
        return labelled.select(
            TICKET_KEY, F.col(self.label).alias("actual"), "predicted", "confidence"
        )

    def _with_clues(self, df: DataFrame) -> DataFrame:
        normalized_df = df.withColumns(
            {name: normalize_for_comparison(name) for name in self.inputs}
        )
        levels = F.array(*self.clues(*map(F.col, self.inputs)), F.array(F.lit("")))
        exploded_df = normalized_df.select(
            "*", F.posexplode(levels).alias("level", "clues")
        )
        return exploded_df.withColumn("clue", F.explode("clues")).dropna(subset="clue")


def _concat_features(first: Column, second: Column) -> Column:
    """Join two features with a tab, which never occurs in normalized text. Return null if either is null."""
    return F.concat(first, F.lit("\t"), second)


def _build_description_features(description: Column, agency: Column) -> list[Column]:
    terms = F.array_distinct(words(description))
    return [
        F.array(_concat_features(agency, description)),
        F.array(description),
        F.transform(terms, lambda term: _concat_features(agency, term)),
        F.array(agency),
        terms,
    ]


def _build_address_features(address: Column, neighbourhood: Column) -> list[Column]:
    street = F.regexp_replace(address, r"^[\d-]+ ", "")
    return [
        F.array(_concat_features(address, neighbourhood), address, neighbourhood),
        F.array(street),
    ]


COMPLAINT_TYPE_CLASSIFIER = BackoffClassifier(
    "complaint_type", ("description", "agency"), _build_description_features
)
BOROUGH_CLASSIFIER = BackoffClassifier(
    "borough", ("incident_address", "city"), _build_address_features
)
