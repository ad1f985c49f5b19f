"""Soft voting, calibration and thresholding that turn ensemble member probabilities into labels."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, when

from flagstone.functions.numbers import clip, sigmoid
from flagstone.functions.rules import RuleSet

SAFE, MAYBE_HATE, HATE = LEVELS = ("SAFE", "MAYBE_HATE", "HATE")


def _validate_settings(weights: tuple[float, ...], low: float, high: float) -> None:
    if not (min(weights) >= 0 and abs(sum(weights) - 1) <= 1e-6):
        raise ValueError(f"The weights {weights} must be non-negative and sum to 1")
    if not 0 <= low < high <= 1:
        raise ValueError(f"The thresholds {low} and {high} break 0 <= low < high <= 1")


@dataclass(frozen=True)
class Calibrator:
    """Logistic calibration (Platt scaling) of the ensemble probability to the observed hate rate."""

    slope: float
    intercept: float

    def apply(self, probability: Column) -> Column:
        return sigmoid(self.slope * probability + self.intercept)


@dataclass(frozen=True)
class TwoModelVote:
    """Soft-voting ensemble of the lexical and semantic models. A score equal to a threshold gets the lower level."""

    members: ClassVar[tuple[str, ...]] = ("p_lr", "p_boost_semantic")

    lexical_weight: float = 0.3
    semantic_weight: float = 0.7
    low: float = 0.4
    high: float = 0.5
    min_hate_confidence: float = 0.6

    def __post_init__(self) -> None:
        _validate_settings(
            (self.lexical_weight, self.semantic_weight), self.low, self.high
        )

    def probability(self) -> Column:
        return self.lexical_weight * col("p_lr") + self.semantic_weight * col(
            "p_boost_semantic"
        )

    def is_hate(self) -> Column:
        """Return the binary prediction for column `p`; the `MAYBE_HATE` level counts as negative."""
        return col("p") > self.high

    def decide(self, scores_df: DataFrame) -> DataFrame:
        """Add `p`, `level`, `label`, `confidence`, and `served_label`, which downgrades low-confidence `HATE`."""
        p, level = col("p"), col("level")
        is_low_confidence_hate = (col("label") == HATE) & (
            col("confidence") < self.min_hate_confidence
        )
        return (
            scores_df.withColumn("p", self.probability())
            .withColumn(
                "level", (p > self.low).cast("int") + self.is_hate().cast("int")
            )
            .withColumn("label", get(lit(list(LEVELS)), level))
            .withColumn("confidence", F.round(get(array(1 - p, lit(0.5), p), level), 4))
            .withColumn(
                "served_label",
                when(is_low_confidence_hate, MAYBE_HATE).otherwise(col("label")),
            )
        )


@dataclass(frozen=True)
class ThreeModelVote:
    """Three-model soft vote with rules and calibration. A score equal to a threshold gets the higher level."""

    members: ClassVar[tuple[str, ...]] = ("p_lr", "p_boost_tfidf", "p_boost_semantic")

    weights: tuple[float, float, float] = (0.3, 0.3, 0.4)
    low: float = 0.4
    high: float = 0.55
    rules: RuleSet = RuleSet()
    calibrator: Calibrator | None = None

    def __post_init__(self) -> None:
        _validate_settings(self.weights, self.low, self.high)

    def probability(self) -> Column:
        first, *rest = (
            weight * col(name)
            for weight, name in zip(self.weights, self.members, strict=True)
        )
        return sum(rest, first)

    def label(self, probability: Column) -> Column:
        return (
            when(probability >= self.high, HATE)
            .when(probability >= self.low, MAYBE_HATE)
            .otherwise(SAFE)
        )

    def trace(self, scores_df: DataFrame) -> DataFrame:
        """Add the rule flags for `text`, plus `multiplier`, `raw_prob`, `final_prob` and `calibrated_prob`.

        Without a calibrator, `calibrated_prob` is null.
        """
        calibrated_prob = (
            self.calibrator.apply(col("final_prob"))
            if self.calibrator
            else lit(None).cast("double")
        )
        return (
            scores_df.withColumns(self.rules.flags(col("text")))
            .withColumns(
                {"multiplier": self.rules.multiplier(), "raw_prob": self.probability()}
            )
            .withColumn(
                "final_prob", clip(col("raw_prob") * col("multiplier"), 0.0, 1.0)
            )
            .withColumn("calibrated_prob", calibrated_prob)
        )

    def decide(self, scores_df: DataFrame) -> DataFrame:
        """Add the `trace` columns, `confidence` (calibrated if available) and the resulting `served_label`."""
        return (
            self.trace(scores_df)
            .withColumn("confidence", coalesce("calibrated_prob", "final_prob"))
            .withColumn("served_label", self.label(col("confidence")))
        )


# Calibrator for the saved model tables.
STANDARD_CALIBRATOR = Calibrator(slope=7.0, intercept=-4.0)
CALIBRATED_VOTE = ThreeModelVote(calibrator=STANDARD_CALIBRATOR)

# Offline evaluation weights the lexical model more heavily than serving does.
EVALUATION_VOTE = TwoModelVote(lexical_weight=0.4, semantic_weight=0.6)
