"""Threshold rules that turn numbers into scores and bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Confidence rule: at least this many complete points, and coverage thresholds.
MIN_POINTS = 30
LOW_COVERAGE = 0.6
HIGH_COVERAGE = 0.8

# Sentiment cut: strictly above +0.05 is positive, strictly below -0.05 negative.
SENTIMENT_CUT = 0.05


def confidence_score(points: Column, coverage: Column) -> Column:
    """0 below 30 points or 60% coverage, 1 from 80% coverage, linear in between."""
    return (
        F.when((points < MIN_POINTS) | (coverage < LOW_COVERAGE), F.lit(0.0))
        .when(coverage >= HIGH_COVERAGE, F.lit(1.0))
        .otherwise((coverage - LOW_COVERAGE) / (HIGH_COVERAGE - LOW_COVERAGE))
    )


def quality_band(coverage: Column) -> Column:
    """'High' above 0.8 coverage, 'Medium' above 0.6, else 'Low'."""
    return F.when(coverage > HIGH_COVERAGE, "High").when(coverage > LOW_COVERAGE, "Medium").otherwise("Low")


def priority_band(mean_outcome: Column) -> Column:
    """'High' above 50, 'Medium' above 20, else 'Low' (also for NULL)."""
    return F.when(mean_outcome > 50, "High").when(mean_outcome > 20, "Medium").otherwise("Low")


def importance_band(importance: Column) -> Column:
    """'low' below 0.05, 'medium' below 0.1, else 'high'."""
    return F.when(importance < 0.05, "low").when(importance < 0.1, "medium").otherwise("high")


def sentiment_label(score: Column) -> Column:
    """'Positive' above +0.05, 'Negative' below -0.05, 'Neutral' between; NULL stays NULL."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score > SENTIMENT_CUT, "Positive")
        .when(score < -SENTIMENT_CUT, "Negative")
        .otherwise("Neutral")
    )
