"""Registry of numbered click classifier versions, with at most one champion."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from clicksieve.models.classifier import ClickClassifier
from clicksieve.sources import files

_IS_CHALLENGER = "is_challenger"
