"""Metrics, curves and model selection based on logged scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcast.concurrency import run_concurrently
from launchcast.functions.numbers import format_fixed_point
from launchcast.operators import metrics
from launchcast.operators.sampling import TEST, VALIDATION
from launchcast.sources.tables import read_table

MODEL_AND_SPLIT = ("model", "split")
COMPARED_METRICS = ("roc_auc", "pr_auc", "precision", "recall", "f1")
