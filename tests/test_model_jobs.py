from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from riskloom.plans import (
    training,
)
from riskloom.sources.tables import read_table
from tests.support import pairwise_auc


def implied_class_weight(scores):
    """Infer the positive class weight, given that a fit's weighted train residuals sum to zero."""
    train = scores[scores.split == "train"]
    errors = (train.probability - train.target).abs().groupby(train.target).sum()
    return errors[0] / errors[1]


def read_csv_folder(path):
    return pd.concat(map(pd.read_csv, Path(path).glob("*.csv")), ignore_index=True)


def without_labelled_applicants(name, table):
    return table.filter(table["target"].is_null()) if name == "applications" else table


def holdout_auc(scores):
    test = scores[scores.split == "test"]
    return pairwise_auc(test.target, test.probability)


def test_full_size_production_model_exceeds_minimum_holdout_auc(spark, medium_data):
    scores = training.train_boosted(spark, medium_data).toPandas()
    assert scores.probability.between(0, 1).all() and holdout_auc(scores) > 0.65
