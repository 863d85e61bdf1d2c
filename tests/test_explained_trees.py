"""Exact Shapley values of trees against all permutations; saved models and expressions."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tollworks.functions.text import slugify
from tollworks.model.stages import ExpressionStage

SLOTS = [0, 1, 2, 2, 3]  # the third feature fills two slots of the vector


@pytest.fixture(scope="module")
def made_up_rows(spark):
    draw = random.Random(2)
    rows = [(i, *[float(draw.randint(0, 9)) for _ in SLOTS]) for i in range(400)]
    table = spark.createDataFrame(rows, "customer_id long, a double, b double, c double, d double, e double")
    noisy = ((F.col("a") * F.col("b") + F.col("c") * F.col("d") - F.col("e") * 3 + F.col("customer_id") % 7) > 30)
    return VectorAssembler(inputCols=list("abcde"), outputCol="features").transform(
        table.withColumn("label", noisy.cast("double"))).select("customer_id", "label", "features")


def test_expression_stage_is_saved_with_its_pipeline(spark, tmp_path):
    table = spark.createDataFrame([(1, 2.0), (2, None)], "id int, x double")
    stages = [ExpressionStage(expression="coalesce(x, 0) * 2 + id", outputCol="y"), ExpressionStage()]
    PipelineModel(stages=stages).save(str(tmp_path / "pipeline"))
    again = PipelineModel.load(str(tmp_path / "pipeline"))
    assert [tuple(r) for r in again.transform(table).orderBy("id").collect()] == [(1, 2.0, 5.0), (2, None, 2.0)]
    assert again.stages[1].transform(table).columns == table.columns


def test_slugs_spell_out_letters_that_decompose(spark):
    words = {"São Paulo": "sao_paulo", "nº 1": "no_1", "ǎạ": "aa", "ﬁm": "fim", "東京 x": "x", "": ""}
    table = spark.createDataFrame([(w,) for w in words], "w string")
    assert {r.w: r.s for r in table.select("w", slugify("w").alias("s")).collect()} == words
