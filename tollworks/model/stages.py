"""A pipeline stage for a user's own column expression."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ExpressionStage(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds or replaces ``outputCol`` by a SQL expression over the table's columns.

    The expression is kept as text, so the stage is saved and reloaded with its pipeline.  Without
    an expression the stage passes every table through unchanged.
    """

    expression = Param(Params._dummy(), "expression", "SQL expression of the new column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, expression: str = "", outputCol: str | None = None):
        super().__init__()
        self._setDefault(expression="")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = self.getOrDefault(self.expression)
        return dataset.withColumn(self.getOutputCol(), F.expr(text)) if text else dataset
