"""The boosting's samples depend on the rows alone."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from emporium.models.huber import HuberBoostingParams, _drawn, fit_huber_boosting


def test_samples_do_not_depend_on_partitions(spark):
    rows = spark.range(4000).select(array_to_vector(F.array(F.col("id") * 1.0)).alias("_x"), (F.col("id") * 2.0).alias("_y"))
    few, many = ({r["_y"] for r in rows.repartition(n).where(_drawn(7, 0.6)).collect()} for n in (1, 9))
    assert few == many and 0.55 < len(few) / 4000 < 0.65


def test_boosting_fits(spark):
    rows = spark.range(300).select(array_to_vector(F.array(F.col("id") * 1.0)).alias("features_vec"), (F.col("id") * 2.0).alias("label"))
    model = fit_huber_boosting(rows, HuberBoostingParams(n_trees=2))
    assert 250 < model.init < 350
