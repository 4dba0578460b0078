"""Statistical summaries: significant regression coefficients and grouped densities."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.orders import ORDER_TRAINING_DATA_SQL

COEFFICIENT_FEATURES = (
    "review_score",
    "number_of_products",
    "number_of_sellers",
    "price",
    "freight_value",
    "distance_seller_customer",
)


def significant_coefficients(
    df: DataFrame,
    target: str = "wait_time",
    features: Sequence[str] = COEFFICIENT_FEATURES,
    alpha: float = 0.05,
) -> DataFrame:
    """Ordinary least squares of ``target`` on an intercept and ``features``; terms with p < alpha.

    The fit is Spark ML's normal-equation solver, which aggregates the
    Gram matrix across executors; only the coefficients, one per term, come
    back to the driver. Two-sided p-values come from the t statistics with
    n - (terms) residual degrees of freedom. Rows are sorted by signed
    coefficient, largest first.
    """
    cols = list(features)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols], F.col(target).cast("double").alias("_y"))
    data = data.dropna()
    # The fit and its summary statistics each pass over the rows; keep them
    # until the coefficients and p-values are on the driver.
    assembled = VectorAssembler(inputCols=cols, outputCol="_x").transform(data).persist()
    model = LinearRegression(
        featuresCol="_x",
        labelCol="_y",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    ).fit(assembled)
    names = [*cols, "intercept"]
    coefs = [*map(float, model.coefficients), float(model.intercept)]
    # Spark lists the intercept's statistics last.
    pvalues = [float(p) for p in model.summary.pValues]
    assembled.unpersist()
    rows = [(n, c, p) for n, c, p in zip(names, coefs, pvalues) if p < alpha]
    rows.sort(key=lambda r: -r[1])
    return df.sparkSession.createDataFrame(rows, "variable string, coef double, p_value double")


FIVE_STAR_FEATURES = (
    "wait_time",
    "delay_vs_expected",
    "number_of_products",
    "number_of_sellers",
    "price",
    "freight_value",
    "distance_seller_customer",
)


def significant_odds(
    df: DataFrame,
    target: str = "dim_is_five_star",
    features: Sequence[str] = FIVE_STAR_FEATURES,
    alpha: float = 0.05,
) -> DataFrame:
    """Logistic model of ``target`` being 1, without penalty; terms with p < alpha.

    ``coef`` is the change in log-odds per unit of a feature. Every step of the
    fit sums a small matrix over the executors. P-values are two-sided, from
    coefficients over their standard errors against the normal distribution.
    Rows with a NULL feature are left out.
    """
    cols = list(features)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols], F.col(target).cast("double").alias("_y"))
    assembled = VectorAssembler(inputCols=cols, outputCol="_x").transform(data.dropna()).persist()
    model = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="_x", labelCol="_y", regParam=0.0, tol=1e-10, maxIter=100
    ).fit(assembled)
    coefs = [*map(float, model.coefficients), float(model.intercept)]
    # Spark lists the intercept's statistics last.
    pvalues = [float(p) for p in model.summary.pValues]
    assembled.unpersist()
    rows = [(n, c, p) for n, c, p in zip([*cols, "intercept"], coefs, pvalues) if p < alpha]
    return df.sparkSession.createDataFrame(rows, "variable string, coef double, p_value double")


#: Parts into which the values of a group are dealt, so that a hot group is summed in many tasks.
DENSITY_PARTS = 64


def grouped_density(
    df: DataFrame,
    variable: str,
    dimension: str,
    points: int = 200,
) -> DataFrame:
    """Gaussian kernel density of ``variable`` per value of ``dimension``, as grid points.

    Scott's bandwidth h = s * n^(-1/5); the grid runs from min - 3h to max + 3h.
    Groups with fewer than two values or no spread give no rows. Equal values
    are counted first. Groups meet their statistics in ``DENSITY_PARTS`` parts,
    and only each part's sums per grid point are shuffled.
    """
    values = df.select(F.col(dimension).alias("group_value"), F.col(variable).cast("double").alias("_v")).filter(
        F.col("group_value").isNotNull() & F.col("_v").isNotNull()
    )
    stats = (
        values.groupBy("group_value")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.stddev_samp("_v").alias("_s"),
            F.min("_v").alias("_min"),
            F.max("_v").alias("_max"),
        )
        .filter((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
        .withColumn("_lo", F.col("_min") - 3 * F.col("_h"))
        .withColumn("_step", ((F.col("_max") + 3 * F.col("_h")) - F.col("_lo")) / F.lit(float(points - 1)))
    )
    x = F.col("_lo") + F.col("point") * F.col("_step")
    kernel = F.exp(-0.5 * F.pow((x - F.col("_v")) / F.col("_h"), 2))
    counted = values.groupBy("group_value", "_v").agg(F.count(F.lit(1)).alias("_times"))
    counted = counted.withColumn("_part", F.pmod(F.xxhash64("_v"), F.lit(DENSITY_PARTS)))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DENSITY_PARTS - 1).cast("long")))
    grids = stats.select("group_value", "_h", "_lo", "_step", parts.alias("_part"))
    contributions = counted.join(grids, ["group_value", "_part"]).withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    sums = contributions.groupBy("group_value", "point").agg(F.sum(kernel * F.col("_times")).alias("_k"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return sums.join(stats, "group_value").select(
        F.col("group_value").cast("int").alias("group_value"),
        F.col("point").cast("int").alias("point"),
        (F.col("_lo") + F.col("point") * F.col("_step")).alias("x"),
        (F.col("_k") / norm).alias("density"),
    )


# The same results as DuckDB SQL over the tables (as views of their names); tests
# compare each query with its statement.

GROUPED_DENSITY_SQL = f"""
WITH t AS ({ORDER_TRAINING_DATA_SQL}),
v AS (SELECT review_score AS g, wait_time AS v FROM t WHERE review_score IS NOT NULL AND wait_time IS NOT NULL),
s AS (
  SELECT g, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo_v, max(v) AS hi_v FROM v GROUP BY g
  HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s),
grid AS (
  SELECT h.*, j, (lo_v - 3 * h) + j * ((hi_v + 3 * h) - (lo_v - 3 * h)) / 199.0 AS x
  FROM h, range(0, 200) r(j)
)
SELECT CAST(grid.g AS INTEGER) AS group_value, CAST(grid.j AS INTEGER) AS point, grid.x,
  sum(exp(-0.5 * pow((grid.x - v.v) / grid.h, 2))) / (grid.n * grid.h * sqrt(2 * pi())) AS density
FROM grid JOIN v ON v.g = grid.g
GROUP BY grid.g, grid.j, grid.x, grid.n, grid.h
"""
