"""Profiles and data-quality checks against DuckDB and against direct counts."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from compare import duck_rows
from emporium.operators import profiling
from emporium.plans import jobs


def test_profile_matches_duckdb_statistics(spark, sf001, duck, cat001):
    profile = {(r["table_name"], r["column_name"]): r for r in jobs.table_profile(spark, sf001).collect()}
    for table in profiling.PROFILED_TABLES:
        df = cat001[table]
        n_rows, n_distinct_rows = duck_rows(duck, f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) FROM {table}")[0]
        for f in df.schema.fields:
            row = profile[(table, f.name)]
            c = f.name
            assert row["n_rows"] == n_rows and row["n_duplicate_rows"] == n_rows - n_distinct_rows
            missing, distinct = duck_rows(duck, f"SELECT count(*) FILTER (WHERE {c} IS NULL), count(DISTINCT {c}) FROM {table}")[0]
            assert (row["n_missing"], row["n_distinct"]) == (missing, distinct), (table, c)
            if f.dataType.simpleString() in ("int", "bigint", "double"):
                want = duck_rows(
                    duck,
                    f"SELECT min({c}), max({c}), avg({c}), stddev_samp({c}), quantile_cont({c}, 0.25), "
                    f"quantile_cont({c}, 0.5), quantile_cont({c}, 0.75), count(*) FILTER (WHERE {c} = 0) FROM {table}",
                )[0]
                got = (row["min_value"], row["max_value"], row["mean"], row["stddev"], row["q1"], row["median"], row["q3"], row["n_zeros"])
                for g, w in zip(got, want):
                    assert g == pytest.approx(float(w), rel=1e-9, abs=1e-9), (table, c)
            else:
                assert row["mean"] is None and row["n_zeros"] is None


def test_approximate_profile_stays_within_its_bounds(spark, sf001):
    exact = {(r["table_name"], r["column_name"]): r for r in jobs.table_profile(spark, sf001).collect()}
    approx = {(r["table_name"], r["column_name"]): r for r in jobs.table_profile_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        for col in ("n_rows", "n_duplicate_rows", "n_missing", "min_value", "max_value", "n_zeros"):
            assert a[col] == e[col], (key, col)
        assert abs(a["n_distinct"] - e["n_distinct"]) <= 0.05 * e["n_distinct"], key


def test_correlations_match_pairwise_complete_pearson(spark, cat001):
    rows = profiling.profile_correlations({"products": cat001["products"]}).collect()
    pdf = cat001["products"].toPandas()
    assert len(rows) == 21
    for r in rows:
        pair = pdf[[r["column_a"], r["column_b"]]].dropna()
        assert r["n_pairs"] == len(pair)
        want = pair[r["column_a"]].corr(pair[r["column_b"]])
        assert r["pearson"] == pytest.approx(want, rel=1e-9)


def test_correlation_of_a_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    row = profiling.profile_correlations_of(df, "t").first()
    assert row["n_pairs"] == 2 and row["pearson"] is None


def test_missing_values_add_up_to_row_counts(spark, sf001, cat001):
    rows = jobs.missing_values(spark, sf001).collect()
    counts = {name: df.count() for name, df in cat001.items()}
    assert len(rows) == sum(len(df.columns) for df in cat001.values())
    for r in rows:
        assert r["n_present"] + r["n_missing"] == counts[r["table_name"]]


def test_timestamp_detection_and_conversion(spark):
    df = spark.createDataFrame(
        [("a", "2022-01-01 10:00:00", None), ("b", "2022-02-03 00:00:01", "x")], "id string, t string, u string"
    )
    det = {r["column_name"]: r for r in profiling.detect_timestamp_columns(df).collect()}
    assert det["t"]["is_timestamp"] and not det["id"]["is_timestamp"] and not det["u"]["is_timestamp"]
    converted = profiling.convert_timestamp_columns(df, profiling.detect_timestamp_columns(df))
    assert converted.schema["t"].dataType.simpleString() == "timestamp_ntz"
    assert converted.schema["id"].dataType.simpleString() == "string"


def test_describe_breaks_ties_by_smallest_value_and_reports_empty_columns(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None), ("c", None)], "k string, e string")
    rows = {r["column_name"]: r for r in profiling.describe_columns(df, ["k", "e"]).collect()}
    assert (rows["k"]["count"], rows["k"]["n_unique"], rows["k"]["top"], rows["k"]["freq"]) == (5, 3, "a", 2)
    assert (rows["e"]["count"], rows["e"]["n_unique"], rows["e"]["top"], rows["e"]["freq"]) == (0, 0, None, None)


def test_density_integrates_to_about_one(spark, cat001):
    from emporium.operators import orders, stats

    training = orders.order_training_data(cat001)
    dens = stats.grouped_density(training, "wait_time", "review_score").toPandas()
    for _, g in dens.groupby("group_value"):
        g = g.sort_values("point")
        assert len(g) == 200
        step = g["x"].iloc[1] - g["x"].iloc[0]
        assert g["density"].sum() * step == pytest.approx(1.0, abs=0.02)


def test_significant_coefficients_recover_planted_effects(spark):
    import random

    rng = random.Random(3)
    rows = []
    for _ in range(2000):
        x1, x2, x3 = rng.uniform(0, 10), rng.uniform(0, 10), rng.uniform(0, 10)
        rows.append((x1, x2, x3, 5.0 + 2.0 * x1 - 3.0 * x2 + rng.gauss(0, 1)))
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double")
    from emporium.operators import stats

    got = {r["variable"]: r for r in stats.significant_coefficients(df, "y", ["x1", "x2", "x3"]).collect()}
    assert set(got) >= {"x1", "x2", "intercept"}
    assert got["x1"]["coef"] == pytest.approx(2.0, abs=0.05)
    assert got["x2"]["coef"] == pytest.approx(-3.0, abs=0.05)
    assert got["intercept"]["coef"] == pytest.approx(5.0, abs=0.3)
    assert all(r["p_value"] < 0.05 for r in got.values())
    assert not math.isnan(got["x1"]["p_value"])


def test_join_cardinality_counts_rows_and_keys(spark, sf001, cat001):
    rows = {(r["table_name"], r["key_column"]): r for r in jobs.join_cardinality(spark, sf001).collect()}
    orders = cat001["shop_orders"]
    r = rows[("shop_orders", "order_id")]
    assert (r["n_rows"], r["n_distinct_keys"]) == (orders.count(), orders.select("order_id").distinct().count())


def test_least_squares_coefficients_match_numpy_on_the_order_features(cat001):
    import numpy as np

    from emporium.operators import orders, stats

    training = orders.order_training_data(cat001)
    cols = list(stats.COEFFICIENT_FEATURES)
    pdf = training.select(*cols, "wait_time").toPandas().dropna()
    x = np.column_stack([pdf[cols].to_numpy(dtype=float), np.ones(len(pdf))])
    y = pdf["wait_time"].to_numpy(dtype=float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    dof = len(y) - x.shape[1]
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (resid @ resid) / dof)
    # With over a thousand residual degrees of freedom the t distribution is
    # within 1e-3 of the normal one.
    p = [math.erfc(abs(b / s) / math.sqrt(2)) for b, s in zip(beta, se)]
    want = {name: (b, pv) for name, b, pv in zip([*cols, "intercept"], beta, p) if pv < 0.05}
    got = {r["variable"]: (r["coef"], r["p_value"]) for r in stats.significant_coefficients(training).collect()}
    close = {k for k, (_, pv) in want.items() if abs(pv - 0.05) < 2e-3}
    assert set(got) - close == set(want) - close
    for name in set(got) & set(want):
        assert got[name][0] == pytest.approx(want[name][0], rel=1e-6, abs=1e-9)
        assert got[name][1] == pytest.approx(want[name][1], abs=1e-3)


def test_timestamp_columns_are_written_converted(spark, tmp_path):
    rows = [("a", "2023-05-01 12:30:00", "2023-05-01 00:00:00"), ("b", None, "soon")]
    table = spark.createDataFrame(rows, "order_id string, bought string, note string")
    found = {r["column_name"]: tuple(r)[1:] for r in profiling.write_typed(table, str(tmp_path / "typed")).collect()}
    assert found == {"order_id": (2, 0, False), "bought": (1, 1, True), "note": (2, 1, False)}
    typed = spark.read.parquet(str(tmp_path / "typed"))
    assert [t for _, t in typed.dtypes] == ["string", "timestamp_ntz", "string"]
    assert sorted(map(tuple, typed.collect())) == [("a", datetime(2023, 5, 1, 12, 30), rows[0][2]), ("b", None, "soon")]
