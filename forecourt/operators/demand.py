"""Daily demand model: units sold as a linear function of discount, traffic and weekday.

The pipeline indexes the weekday name (most frequent first), packs four
features, splits rows into training and holdout by a hash of their key, fits
ordinary least squares with an intercept, and scores rows.

Scale notes:

* the global models are fitted with MLlib, which sums up what it needs across
  partitions;
* per-site models are fitted from per-group
  sufficient statistics (sums of x_i*x_j and x_i*y) computed by one Spark
  aggregation, so a group of any size reduces to 21 numbers before anything
  leaves the executors;
* the split is a hash of ``site_id|Date``: repeatable across runs and
  partitionings, and reproducible in other engines.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions.columns import business_date, is_iso_date, split_bucket
from forecourt.schema import SALE_TYPES

LABEL = "QtySold"
FEATURES = ("Discount", "TotCustCount", "DayVal", "IndoorCustCount")
FEATURE_COLS = ("f_discount", "f_totcust", "f_dayval", "f_indoor")
COEF_COLS = ("c_discount", "c_totcust", "c_dayval", "c_indoor")
REQUIRED = (LABEL, "Discount", "TotCustCount", "Day", "IndoorCustCount")


def index_category(df: DataFrame, input_col: str = "Day", output_col: str = "DayVal") -> DataFrame:
    """Index ``input_col`` by frequency, most frequent first, ties by value ascending.

    Values are taken as stored (case and spaces distinguish). NULL gets a
    NULL index. The label list is fitted over every row, before any split.
    """
    indexer = StringIndexer(
        inputCol=input_col,
        outputCol=output_col,
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )
    model = indexer.fit(df.where(F.col(input_col).isNotNull()))
    indexed = model.transform(df)
    return indexed.withColumn(
        output_col, F.when(F.col(input_col).isNull(), None).otherwise(F.col(output_col))
    )


def assemble_features(df: DataFrame) -> DataFrame:
    """Complete observations with ``label`` and the four ordered features as doubles."""
    complete = df.where(F.col("DayVal").isNotNull())
    for c in REQUIRED:
        complete = complete.where(F.col(c).isNotNull())
    return complete.select(
        "site_id",
        "Date",
        F.col(LABEL).cast("double").alias("label"),
        *[F.col(src).cast("double").alias(dst) for src, dst in zip(FEATURES, FEATURE_COLS)],
    )


def holdout_flag(key_cols: Sequence[str] = ("site_id", "Date")) -> Column:
    """True for about one row in ten: MD5 bucket of the key divisible by 10."""
    return (split_bucket(*key_cols) % 10) == 0


def train_holdout_split(features: DataFrame) -> DataFrame:
    """Adds ``holdout``; the split depends only on each row's key."""
    return features.withColumn("holdout", holdout_flag())


def _vectors(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURE_COLS), outputCol="features").transform(features)


def fit_demand_model(train: DataFrame) -> LinearRegressionModel:
    """Ordinary least squares with an intercept and no regularisation."""
    lr = LinearRegression(
        featuresCol="features",
        labelCol="label",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        solver="normal",
    )
    return lr.fit(_vectors(train))


def coefficients(model: LinearRegressionModel, spark) -> DataFrame:
    """One row: intercept and the four coefficients."""
    coefs = [float(c) for c in model.coefficients]
    row = [float(model.intercept), *coefs]
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in ("intercept", *COEF_COLS)])
    return spark.createDataFrame([row], schema)


def predict_demand(model: LinearRegressionModel, features: DataFrame) -> DataFrame:
    """``site_id, Date, label, prediction`` for every row of ``features``.

    The prediction is written out as the model's linear formula, which Spark
    evaluates as a plain column expression.
    """
    pred = F.lit(float(model.intercept))
    for c, w in zip(FEATURE_COLS, model.coefficients):
        pred = pred + F.lit(float(w)) * F.col(c)
    return features.select("site_id", "Date", "label", pred.alias("prediction"))


def demand_regression(observations: DataFrame) -> tuple[DataFrame, LinearRegressionModel | None]:
    """Index, assemble, split, fit on training rows; return holdout predictions and the model."""
    feats = train_holdout_split(assemble_features(index_category(observations)))
    train = feats.where(~F.col("holdout"))
    hold = feats.where(F.col("holdout"))
    model = fit_demand_model(train)
    return predict_demand(model, hold), model


def model_metrics(predictions: DataFrame) -> DataFrame:
    """``n, rmse, mae, r2`` of predictions against labels; NULL metrics for no rows."""
    err = F.col("prediction") - F.col("label")
    stats = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.sum(F.abs(err)).alias("sae"),
        F.sum("label").alias("sy"),
        F.sum(F.col("label") * F.col("label")).alias("syy"),
    )
    n = F.col("n").cast("double")
    sst = F.col("syy") - F.col("sy") * F.col("sy") / n
    return stats.select(
        "n",
        F.when(F.col("n") > 0, F.sqrt(F.col("sse") / n)).alias("rmse"),
        F.when(F.col("n") > 0, F.col("sae") / n).alias("mae"),
        F.when((F.col("n") > 0) & (sst != 0), 1 - F.col("sse") / sst).alias("r2"),
    )


# -- sufficient statistics ------------------------------------------------------

_X = ("one", *FEATURE_COLS)


def gram_statistics(features: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: row count and the sums x_i*x_j and x_i*y over ``(1, features)``.

    This is the only pass over the observations a least-squares fit needs.
    """
    x = [F.lit(1.0)] + [F.col(c) for c in FEATURE_COLS]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i in range(len(x)):
        aggs.append(F.sum(x[i] * F.col("label")).alias(f"xy_{i}"))
        for j in range(i, len(x)):
            aggs.append(F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}"))
    aggs.append(F.sum(F.col("label") * F.col("label")).alias("yy"))
    grouped = features.groupBy(*group_cols) if group_cols else features.groupBy()
    return grouped.agg(*aggs)


def _unpack(stats: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    k = len(_X)
    xx = np.zeros((k, k))
    xy = np.zeros(k)
    for i in range(k):
        xy[i] = stats[f"xy_{i}"]
        for j in range(i, k):
            xx[i, j] = xx[j, i] = stats[f"xx_{i}_{j}"]
    return xx, xy


def solve_least_squares(stats: pd.Series) -> np.ndarray:
    """Intercept and coefficients from the Gram sums; minimum-norm when collinear."""
    xx, xy = _unpack(stats)
    return np.linalg.lstsq(xx, xy, rcond=None)[0]


def demand_regression_by_site(features: DataFrame, min_train_rows: int = 10) -> DataFrame:
    """One OLS model per site from its training rows; sites with fewer rows are skipped.

    Each site's observations are reduced to its Gram sums by a Spark
    aggregation; only those 21 numbers per site reach the small solve.
    """
    stats = gram_statistics(features.where(~F.col("holdout")), ["site_id"]).where(
        F.col("rows") >= min_train_rows
    )
    out_schema = T.StructType(
        [T.StructField("site_id", T.StringType()), T.StructField("train_rows", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in ("intercept", *COEF_COLS)]
    )

    def solve(batches):
        for pdf in batches:
            rows = []
            for _, s in pdf.iterrows():
                beta = solve_least_squares(s)
                rows.append([s["site_id"], int(s["rows"]), *[float(v) for v in beta]])
            yield pd.DataFrame(rows, columns=out_schema.fieldNames())

    return stats.mapInPandas(solve, out_schema)


def elastic_net_coefficients(train: DataFrame, reg: float = 0.1, alpha: float = 0.5) -> DataFrame:
    """Elastic-net intercept and coefficients on unscaled features (one row).

    Minimises (1/2N)|y - b0 - Xb|^2 + reg * (alpha * |b|_1 + (1 - alpha) / 2 * |b|^2). MLlib
    scales the label to unit deviation but its squared penalty by only one factor of it,
    hence the correction.
    """
    spread = train.agg(F.stddev_samp("label")).first()[0] or 1.0
    absolute, squared = reg * alpha, reg * (1 - alpha) * spread
    lr = LinearRegression(
        featuresCol="features",
        labelCol="label",
        regParam=absolute + squared,
        elasticNetParam=absolute / (absolute + squared),
        standardization=False,
        solver="l-bfgs",
        tol=1e-14,
        maxIter=10_000,
    )
    return coefficients(lr.fit(_vectors(train)), train.sparkSession)


def validation_flag(train_weight: float = 0.8, validation_weight: float = 0.2) -> Column:
    """True for the validation share of the rows, by the key digits that the holdout split leaves unused."""
    share = train_weight / (train_weight + validation_weight)
    return split_bucket("site_id", "Date", first_digit=9) / F.lit(2.0**32) >= share


def solve_ridge(stats: pd.Series, penalty: float) -> np.ndarray:
    """Minimise (1/2N)|y - b0 - Xb|^2 + penalty/2*|b|^2 from the Gram sums, b0 unpenalised."""
    xx, xy = _unpack(stats)
    n = xx[0, 0]
    ridge = n * penalty * np.diag([0.0] + [1.0] * (len(xy) - 1))
    return np.linalg.lstsq(xx + ridge, xy, rcond=None)[0]


def select_demand_model(
    features: DataFrame, penalties: Sequence[float] = (0.1, 1.0, 10.0), weights: tuple[float, float] = (0.8, 0.2)
) -> DataFrame:
    """Choose the ridge penalty with the smallest validation error, and measure it on the holdout.

    One pass sums up the training rows for all penalties, and another one
    measures all models, so the number of penalties adds no passes.
    """
    schema = "penalty double, validation_rmse double, chosen boolean, holdout_rmse double"
    spark = features.sparkSession
    split = features.withColumn("validation", ~F.col("holdout") & validation_flag(*weights))
    stats = gram_statistics(split.where(~F.col("holdout") & ~F.col("validation"))).toPandas().iloc[0]
    if stats["rows"] == 0:
        return spark.createDataFrame([], schema)
    errors = []
    for i, penalty in enumerate(penalties):
        b = [float(v) for v in solve_ridge(stats, penalty)]
        miss = F.col("label") - sum((F.lit(w) * F.col(c) for w, c in zip(b[1:], FEATURE_COLS)), F.lit(b[0]))
        for part in ("validation", "holdout"):
            errors.append(F.sqrt(F.avg(F.when(F.col(part), miss * miss))).alias(f"{part}_{i}"))
    measured = split.agg(*errors).first()
    found = [(measured[f"validation_{i}"], -p, i) for i, p in enumerate(penalties) if measured[f"validation_{i}"] is not None]
    best = min(found)[2] if found else None
    rows = [
        (float(p), measured[f"validation_{i}"], i == best, measured[f"holdout_{i}"] if i == best else None)
        for i, p in enumerate(penalties)
    ]
    return spark.createDataFrame(rows, schema)


# -- demand observations derived from transactions -------------------------------


def demand_from_transactions(txns: DataFrame) -> DataFrame:
    """Daily demand per site in the demand table's layout, from sale transactions.

    Each document is first reduced to a few numbers with array functions
    (units on ``plu`` lines, line total, loyalty discount), so no line is
    exploded or shuffled; only one row per transaction reaches the daily
    aggregation.
    """
    lines = F.col("trans.trLines.trLine")
    plu_qty = F.filter(lines, lambda l: (l["type"] == "plu") & l["trlQty"].isNotNull())
    totals = F.filter(lines, lambda l: l["trlLineTot"].isNotNull())
    discounts = F.filter(
        F.flatten(F.filter(lines.getField("trloPPGDisc"), lambda d: d.isNotNull())),
        lambda d: d["PPGTotDisc"].isNotNull(),
    )

    def total(arr: Column, field: str, dtype: str) -> Column:
        summed = F.aggregate(
            arr, F.lit(0).cast(dtype), lambda acc, x: (acc + x[field]).cast(dtype)
        )
        return F.when(F.size(arr) > 0, summed)

    per_txn = txns.where(F.col("trans.type").isin(list(SALE_TYPES))).select(
        "site_id",
        business_date().alias("Date"),
        total(plu_qty, "trlQty", "decimal(28,3)").alias("qty"),
        total(totals, "trlLineTot", "decimal(28,2)").alias("line_tot"),
        total(discounts, "PPGTotDisc", "decimal(28,2)").alias("disc"),
        F.coalesce(F.col("trans.trHeader.cashier.value") != F.lit("OUTDOOR"), F.lit(True)).alias(
            "indoor"
        ),
    )
    daily = (
        per_txn.where(F.col("Date").isNotNull())
        .groupBy("site_id", "Date")
        .agg(
            F.sum("qty").alias("qty"),
            F.sum("line_tot").alias("line_tot"),
            F.sum("disc").alias("disc"),
            F.count(F.lit(1)).alias("TotCustCount"),
            F.count(F.when(F.col("indoor"), 1)).alias("IndoorCustCount"),
        )
    )
    weekday = F.when(
        is_iso_date(F.col("Date")), F.date_format(F.try_to_date(F.col("Date"), "yyyy-MM-dd"), "EEEE")
    )
    # A day with no plu line sold no units, and one without loyalty lines gave
    # no discount: both are 0, not unknown.
    disc = F.coalesce(F.col("disc"), F.lit(0)).cast("double")
    return daily.select(
        "site_id",
        "Date",
        F.coalesce(F.col("qty"), F.lit(0)).cast("bigint").alias("QtySold"),
        F.try_divide(disc * 100, F.col("line_tot").cast("double")).alias("Discount"),
        "TotCustCount",
        weekday.alias("Day"),
        "IndoorCustCount",
    )


DEMAND_FROM_TXN_DOCS_SQL = r"""
WITH t AS (
  SELECT site_id, substr(trans.trHeader.date, 1, 10) AS Date, trans,
         coalesce(trans.trHeader.cashier.value <> 'OUTDOOR', TRUE) AS indoor
  FROM txn_docs WHERE trans.type IN ('sale', 'network sale')),
per_txn AS (
  SELECT site_id, Date, indoor,
         list_sum([l.trlQty FOR l IN trans.trLines.trLine IF l.type = 'plu']) AS qty,
         list_sum([l.trlLineTot FOR l IN trans.trLines.trLine]) AS line_tot,
         list_sum([d.PPGTotDisc FOR d IN flatten([coalesce(l.trloPPGDisc, []) FOR l IN trans.trLines.trLine])]) AS disc
  FROM t WHERE Date IS NOT NULL)
SELECT site_id, Date,
       CAST(trunc(coalesce(sum(qty), 0)) AS BIGINT) AS QtySold,
       100 * coalesce(sum(disc), 0)::DOUBLE / nullif(sum(line_tot)::DOUBLE, 0) AS Discount,
       count(*)::BIGINT AS TotCustCount,
       CASE WHEN regexp_full_match(Date, '\d{4}-\d{2}-\d{2}') AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL
            THEN dayname(try_strptime(Date, '%Y-%m-%d')) END AS Day,
       count(*) FILTER (WHERE indoor)::BIGINT AS IndoorCustCount
FROM per_txn GROUP BY 1, 2
"""
