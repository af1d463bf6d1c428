"""Models over the loan book: default probability, scorecard weight refit
and borrower segments.

All use Spark ML estimators, so features are built and models trained on
the executors; nothing but fitted coefficients reaches the Spark driver.
Loans are split deterministically: a loan whose SHA-256 id starts with 0-3
(about a quarter) is held out for evaluation and never used for fitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import normalized_status
from ..functions.rules import DEFAULT_CARD, Scorecard
from ..session import saved
from .loans import single_row_per_loan

NUMERIC_FEATURES = ("loan_amount", "funded_amount", "term", "interest", "installment",
                    "annual_income", "total_high_credit_limit", "annual_income_joint",
                    "employee_experience", "defaulters_2yrs", "defaulters_amount",
                    "public_records", "public_record_bankruptcies", "enquiries_6mnths",
                    "late_fee", "hardship_length", "hardship_amount", "issue_year",
                    "funded_to_income", "installment_to_income", "funded_to_limit")
CATEGORICAL_FEATURES = ("grade", "sub_grade", "home_ownership", "verification_status",
                        "application_type", "purpose", "disbursement_method", "hardship_flag",
                        "hardship_type")


def scoring_copy(model, spark):
    """The fitted pipeline saved to the shared folder and loaded back.

    The saved model is kept as an artifact for later scoring; the loaded
    copy has no training summary, whose reference to the session the
    scoring closure would otherwise have to ship to executors.
    """
    from pyspark.ml import PipelineModel

    from ..session import new_work_dir
    path = new_work_dir(spark, "model")
    model.write().save(path)
    return PipelineModel.load(path)


def is_held_out(loan_id: str = "loan_id"):
    return F.substring(F.sha2(F.col(loan_id), 256), 1, 1).isin("0", "1", "2", "3")


def default_label(status_col: str = "loan_status"):
    s = normalized_status(status_col)
    return (F.when(s.isin("charged off", "default"), F.lit(1))
            .when(s == "fully paid", F.lit(0)))


def loan_features(loans: DataFrame, accounts: DataFrame, credit: DataFrame) -> DataFrame:
    """One feature row per loan with a single distinct loans row; status kept for labels."""
    loan_cols = ["member_id", "loan_amount", "funded_amount", "term", "interest", "installment",
                 "issue_date", "loan_status", "purpose", "disbursement_method"]
    ld = single_row_per_loan(loans, loan_cols).where("single").drop("single", "common")
    acct_cols = ["grade", "sub_grade", "employee_experience", "home_ownership", "annual_income",
                 "verification_status", "total_high_credit_limit", "application_type",
                 "annual_income_joint"]
    ad = single_row_per_loan(accounts, acct_cols)
    ad = ad.select("loan_id", *[F.when(F.col("single"), F.col(c)).alias(c) for c in acct_cols])
    cred_cols = ["defaulters_2yrs", "defaulters_amount", "public_records",
                 "public_record_bankruptcies", "enquiries_6mnths", "late_fee", "hardship_flag",
                 "hardship_type", "hardship_length", "hardship_amount"]
    cd = single_row_per_loan(credit, cred_cols)
    cd = cd.select("loan_id", *[F.when(F.col("single"), F.col(c)).alias(c) for c in cred_cols])
    j = ld.join(ad, "loan_id", "left").join(cd, "loan_id", "left")
    inc = F.col("annual_income").cast("double")
    return j.select(
        "*", F.year("issue_date").cast("double").alias("issue_year"),
        F.when(inc > 0, F.col("funded_amount") / inc).alias("funded_to_income"),
        F.when(inc > 0, F.col("installment") * 12 / inc).alias("installment_to_income"),
        F.when(F.col("total_high_credit_limit") > 0,
               F.col("funded_amount") / F.col("total_high_credit_limit")).alias("funded_to_limit"))


def _feature_pipeline(numeric: tuple[str, ...], categorical: tuple[str, ...]) -> list:
    imputed = [f"{c}__i" for c in numeric]
    stages = [Imputer(inputCols=list(numeric), outputCols=imputed, strategy="median")]
    indexed = [f"{c}__x" for c in categorical]
    stages.append(StringIndexer(inputCols=list(categorical), outputCols=indexed,
                                handleInvalid="keep", stringOrderType="frequencyDesc"))
    hot = [f"{c}__h" for c in categorical]
    stages.append(OneHotEncoder(inputCols=indexed, outputCols=hot, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=imputed + hot, outputCol="features",
                                  handleInvalid="keep"))
    return stages


def default_risk(loans: DataFrame, accounts: DataFrame, credit: DataFrame,
                 model: str = "logistic", seed: int = 7) -> DataFrame:
    """Probability of charge-off or default for each held-out labelled loan.

    A regularised logistic regression (or, with ``model="gbt"``,
    gradient-boosted trees) over loan terms, account attributes and credit
    history, trained on the labelled loans that are not held out.
    """
    feats = loan_features(loans, accounts, credit).withColumn("label", default_label())
    labelled = feats.where(F.col("label").isNotNull())
    cast = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    cats = [F.coalesce(F.col(c).cast("string"), F.lit("(missing)")).alias(c)
            for c in CATEGORICAL_FEATURES]
    # Training reads the features many times, so they are joined once.
    data = saved(labelled.select("loan_id", F.col("label").cast("double").alias("label"), *cast, *cats,
                                 is_held_out().alias("held_out")), "loan-features")
    train = data.where(~F.col("held_out"))
    test = data.where(F.col("held_out"))
    if model == "gbt":
        est = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4,
                            seed=seed)
    else:
        est = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                                 regParam=0.01, standardization=True)
    fitted = Pipeline(stages=_feature_pipeline(NUMERIC_FEATURES, CATEGORICAL_FEATURES) + [est]) \
        .fit(train)
    scored = scoring_copy(fitted, loans.sparkSession).transform(test)
    from pyspark.ml.functions import vector_to_array
    return scored.select("loan_id", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("default_probability"))


def auc(scored: DataFrame, score_col: str, label_col: str = "label") -> float:
    """Area under the ROC curve of ``score_col`` against a 0/1 label."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(score_col).cast("double").alias(score_col),
                                     F.col(label_col).cast("double").alias(label_col)))


def score_weight_fit(components: DataFrame, loans: DataFrame,
                     card: Scorecard = DEFAULT_CARD) -> DataFrame:
    """Refit the three component weights to separate defaulted from repaid loans.

    A logistic regression of "repaid" on the three per-loan components
    (unweighted point sums) is fitted on the non-held-out labelled loans.
    Its coefficients are the new weights, rescaled to sum to one (their
    absolute values, if the sum isn't positive); a negative weight says that a component's points
    speak against repayment. ``components`` should leave out the points for
    the loan's status, which is what the label is made of. The result compares the current and refitted weights and the held-out AUC
    of the score each set of weights gives.
    """
    current = {"payment_history_pts": float(card.payment_weight),
               "defaulters_history_pts": float(card.default_weight),
               "financial_health_pts": float(card.financial_weight)}
    status = (loans.where(F.col("loan_id").isNotNull())
              .groupBy("loan_id").agg(F.min("loan_status").alias("lo"),
                                      F.max("loan_status").alias("hi"))
              .where(F.col("lo") == F.col("hi"))
              .select("loan_id", default_label("lo").alias("defaulted")))
    raw = components.where(F.col("payment_history_pts").isNotNull()
                           & F.col("defaulters_history_pts").isNotNull()
                           & F.col("financial_health_pts").isNotNull())
    # Undo the current weights so each input is the component's point sum.
    sums = [(F.col(c).cast("double") / w).alias(c) for c, w in current.items()]
    # Fitting and both evaluations read these rows many times, so they are joined once.
    data = saved(raw.join(status, "loan_id").where(F.col("defaulted").isNotNull())
                 .select("loan_id", *sums, (1 - F.col("defaulted")).cast("double").alias("repaid"),
                         is_held_out().alias("held_out")), "score-components")
    assembled = VectorAssembler(inputCols=list(current), outputCol="features").transform(data)
    lr = LogisticRegression(featuresCol="features", labelCol="repaid", maxIter=100,
                            regParam=0.0)
    model = lr.fit(assembled.where(~F.col("held_out")))
    coefs = [float(v) for v in model.coefficients]
    total = sum(coefs) if sum(coefs) > 0 else sum(map(abs, coefs)) or 1.0
    fitted = {c: v / total for c, v in zip(current, coefs)}
    test = assembled.where(F.col("held_out"))

    def score_with(weights: dict[str, float]):
        out = None
        for c, w in weights.items():
            term = F.col(c) * F.lit(w)
            out = term if out is None else out + term
        return out

    evaluated = test.select(score_with(current).alias("current_score"),
                            score_with(fitted).alias("fitted_score"), "repaid")
    auc_current = auc(evaluated, "current_score", "repaid")
    auc_fitted = auc(evaluated, "fitted_score", "repaid")
    rows = [(c, current[c], fitted[c], auc_current, auc_fitted) for c in current]
    spark = components.sparkSession
    return spark.createDataFrame(rows, "component string, current_weight double, "
                                       "fitted_weight double, current_auc double, "
                                       "fitted_auc double")


def borrower_segments(loans: DataFrame, accounts: DataFrame, credit: DataFrame,
                      k: int = 5, seed: int = 11) -> DataFrame:
    """K-means segments of borrowers by income, loan size, rate and credit history.

    Features are aggregated per member (distinct rows), log-scaled where
    skewed, imputed with medians and standardised before clustering.
    """
    ld = loans.distinct().where(F.col("member_id").isNotNull())
    per_loan = ld.groupBy("member_id").agg(
        F.count_distinct("loan_id").alias("loans"),
        F.sum("funded_amount").alias("funded_total"),
        F.avg(F.col("interest").cast("double")).alias("avg_interest"))
    inc = (accounts.distinct().where(F.col("member_id").isNotNull()).groupBy("member_id")
           .agg(F.avg(F.col("annual_income").cast("double")).alias("annual_income")))
    hist = (credit.distinct().where(F.col("member_id").isNotNull()).groupBy("member_id")
            .agg(F.max("defaulters_2yrs").cast("double").alias("delinquencies"),
                 F.max("public_records").cast("double").alias("public_records"),
                 F.max("enquiries_6mnths").cast("double").alias("enquiries")))
    m = per_loan.join(inc, "member_id", "left").join(hist, "member_id", "left")
    # Clustering reads the features many times, so they are joined once.
    feats = saved(m.select("member_id", "loans", "funded_total", "avg_interest", "annual_income",
                     "delinquencies", "public_records", "enquiries",
                     F.log1p(F.greatest(F.col("annual_income"), F.lit(0.0))).alias("f_income"),
                     F.log1p(F.greatest(F.col("funded_total"), F.lit(0.0))).alias("f_funded"),
                     F.col("avg_interest").alias("f_rate"),
                     F.log1p(F.col("delinquencies")).alias("f_delinq"),
                     F.log1p(F.col("public_records")).alias("f_records"),
                     F.log1p(F.col("enquiries")).alias("f_enq")), "member-features")
    cols = ["f_income", "f_funded", "f_rate", "f_delinq", "f_records", "f_enq"]
    stages = [Imputer(inputCols=cols, outputCols=[c + "_i" for c in cols], strategy="median"),
              VectorAssembler(inputCols=[c + "_i" for c in cols], outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)]
    model = Pipeline(stages=stages).fit(feats)
    out = scoring_copy(model, loans.sparkSession).transform(feats)
    return out.select("member_id", F.col("segment").cast("int"), "loans", "funded_total",
                      "avg_interest", "annual_income", "delinquencies", "public_records",
                      "enquiries")
