"""Models read the feeds once, however often training goes over the features."""

from pyspark.sql import functions as F

from creditlake.feeds import ACCOUNTS, DEFAULTERS, LOANS
from creditlake.operators import models


def made_up(spark, spec, rows=400):
    """Rows made up for this test: one loan per member, a third of them charged off."""
    values = {"loan_id": F.col("id"), "member_id": F.col("id"), "loan_status": F.when(F.col("id") % 3 == 0, "charged off").otherwise("fully paid")}

    def value(field):
        kind, number = field.dataType.typeName(), F.pmod(F.hash("id", F.lit(field.name)), F.lit(40))
        made = F.date_add(F.lit("2020-01-01"), number) if kind in ("date", "timestamp") else number
        return values.get(field.name, made).cast(field.dataType).alias(field.name)

    return spark.range(rows).select(*(value(f) for f in spec.clean_schema))


def counted(df, seen):
    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema)


def test_default_risk_reads_loans_once(spark):
    seen = spark.sparkContext.accumulator(0)
    models.default_risk(counted(made_up(spark, LOANS), seen), made_up(spark, ACCOUNTS), made_up(spark, DEFAULTERS)).collect()
    assert seen.value == 400


def test_score_weight_fit_reads_components_once(spark):
    seen = spark.sparkContext.accumulator(0)
    points = [F.pmod(F.hash("id", F.lit(c)), F.lit(900)).alias(c) for c in ("payment_history_pts", "defaulters_history_pts", "financial_health_pts")]
    components = spark.range(400).select(F.col("id").cast("string").alias("loan_id"), *points)
    models.score_weight_fit(counted(components, seen), made_up(spark, LOANS)).collect()
    assert seen.value == 400


def test_borrower_segments_read_loans_once(spark):
    seen = spark.sparkContext.accumulator(0)
    models.borrower_segments(counted(made_up(spark, LOANS), seen), made_up(spark, ACCOUNTS), made_up(spark, DEFAULTERS)).collect()
    assert seen.value == 400
