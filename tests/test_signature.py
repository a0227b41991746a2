"""Held-out accuracy of the job access signature model."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_helpers import data_dir
from tracklake.operators import lineage, signatures
from tracklake.plans import lineage_jobs
from tracklake.plans.inputs import LogInputs


def test_held_out_clusters_are_assigned_their_job(spark):
    inputs = LogInputs(spark, data_dir("sf0.1"))
    known = lineage.attribute_to_jobs(inputs.events(), inputs.job_clusters())
    held = F.pmod(F.xxhash64("clusterId"), F.lit(5)) == 0
    train, test = known.where(~held), known.where(held)
    top = signatures.top_job_per_location(signatures.location_job_counts(train))
    test_events = inputs.events().join(test.select("clusterId").distinct(), "clusterId")
    predicted = signatures.assign_clusters(test_events, top)
    truth = test.select("clusterId", F.col("job_id").alias("true_job")).distinct()
    scored = predicted.join(truth, "clusterId").groupBy("clusterId").agg(
        F.max((F.col("job_id") == F.col("true_job")).cast("int")).alias("ok")
    )
    accuracy = scored.agg(F.avg("ok")).first()[0]
    common = train.groupBy("job_id").count().orderBy(F.desc("count"), "job_id").first()["job_id"]
    baseline = truth.groupBy("clusterId").agg(
        F.max((F.col("true_job") == common).cast("int")).alias("ok")
    ).agg(F.avg("ok")).first()[0]
    assert scored.count() >= 50
    assert accuracy >= 0.8 and accuracy > baseline + 0.2


def test_model_covers_every_unknown_cluster(spark):
    d = data_dir("sf0.01")
    inputs = LogInputs(spark, d)
    out = lineage_jobs.job_access_signature_model(spark, d)
    known = inputs.job_clusters().select(F.col("cluster_id").alias("clusterId"))
    unknown = inputs.events().select("clusterId").distinct().join(known, "clusterId", "left_anti")
    assert out.select("clusterId").distinct().count() == out.count() == unknown.count()
    bad = out.where((F.col("confidence") < 0) | (F.col("confidence") > 1) | (F.col("n_votes") > F.col("n_events")))
    assert bad.count() == 0
