"""Cluster countries by their distributions of health status, vaccine brand and dose count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, isnotnull, lit

from tallyflow.functions.counts import category_counts
from tallyflow.operators.kmeans import k_means
from tallyflow.operators.pivot import category_report
from tallyflow.plans.records.views import read_records
from tallyflow.vocabulary import BRANDS, DEFAULT_SEED, DOSES, STATUSES

# Below this sample size, a country's proportions are mostly noise.
MIN_RECORDS = 30


def country_profile_clusters(
    spark: SparkSession, data_dir: str, k: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster country profiles with k-means and return each country's cluster and distance to its centroid.

    A profile has nine features: the proportion of the country's records per status, brand and dose count.
    Clusters are numbered from 1, ordered by their alphabetically first country.
    """
    count_exprs = {
        **category_counts("status", STATUSES),
        **category_counts("med", BRANDS),
        **category_counts("med_count", DOSES, prefix="doses_"),
    }
    records = read_records(spark, data_dir).filter(isnotnull("country"))
    profiles = (
        category_report(records, ["country"], {"records": count("*"), **count_exprs})
        .filter(col("records") >= MIN_RECORDS)
        .selectExpr(
            "country",
            "records",
            *(f"{name} / records AS {name}" for name in count_exprs),
        )
    )
    clustered = k_means(profiles, list(count_exprs), k, seed)
    ordered_clusters = (
        clustered.groupBy("cluster")
        .agg(F.min("country").alias("country"))
        .orderBy("country")
        .take(k)
    )
    cluster_no = array_position(
        lit([row.cluster for row in ordered_clusters]).cast("array<int>"),
        col("cluster"),
    )
    return clustered.select(
        "country", "records", cluster_no.cast("int").alias("cluster_no"), "distance"
    )
