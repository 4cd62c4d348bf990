"""PageRank and label propagation on the domain transition graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from offerlake.functions.clock import to_micros, micros_between
from offerlake.functions.text import is_non_empty
from offerlake.operators.graphs import page_rank, spread_labels
from offerlake.operators.sequences import with_preceding_aggregates
from offerlake.operators.sessions import SESSION_GAP
from offerlake.sources.lake import read_table


def count_domain_transitions(events: DataFrame) -> DataFrame:
    """Count direct in-session transitions from ``source`` to ``target`` as the edge ``weight``."""
    is_valid = (
        is_non_empty("msisdn") & is_non_empty("domain") & col("event_time").isNotNull()
    )
    visits = events.filter(is_valid).select(
        "msisdn", "event_time", "event_id", "domain"
    )
    lag_columns = {"source": col("domain"), "left_at": col("event_time")}
    return (
        with_preceding_aggregates(
            visits, ["msisdn"], ["event_time", "event_id"], latest=lag_columns
        )
        .filter(micros_between("left_at", "event_time") <= to_micros(SESSION_GAP))
        .filter(col("source") != col("domain"))
        .groupBy("source", col("domain").alias("target"))
        .agg(count("*").alias("weight"))
    )


def domain_pagerank(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each domain's PageRank, weighted by transition counts."""
    transitions = count_domain_transitions(read_table(spark, data_dir, "dpi_events"))
    ranked = page_rank(transitions, iterations, damping)
    return ranked.select("node", "score", "weight_in", "weight_out").toDF(
        "domain", "score", "moves_in", "moves_out"
    )


def spread_domain_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer categories for uncatalogued domains by propagating catalog labels along transitions."""
    catalog = read_table(spark, data_dir, "domain_data").filter(
        is_non_empty("category")
    )
    transitions = count_domain_transitions(read_table(spark, data_dir, "dpi_events"))
    labelled = spread_labels(transitions, catalog.toDF("node", "label"))
    return labelled.select("node", "label", "step").toDF(
        "domain", "category", "round_no"
    )
