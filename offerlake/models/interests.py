"""Subscriber interest features, encoded as sparse vectors of category shares."""

from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from offerlake.functions.text import blank_to_null, is_non_empty
from offerlake.operators.joins import broadcast_if_small
from offerlake.operators.sequences import assign_ids
from offerlake.sources.lake import replace_table


@dataclass(frozen=True)
class InterestSpace:
    """A feature space whose ``index`` table maps each ``new_category`` to a ``dimension``."""

    index: DataFrame

    @classmethod
    def of(cls, events: DataFrame) -> "InterestSpace":
        """Build a feature space from the distinct categories in ``events``."""
        categories = (
            events.filter(is_non_empty("new_category"))
            .select("new_category")
            .distinct()
        )
        return cls(assign_ids(categories, ["new_category"], "dimension", first=0))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "InterestSpace":
        """Load a feature space written by ``save``."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Save the category index so a model can score new events with the same dimensions."""
        replace_table(self.index, path)

    def vectors(self, events: DataFrame, smoothing: float = 0) -> DataFrame:
        """Return each subscriber's ``events`` count and ``features`` vector.

        ``smoothing`` is added to the denominator to shrink the shares of low-activity subscribers.
        Categories missing from the index affect the vector only through that denominator.
        """
        count = col("count")
        entry = when(isnotnull("dimension"), struct("dimension", count))
        subscribers = (
            events.filter(is_non_empty("msisdn"))
            .groupBy("msisdn", blank_to_null("new_category").alias("new_category"))
            .count()
            .join(broadcast_if_small(self.index), "new_category", "left")
            .groupBy("msisdn")
            .agg(
                F.sum(count).alias("events"),
                F.sum(when(isnotnull("new_category"), count)).alias("labelled"),
                sort_array(collect_list(entry)).alias("entries"),
            )
        )
        shares = transform("entries.count", lambda x: x / (col("labelled") + smoothing))
        features = _sparse_vector(
            max(self.index.count(), 1), col("entries.dimension"), shares
        )
        return subscribers.select("msisdn", "events", features.alias("features"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector through a JSON round trip, as Spark has no SQL function to create one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema)["vector"]
