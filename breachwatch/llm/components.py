"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachwatch.sources.tables import materialize, only_result_kept


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id (``label``) for every ``node`` of the links ``a`` - ``b``.

    Each round gives every node the smallest label among its neighbours and
    then the label of its label, so chains shorten by half or more.  A round
    is a few joins and grouped minima, which Spark combines before the
    shuffle; its result is written to the checkpoint folder, so a lost
    executor never replays earlier rounds.  Earlier rounds' tables are deleted
    at the end.
    """
    with only_result_kept(links.sparkSession):
        return _smallest_labels(links)


def _smallest_labels(links: DataFrame) -> DataFrame:
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")),
                         "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        lowered = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        above = labels.select(F.col("node").alias("next"), F.col("label").alias("above"))
        moved = materialize(lowered.join(above, "next", "left")
                            .select("node", "label", F.least("next", "above").alias("next")), "labels")
        labels = moved.select("node", F.col("next").alias("label"))
        if moved.where("next <> label").isEmpty():
            return labels
