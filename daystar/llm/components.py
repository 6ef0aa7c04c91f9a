"""Connected components of an undirected graph, as a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daystar.session import new_run_folder

LINKS_PER_FILE = 250_000
LEAST_FILES = 8


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: cuts the lineage and
    survives the loss of executors."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _hang_lower(links: DataFrame) -> DataFrame:
    """One round over links from larger nodes ``a`` to smaller ones ``b``.

    First every ``b`` gives way to its own smallest neighbour; minima are
    aggregated before the shuffle and joined, so a node on which very many
    others hang is no group that one task must hold.  Then each ``a`` and its
    smaller neighbours, of which it has few, hang on the smallest of them.
    """
    lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    raised = links.join(lowest, F.col("b") == F.col("node"), "left").select("a", F.coalesce("low", "b").alias("b"))
    least = F.min("b").over(Window.partitionBy("a"))
    ends = raised.select(least.alias("least"), "a", "b").select("least", F.explode(F.array("a", "b")).alias("end"))
    return ends.where("end > least").select(F.col("end").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type, the ends of each link;
    direction, repeats and loops do not matter.  Returns ``node`` and
    ``component`` for every node that is not the smallest of its component.
    Hangs nodes on smaller ones, round after round, until every node hangs on
    its component's smallest; each round about squares the reach.
    """
    folder = new_run_folder(links.sparkSession, "components")
    first, second = (F.col(f"`{c}`") for c in links.columns)
    current = _stored(links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                      .where("a > b").distinct(), folder, "links")
    seen, rounds = None, 0
    while True:
        summary = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == seen or not summary[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen, rounds = summary, rounds + 1
        # Links only become fewer; small graphs need few files.
        files = max(LEAST_FILES, summary[0] // LINKS_PER_FILE)
        current = _stored(_hang_lower(current).coalesce(files), folder, f"round-{rounds}")
