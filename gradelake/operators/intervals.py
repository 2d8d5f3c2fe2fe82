"""Count active intervals at each point without exploding every interval into points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CHUNK_SIZE = 1440


def count_active_intervals(
    intervals_df: DataFrame, owner_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Count active ``intervals`` and distinct ``owners`` at each covered integer ``point``.

    Intervals are ``[start_col, end_col)``, and null owners are not counted. Uses a sweep line:
    each interval emits a +1 and a -1 event, and running sums give the counts. Intervals are
    first split at fixed chunk boundaries, so chunks are processed independently and the chunk
    size bounds the size of each window partition.
    """
    chunks_sql = f"explode(sequence({start_col} - pmod({start_col}, {_CHUNK_SIZE}), {end_col} - 1, {_CHUNK_SIZE})) AS chunk"
    events_sql = f"stack(2, greatest({start_col}, chunk), 1, least({end_col}, chunk + {_CHUNK_SIZE}), -1)"
    owner_window = Window.partitionBy("chunk", owner_col).orderBy("point")
    chunk_window = Window.partitionBy("chunk").orderBy("point")
    owner_change = F.expr(
        f"if({owner_col} IS NULL, 0, int(held > 0) - int(held - change > 0))"
    )
    return (
        intervals_df.filter(f"{start_col} < {end_col}")
        .selectExpr("*", chunks_sql)
        .selectExpr("chunk", owner_col, f"{events_sql} AS (point, change)")
        .groupBy("chunk", owner_col, "point")
        .agg(F.sum("change").alias("change"))
        .withColumn("held", F.sum("change").over(owner_window))
        .groupBy("chunk", "point")
        .agg(F.sum("change").alias("change"), F.sum(owner_change).alias("owner_change"))
        .select(
            "point",
            F.lead("point").over(chunk_window).alias("following"),
            F.sum("change").over(chunk_window).alias("intervals"),
            F.sum("owner_change").over(chunk_window).alias("owners"),
        )
        .filter("intervals > 0")
        .selectExpr(
            "explode(sequence(point, following - 1)) AS point", "intervals", "owners"
        )
    )
