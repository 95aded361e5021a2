"""Top-k selection, overall and within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 10


def top_k(
    df: DataFrame,
    order_by: Sequence[str | Column],
    k: int = TOP_K,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by`` in each ``per`` group, with a 1-based ``rank``.

    With or without ``per``, Spark limits each partition to ``k`` rows per group before the shuffle.
    """
    if not per:
        df = df.orderBy(*order_by).limit(k)
    rank = (
        F.row_number().over(Window.partitionBy(*per).orderBy(*order_by)).alias("rank")
    )
    other_cols = (name for name in df.columns if name not in per)
    return df.select(*per, rank, *other_cols).where(F.col("rank") <= k)


def nest_ranking(
    ranking: DataFrame, per: str, fields: Sequence[str], output_col: str
) -> DataFrame:
    """Aggregate a ``top_k`` result into one array of structs per group, ordered by rank."""
    entries = F.sort_array(
        F.collect_list(F.struct("rank", F.struct(*fields).alias("entry")))
    )
    return ranking.groupBy(per).agg(entries["entry"].alias(output_col))
