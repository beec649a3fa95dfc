"""Bounded samples of labelled rows for fitting models.

Rows are picked by a hash of their key, so the same table always gives the
same sample, however it is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 40


def stratified_sample(rows: DataFrame, stratum: str, key: str, per_stratum: int) -> DataFrame:
    """About ``per_stratum`` rows of every value of ``stratum``, or all of a rarer value.

    Rows whose stratum is null are left out.  The values of ``stratum`` must be
    few, as one count of each comes to the driver.
    """
    counts = {row[0]: row[1] for row in rows.where(F.col(stratum).isNotNull()).groupBy(stratum).count().collect()}
    picked = F.lit(False)
    draw = F.pmod(F.xxhash64(key), F.lit(_STEPS))
    for value, count in sorted(counts.items()):
        limit = int(_STEPS * min(1.0, per_stratum / count))
        picked = picked | ((F.col(stratum) == F.lit(value)) & (draw < F.lit(limit)))
    return rows.where(picked)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """Documents with their 0 or 1 ``label``: about ``per_label`` of each, or all of a rarer one.

    Only the picked labels, a bounded number, are sent to the documents.  Null
    labels count for nothing; of repeated labels for one key the smallest counts.
    """
    one_each = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias(label))
    picked = stratified_sample(one_each, label, key, per_label)
    return docs.join(F.broadcast(picked.withColumnRenamed(label, "_label")), key)
