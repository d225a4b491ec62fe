"""Reduce a received ledger to one row per operation id.

The copies of an id are brought together as received and sorted, and their
smallest content is compared with the largest: an id is clean when both are the
same, a NULL being equal to a NULL.  Almost every id has one copy, so combining
copies before the shuffle would fill the memory of the scans with single rows
and send each of them twice; a sort needs little memory and can leave it for
the disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import pinned
from ledgerlake.sources.schemas import OPERATION_COLUMNS

KEY = "id_operation"


def copy_profile(ops: DataFrame) -> DataFrame:
    """Per id: the smallest (``least``) and largest content of its copies, and whether they are ``identical``."""
    content = F.struct(*OPERATION_COLUMNS[1:])
    return (ops.select(*OPERATION_COLUMNS).repartition(KEY).groupBy(KEY)
            .agg(F.min(content).alias("least"), F.max(content).alias("greatest"))
            .withColumn("identical", F.col("least").eqNullSafe(F.col("greatest"))))


def deduplicate_operations(ops: DataFrame, pin: bool = False) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows).

    An id whose copies are all identical (NULL equal to NULL) is kept once; every row of an
    id whose copies differ goes to quarantine.  Nothing else is changed.  With ``pin`` the
    conflicting ids, a small share of all, are written once to the checkpoint folder, so
    the quarantine does not compare the copies again.
    """
    profile = copy_profile(ops)
    clean = profile.where("identical").select(KEY, "least.*")
    conflicting = profile.where(~F.col("identical")).select(KEY)
    if pin:
        conflicting = pinned(conflicting)
    return clean, ops.join(conflicting, KEY, "left_semi")
