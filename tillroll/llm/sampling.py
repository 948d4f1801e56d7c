"""Bounded training samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64
#: How many times the rows wanted are ranked where class sizes are known. Ids hash evenly, so chance
#: alone never leaves fewer than wanted.
SPARE = 4


def held_out(id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold: its id's CRC-32, as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % folds == fold, F.lit(False))


def per_class(rows: DataFrame, label: str, id: str, most: int, sizes: dict | None = None) -> DataFrame:
    """At most ``most`` rows of each class, the same on every run: those whose ids hash lowest.

    Every class is first cut down within ``PARTS`` parts and then as a whole, so the task that ranks
    a class sees at most ``PARTS * most`` rows, however many tasks read the table. With the ``sizes`` of
    the classes, rows are left out before they are ranked at all if their hash is far above those taken,
    so about ``SPARE * most`` rows of a class are ranked, whatever its size.
    """
    key = F.xxhash64(id)
    for value, size in (sizes or {}).items():
        if size > SPARE * most:
            rows = rows.where(~F.col(label).eqNullSafe(F.lit(value)) | (key <= int(2.0**64 * SPARE * most / size) - 2**63))
    for group in ([label, F.pmod(key, F.lit(PARTS))], [label]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(key, id))
        rows = rows.withColumn("__place", place).where(F.col("__place") <= most).drop("__place")
    return rows
