"""First sighting of every linked file name, kept as captures arrive.

The sightings table is append-only and partitioned by batch id.  Batch ``b``
takes the first link of each name among its captures (by page_id, then link
id) and keeps the names no earlier partition holds; it then overwrites only its
own partition, so a replayed batch writes the same rows again.  A batch's names
are stored first, so Spark knows their size: while it is below the broadcast
threshold, the sightings table is scanned where it lies and not shuffled.
Captures must arrive in page_id order for "first" to mean first overall.
"""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.operators.links import first_per_name, valid_links
from lakeferry.sources.storage import filesystem
from lakeferry.sources.stored import small_table, store

SIGHTING_COLUMNS = ["name", "page_id", "id", "url"]


def _has_data(path: str) -> bool:
    fs, p = filesystem(path)
    info = fs.get_file_info(pafs.FileSelector(p, allow_not_found=True))
    return any(i.type == pafs.FileType.Directory and i.base_name.startswith("batch_id=") for i in info)


class LinkDiscovery:
    """``foreachBatch`` handler appending first sightings to ``table_path``."""

    def __init__(self, table_path: str):
        self.table_path = table_path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = store(first_per_name(valid_links(batch)).select(*SIGHTING_COLUMNS), "batch-names")
        if _has_data(self.table_path):
            seen = spark.read.parquet(self.table_path).where(F.col("batch_id") < int(batch_id)).select("name")
            known = seen.join(firsts.select("name"), "name", "left_semi")
            firsts = firsts.join(known, "name", "left_anti")
        firsts.write.mode("overwrite").parquet(f"{self.table_path}/batch_id={int(batch_id)}")

    def result(self, spark: SparkSession) -> DataFrame:
        if not _has_data(self.table_path):
            return small_table(spark, [], "name string, page_id bigint, id int, url string")
        return spark.read.parquet(self.table_path).select(*SIGHTING_COLUMNS)
