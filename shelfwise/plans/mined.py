"""The stored table of fields mined from catalogue records.

Parsing MARCXML is the dearest step of an export, and few records change from
one night to the next. ``MinedRecords`` keeps what was mined, with the edit time
it was mined at; a run parses only records that are new or were edited since.
All extracts of a run, and of all library systems exported with it, read the
same table.

Rows are only ever appended, in files that Spark commits as a whole, so a run
that stops part-way leaves the table usable: a record mined twice gives one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.catalog import mined_marc
from shelfwise.sources import fs

#: Name under which a run's tables hold the mined fields.
MINED = "mined_marc"


@dataclass
class MinedRecords:
    """Mined fields of catalogue records under ``path``."""

    spark: SparkSession
    path: str

    def read(self, bib: DataFrame) -> DataFrame | None:
        """The mined fields of ``bib``'s records as they are now; None before the first ``refresh``."""
        if not fs.exists(self.spark, self.path):
            return None
        current = bib.select(F.col("id").alias("bibid"), "edit_date")
        return self.spark.read.parquet(self.path).join(current, ["bibid", "edit_date"], "left_semi").dropDuplicates(["bibid"])

    def refresh(self, bib: DataFrame) -> DataFrame:
        """Mine the records that are new or edited since, and return the fields of all."""
        known = self.read(bib)
        stale = bib if known is None else bib.join(known.select(F.col("bibid").alias("__known")), F.col("id") == F.col("__known"), "left_anti")
        edited = stale.select(F.col("id").alias("bibid"), "edit_date")
        mined_marc(stale).join(edited, "bibid").write.mode("append").parquet(self.path)
        return self.read(bib)


def quarantined(mined: DataFrame) -> DataFrame:
    """id, reason and marc_length of records that are not well formed."""
    return mined.filter(~F.col("well_formed")).select(F.col("bibid").alias("id"), F.col("problem").alias("reason"), "marc_length")
