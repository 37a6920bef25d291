"""Patron operators: account status, current address, contact list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESS_COLUMNS = ("id", "street1", "street2", "city", "state", "post_code")


def patron_status(barred: Column, deleted: Column, active: Column) -> Column:
    """First match of barred, deleted, active; otherwise inactive."""
    return (
        F.when(barred, F.lit("barred"))
        .when(deleted, F.lit("deleted"))
        .when(active, F.lit("active"))
        .otherwise(F.lit("inactive"))
    )


def latest_address(patron_address: DataFrame) -> DataFrame:
    """The whole address row with the highest id per patron, NULLs kept.

    ``max_by`` over a struct is one aggregation with map-side partials, so a
    patron with many addresses never gathers them in one place.
    """
    row = F.struct(*[F.col(c) for c in ADDRESS_COLUMNS])
    best = patron_address.groupBy("usr").agg(F.max_by(row, F.col("id")).alias("a"))
    return best.select("usr", *[F.col(f"a.{c}").alias(c) for c in ADDRESS_COLUMNS])


def contact_key(address: Column) -> Column:
    """The text between the first ``<`` and the next ``>`` if both occur, else
    the whole value; then trimmed of whitespace and lower-cased."""
    inner = F.regexp_extract(address, r"<([^>]*)>", 1)
    has_brackets = address.rlike(r"<[^>]*>")
    picked = F.when(has_brackets, inner).otherwise(address)
    return F.lower(F.regexp_replace(picked, r"^\s+|\s+$", ""))


def dedupe_contacts(contacts: DataFrame, address: str = "address", position: str = "position") -> DataFrame:
    """One entry per contact key: the first original spelling (lowest
    position), that position, and how many entries share the key."""
    keyed = contacts.filter(F.col(address).isNotNull()).withColumn(
        "contact_key", contact_key(F.col(address))
    ).filter(F.col("contact_key") != "")
    return keyed.groupBy("contact_key").agg(
        F.min_by(F.col(address), F.col(position)).alias("address"),
        F.min(F.col(position)).alias("first_patron"),
        F.count(F.lit(1)).alias("patrons"),
    )
