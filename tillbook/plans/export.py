"""Purchases and memberships for outsiders: pseudonyms for customer ids, and shifted dates.

Pseudonym and shift of a customer come from one keyed hash (HMAC-SHA256) of the id, so
they stay the same when purchases are added, and nobody without the secret can compute
either from a known id. The pseudonym doesn't give the shift away: they are different
parts of the hash.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources import SourceTables, TableStore

SECRET_SETTING = "tillbook.export.secret"
# Dates move by at most so many weeks either way; whole weeks keep the days of the week.
MAX_WEEKS = 26


def keyed_hash(text: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA256 of ``text`` in hexadecimal, given the two padded keys."""
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymous(rows: DataFrame, date: str, secret: str) -> DataFrame:
    """``rows`` with ``person`` in place of ``customer_id`` and the column ``date`` shifted.

    Repeated rows and other columns stay. Rows are placed and sorted by what they
    show, so their order says nothing about the original one. A row without a
    customer id has neither a person nor a date.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    # The keys come from a row and not from literals, which query plans and event logs would show.
    keys = rows.sparkSession.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner binary, outer binary")
    inner, outer = keys.select("inner").scalar(), keys.select("outer").scalar()
    weeks = F.pmod(F.conv(F.substring("_hash", 33, 15), 16, 10).cast("long"), F.lit(2 * MAX_WEEKS + 1)) - MAX_WEEKS
    shown = ["person", *(c for c in rows.columns if c != "customer_id")]
    return (rows.withColumn("_hash", keyed_hash(F.col("customer_id"), inner, outer))
            .withColumn("person", F.substring("_hash", 1, 32))
            .withColumn(date, F.timestamp_add("DAY", (7 * weeks).cast("int"), F.col(date)))
            .select(shown).repartition(*shown).sortWithinPartitions(*shown))


def export_secret(spark: SparkSession) -> str:
    """The secret from the session setting ``tillbook.export.secret``.

    Where it is unset, the session gets a random one: its exports fit together, but
    not with those of other sessions.
    """
    if not spark.conf.get(SECRET_SETTING, ""):
        spark.conf.set(SECRET_SETTING, secrets.token_hex(32))
    return spark.conf.get(SECRET_SETTING)


def pseudonymous_export_at(spark: SparkSession, folder: str) -> DataFrame:
    """Store the purchases and members of ``folder`` under pseudonyms; return the purchases."""
    t = SourceTables(spark, folder)
    store, secret = TableStore.shared(spark, "export", folder), export_secret(spark)
    store.replace("members", pseudonymous(t.members, "join_date", secret))
    return store.replace("purchases", pseudonymous(t.purchases, "order_date", secret))
