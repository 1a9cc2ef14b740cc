"""Incident cards: versions, filters and links to coordinates and victims.

The card table is a change log: one id may appear in several versions and
as exact repeats.  ``current_cards`` keeps the latest version of each id.
"""

from __future__ import annotations

from collections.abc import Iterable
import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.operators.state_table import latest_per_key

CARD_COLUMNS = ["id", "addresscode", "addresstext", "applicantlocation",
                "datetime", "createddatetime", "modifieddatetime"]

# The city the call centre serves, as spelled in card addresses.
CITY_NAME = "Казань"
# Extract cutoff: 2017-07-24 00:00:00 at UTC+03.
DEFAULT_CUTOFF = _dt.datetime(2017, 7, 23, 21, 0, 0, tzinfo=_dt.timezone.utc)
# Card ids left out of the extracts.
DEFAULT_EXCLUDED_IDS = (1017630, 1018026, 1020361, 1029120, 1085904, 1148907, 1208235)


def current_cards(cards: DataFrame, key: str = "id", version: str = "modifieddatetime") -> DataFrame:
    """One row per id: the version with the latest ``version`` time.

    A null version time counts as earliest.  Rows equal in id and version
    time are copies, so any one of them may stand for the id.  Plan: one
    shuffle on the id and a sort within each partition; the window keeps
    the first row per id.
    """
    return latest_per_key(cards, key, version)


def in_city(df: DataFrame, city: str = CITY_NAME, column: str = "addresstext") -> DataFrame:
    """Rows whose text contains ``city`` exactly, code point for code point.

    Case variants and look-alike letters do not match; null never matches.
    """
    return df.where(F.col(column).contains(F.lit(city)))


def modified_after(df: DataFrame, cutoff, column: str = "modifieddatetime") -> DataFrame:
    """Rows whose time is not null and strictly after ``cutoff``."""
    if isinstance(cutoff, _dt.datetime) and cutoff.tzinfo is None:
        raise ValueError("cutoff must carry a time zone; it is compared as an instant")
    c = F.col(column)
    return df.where(c.isNotNull() & (c > F.lit(cutoff)))


def exclude_ids(df: DataFrame, ids: Iterable[int], column: str = "id") -> DataFrame:
    """Drop rows whose id is in ``ids``; rows with a null id are dropped too.

    A null in ``ids`` would make ``NOT IN`` drop every row, so it is rejected.
    """
    ids = list(ids)
    if any(i is None for i in ids):
        raise ValueError("the exclusion list may not contain null")
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(ids)) if ids else df.where(c.isNotNull())



def with_victims(cards: DataFrame, victims: DataFrame, key: str = "id", ref: str = "cardid") -> DataFrame:
    """Cards with at least one victim, each once: a left semi join."""
    v = victims.select(F.col(ref).alias("_ref")).where(F.col("_ref").isNotNull())
    return cards.join(v, F.col(key) == F.col("_ref"), "left_semi")


def attach_cards(gps: DataFrame, cards: DataFrame, how: str = "inner",
                 card_columns: Iterable[str] = ("createddatetime", "addresstext", "applicantlocation",
                                                "modifieddatetime")) -> DataFrame:
    """Join coordinate rows to cards on id.

    Output keeps every coordinate row (left) or those with a card (inner);
    ``id`` is the card's id (null without a card) and ``gps_id`` the
    coordinate row's own id.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    c = cards.select(F.col("id").alias("_card_id"), *[F.col(x) for x in card_columns])
    g = gps.withColumnRenamed("id", "gps_id")
    return (g.join(c, g["gps_id"] == c["_card_id"], how)
            .withColumnRenamed("_card_id", "id"))
