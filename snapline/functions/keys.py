"""Expressions over object keys, folder names and customer identifiers."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A snapshot folder is a top-level name of exactly ten ASCII digits followed by '/'.
# Java's [0-9] matches ASCII digits only, so full-width digits never qualify.
SNAPSHOT_KEY_PATTERN = r"^([0-9]{10})/"
SNAPSHOT_NAME_PATTERN = r"^[0-9]{10}$"

# Completion marker of a delivery, relative to its folder.
LIVE_MODE = "livemode"
MARKER_NAME = "coreapi_SUCCESS"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_folder(object_key: str | Column) -> Column:
    """Snapshot folder of a key, or NULL when the key is not under one."""
    folder = F.regexp_extract(_col(object_key), SNAPSHOT_KEY_PATTERN, 1)
    return F.when(folder != "", folder)


def marker_key(folder: str | Column, mode: str = LIVE_MODE, marker: str = MARKER_NAME) -> Column:
    """Key of a folder's completion marker, e.g. ``2024053106/livemode/coreapi_SUCCESS``."""
    return F.concat(_col(folder), F.lit(f"/{mode}/{marker}"))


def today_prefix(today: dt.date | str) -> str:
    """``YYYYMMDD`` of the retention day; folders starting with it are kept."""
    if isinstance(today, str):
        today = dt.date.fromisoformat(today)
    return today.strftime("%Y%m%d")


def snapshot_hour(folder: str | Column) -> Column:
    """Delivery hour ``YYYY-MM-DD HH:00:00`` of a folder name, NULL unless it is a valid date and hour."""
    f = _col(folder)
    valid = f.rlike(SNAPSHOT_NAME_PATTERN)
    year = F.substring(f, 1, 4).try_cast("int")
    month = F.substring(f, 5, 2).try_cast("int")
    day = F.substring(f, 7, 2).try_cast("int")
    hour = F.substring(f, 9, 2).try_cast("int")
    parsed = F.make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0))
    # make_timestamp_ntz raises on impossible dates under ANSI mode; guard with a calendar check.
    ok = F.coalesce(
        valid
        & month.between(1, 12)
        & hour.between(0, 23)
        & (day >= 1)
        & (day <= F.day(F.last_day(F.make_date(year, month, F.lit(1))))),
        F.lit(False),
    )
    return F.when(ok, parsed)


def email_key(email: str | Column) -> Column:
    """E-mail with surrounding white space removed and lower-cased; NULL when empty."""
    k = F.lower(F.regexp_replace(_col(email), r"(?U)^\s+|\s+$", ""))
    return F.when(k != "", k)


def phone_key(phone: str | Column) -> Column:
    """Digits of a phone number, a leading country code 1 dropped from 11 digits; NULL under 7 digits."""
    digits = F.regexp_replace(_col(phone), r"[^0-9]", "")
    national = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(
        digits
    )
    return F.when(F.length(national) >= 7, national)


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form (Spark has no built-in normaliser); Arrow-batched, NULL-safe."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def name_key(name: str | Column) -> Column:
    """Name in NFC, trimmed, inner white-space runs collapsed to one space, lower-cased."""
    n = nfc(_col(name))
    n = F.regexp_replace(n, r"(?U)\s+", " ")
    n = F.regexp_replace(n, r"^ | $", "")
    return F.lower(n)
