"""Column expressions shared by the operators (all JVM-side except the Unicode normaliser)."""

from snapline.functions.keys import (
    email_key,
    marker_key,
    name_key,
    nfc,
    phone_key,
    snapshot_folder,
    snapshot_hour,
    today_prefix,
)

__all__ = [
    "email_key",
    "marker_key",
    "name_key",
    "nfc",
    "phone_key",
    "snapshot_folder",
    "snapshot_hour",
    "today_prefix",
]
