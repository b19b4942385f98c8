"""Format rules for event fields, as whole-value regular expressions.

Java's ``$`` also matches before a trailing line break, so every pattern ends
with ``\\z`` and is applied with ``rlike`` (which searches).
"""

from __future__ import annotations

from pyspark.sql import Column

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"

_H = r"[0-9a-fA-F]{1,4}"
_V4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
# Full, compressed ('::') and IPv4-suffixed IPv6 text forms.
IPV6_PATTERN = (
    r"^("
    rf"({_H}:){{7}}{_H}"
    rf"|({_H}:){{1,7}}:"
    rf"|({_H}:){{1,6}}:{_H}"
    rf"|({_H}:){{1,5}}(:{_H}){{1,2}}"
    rf"|({_H}:){{1,4}}(:{_H}){{1,3}}"
    rf"|({_H}:){{1,3}}(:{_H}){{1,4}}"
    rf"|({_H}:){{1,2}}(:{_H}){{1,5}}"
    rf"|{_H}:(:{_H}){{1,6}}"
    rf"|:((:{_H}){{1,7}}|:)"
    rf"|({_H}:){{6}}{_V4}"
    rf"|({_H}:){{1,5}}:{_V4}"
    rf"|::({_H}:){{0,5}}{_V4}"
    + "".join(rf"|({_H}:){{{n}}}:({_H}:){{0,{5 - n}}}{_V4}" for n in range(1, 5))
    +    r")\z"
)

COUNTRY_PATTERN = r"^[A-Za-z]{2}\z"

# ISO-8601 instant with a 'Z' or numeric offset, e.g. 2025-05-01T10:00:00.123Z.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

EMAIL_PATTERN = r"^[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+\z"


def is_uuid(col: Column) -> Column:
    return col.rlike(UUID_PATTERN)


def is_ip_address(col: Column) -> Column:
    return col.rlike(IPV4_PATTERN) | col.rlike(IPV6_PATTERN)


def is_country_code(col: Column) -> Column:
    return col.rlike(COUNTRY_PATTERN)


def is_well_formed_url(col: Column) -> Column:
    """Relative paths and http(s) URLs pass."""
    return col.startswith("/") | col.startswith("http://") | col.startswith("https://")

