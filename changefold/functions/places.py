"""Column expressions for geographic coordinates and IPv4 addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
UNKNOWN_LOCATION = "Unknown Location"

_OCTET_PATTERN = r"(25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4_PATTERN = rf"^{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}\z"


def is_ipv4(address: Column) -> Column:
    """Check whether a string is exactly four dot-separated octets of one to three digits, each at most 255."""
    return address.rlike(_IPV4_PATTERN)


def ipv4_number(address: Column) -> Column:
    """Convert an IPv4 address to its 32-bit value, or null if invalid. Zero-padded octets are read as decimal."""
    ip_number = F.lit(0)
    for octet_index in range(1, 5):
        ip_number = ip_number * 256 + F.split_part(
            address, F.lit("."), F.lit(octet_index)
        ).try_cast("bigint")
    return F.when(is_ipv4(address), ip_number)


def is_valid_coordinate(longitude: Column, latitude: Column) -> Column:
    """Check whether both coordinates are non-null and within range. Never returns null."""
    return F.coalesce((F.abs(longitude) <= 180) & (F.abs(latitude) <= 90), F.lit(False))


def distance_km(origin: Column, destination: Column) -> Column:
    """Compute the great-circle distance between two structs with ``longitude`` and ``latitude`` in degrees."""

    def haversine(coordinate: str) -> Column:
        return F.pow(
            F.sin(F.radians(destination[coordinate] - origin[coordinate]) / 2), 2
        )

    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
