"""Lookups, dimensions and the enriched flight fact.

The two lookups are bounded code lists, so each is validated once (unique
codes, size within the broadcast budget) and then joined with a broadcast
hash join: the flights are never shuffled for a lookup.  The airport
dimension plays both the origin and the destination role; Spark reuses the
one broadcast for both joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaymart.functions import airport_name
from delaymart.schemas import AIRLINE_NAME, DEST_NAME, ENRICHED_COLUMNS, ORIGIN_NAME

# Largest lookup, in rows and in bytes of text, that is broadcast to every
# task.  A larger lookup is joined by a shuffle instead.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


class DuplicateCodeError(ValueError):
    """A lookup holds a code more than once; joining it would multiply flights."""


@dataclass(frozen=True)
class LookupStats:
    rows: int
    duplicate_codes: int
    text_bytes: int


def lookup_stats(lookup: DataFrame, key: str = "Code") -> LookupStats:
    """Row count, repeated codes and text size of a lookup in one small job."""
    per_code = lookup.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(F.octet_length("Description"), F.lit(0)) + F.lit(16)).alias("bytes"),
    )
    row = per_code.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count_if(F.col("n") > 1).alias("dups"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
    ).first()
    return LookupStats(int(row["rows"]), int(row["dups"]), int(row["bytes"]))


def prepare_lookup(lookup: DataFrame, name: str, key: str = "Code", check_unique: bool = True) -> DataFrame:
    """Validate a lookup before a load and mark it for broadcast when it fits.

    Raises :class:`DuplicateCodeError` when a code occurs twice (unless the
    check is switched off): every join precedes every aggregate, so one
    repeated code would multiply flights in all rollups.
    """
    stats = lookup_stats(lookup, key)
    if check_unique and stats.duplicate_codes:
        raise DuplicateCodeError(
            f"{name} lookup has {stats.duplicate_codes} code(s) occurring more than once"
        )
    if stats.rows <= MAX_BROADCAST_ROWS and stats.text_bytes <= MAX_BROADCAST_BYTES:
        return F.broadcast(lookup)
    return lookup


def prepare_lookups(
    carriers: DataFrame, airports: DataFrame, check_unique: bool = True
) -> tuple[DataFrame, DataFrame]:
    """:func:`prepare_lookup` for both lookups, with their figures taken in one job."""
    def per_code(df: DataFrame, kind: str) -> DataFrame:
        return df.groupBy(F.col("Code").cast("string").alias("code")).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.coalesce(F.octet_length("Description"), F.lit(0)) + F.lit(16)).alias("bytes"),
        ).withColumn("lookup", F.lit(kind))

    both = per_code(carriers, "carrier").unionByName(per_code(airports, "airport"))
    rows = both.groupBy("lookup").agg(
        F.sum("n").alias("rows"), F.count_if(F.col("n") > 1).alias("dups"), F.sum("bytes").alias("bytes")
    ).collect()
    stats = {r["lookup"]: LookupStats(int(r["rows"]), int(r["dups"]), int(r["bytes"])) for r in rows}
    out = []
    for df, kind in ((carriers, "carrier"), (airports, "airport")):
        st = stats.get(kind, LookupStats(0, 0, 0))
        if check_unique and st.duplicate_codes:
            raise DuplicateCodeError(f"{kind} lookup has {st.duplicate_codes} code(s) occurring more than once")
        fits = st.rows <= MAX_BROADCAST_ROWS and st.text_bytes <= MAX_BROADCAST_BYTES
        out.append(F.broadcast(df) if fits else df)
    return out[0], out[1]


def carrier_dim(carriers: DataFrame) -> DataFrame:
    """Airline dimension: the carrier lookup with join-ready names.

    The name is the description verbatim: no trimming, case and Unicode kept.
    """
    return carriers.select(
        F.col("Code").alias("airlane_id"),
        F.col("Description").alias("airlane_name"),
    )


def airport_dim(airports: DataFrame) -> DataFrame:
    """Airport dimension: id, description, and the name derived from it."""
    return airports.select(
        F.col("Code").alias("airport_id"),
        F.col("Description"),
        airport_name("Description").alias("Airport_name"),
    )


def _carrier_names(carriers: DataFrame) -> DataFrame:
    return carriers.select(
        F.col("Code").alias("_carrier_code"), F.col("Description").alias(AIRLINE_NAME)
    )


def _airport_names(airports: DataFrame) -> DataFrame:
    return airports.select(F.col("Code").alias("airport_id"), airport_name("Description").alias("Airport_name"))


def attach_carrier(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Left join adding ``airlane_name``; unknown or NULL codes keep the flight.

    Codes match exactly (case-sensitive, no trimming); ``NA`` is a carrier.
    """
    dim = _carrier_names(carriers)
    joined = flights.join(dim, flights["Reporting_Airline"] == dim["_carrier_code"], "left")
    return joined.select(*[flights[c] for c in flights.columns], dim[AIRLINE_NAME])


def _attach_airport(flights: DataFrame, airports: DataFrame, key: str, name: str) -> DataFrame:
    # Both roles join the same projection of the lookup, so Spark broadcasts
    # it once and reuses the exchange for the second join.
    dim = _airport_names(airports)
    joined = flights.join(dim, flights[key] == dim["airport_id"], "left")
    return joined.select(*[flights[c] for c in flights.columns], dim["Airport_name"].alias(name))


def attach_origin(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Left join adding ``Origin_AirportName``; unknown ids give NULL."""
    return _attach_airport(flights, airports, "OriginAirportID", ORIGIN_NAME)


def attach_dest(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Left join adding ``Dest_AirportName``; unknown ids give NULL."""
    return _attach_airport(flights, airports, "DestAirportID", DEST_NAME)


def attach_names(
    flights: DataFrame,
    carriers: DataFrame | None = None,
    airports: DataFrame | None = None,
    roles: tuple[str, ...] = ("airline", "origin", "dest"),
) -> DataFrame:
    """Attach the names of the requested roles and keep every flight column.

    Only the joins a result needs are planned: Catalyst does not remove an
    unused outer join under ``count`` or ``sum``.
    """
    out = flights
    if "airline" in roles:
        out = attach_carrier(out, carriers)
    if "origin" in roles:
        out = attach_origin(out, airports)
    if "dest" in roles:
        out = attach_dest(out, airports)
    return out


def enrich_flights(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """The eleven-column enriched fact: codes replaced by names.

    One row per flight row, repeats kept; no code columns remain.
    """
    return attach_names(flights, carriers, airports).select(*ENRICHED_COLUMNS)


def lookup_duplicate_codes(carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Every code occurring more than once in either lookup, with its row count.

    An empty result means loads may proceed.
    """
    def dups(df: DataFrame, kind: str) -> DataFrame:
        return (
            df.groupBy(F.col("Code").cast("string").alias("code"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(kind).alias("lookup"), "code", "n_rows")
        )

    return dups(carriers, "carrier").unionByName(dups(airports, "airport"))
