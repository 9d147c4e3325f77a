"""Where recalled products went, read from the free text on their distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Postal codes and English names of the US states, the District of Columbia and Puerto Rico.
STATES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California", "CO": "Colorado",
    "CT": "Connecticut", "DE": "Delaware", "DC": "District of Columbia", "FL": "Florida", "GA": "Georgia",
    "HI": "Hawaii", "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas",
    "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine", "MD": "Maryland", "MA": "Massachusetts",
    "MI": "Michigan", "MN": "Minnesota", "MS": "Mississippi", "MO": "Missouri", "MT": "Montana",
    "NE": "Nebraska", "NV": "Nevada", "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico",
    "NY": "New York", "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio", "OK": "Oklahoma",
    "OR": "Oregon", "PA": "Pennsylvania", "PR": "Puerto Rico", "RI": "Rhode Island", "SC": "South Carolina",
    "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VT": "Vermont", "VA": "Virginia",
    "WA": "Washington", "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
}
# 'Washington, DC' is the city. Matches are taken from left to right, so 'West Virginia' leaves no 'Virginia'.
_NAMES = "|".join(f"{name}(?-i:(?!,? DC))" if name == "Washington" else name for name in STATES.values())
_NAMED = rf"(?<![\p{{L}}\p{{Nd}}])(?:{'|'.join(STATES)}|(?i:{_NAMES}))(?![\p{{L}}\p{{Nd}}])"


def named_states(c: str) -> Column:
    """Postal codes of the states that a text names, each once: by code in capitals or by name in any case."""
    codes = F.create_map(*[F.lit(x) for code, name in STATES.items() for x in (code, code, name.upper(), code)])
    found = F.regexp_extract_all(F.col(c), F.lit(_NAMED), 0)
    return F.array_distinct(F.transform(found, lambda text: F.try_element_at(codes, F.upper(text))))


def recalls_by_state(df: DataFrame, text: str = "distribution_pattern", status: str = "status", ongoing: str = "On-Going") -> DataFrame:
    """One row per state: recalls that name it, those that reach it, and how many of these are ongoing.

    A nationwide recall reaches every state. It is counted once, not once per state, and
    added to all states after the rows are grouped.
    """
    everywhere = F.col(text).ilike("%nationwide%")
    rows = df.where(F.col(text).isNotNull()).select(
        named_states(text).alias("states"), everywhere.alias("everywhere"), F.coalesce(F.col(status) == ongoing, F.lit(False)).alias("open")
    )
    places = F.when(F.col("everywhere"), F.array_append("states", F.lit("all"))).otherwise(F.col("states"))
    counts = rows.select(F.explode(places).alias("state"), "everywhere", "open").groupBy("state").agg(
        F.count(F.lit(1)).alias("named"),
        F.count_if(~F.col("everywhere") | (F.col("state") == "all")).alias("reached"),
        F.count_if((~F.col("everywhere") | (F.col("state") == "all")) & F.col("open")).alias("ongoing"),
    )
    # At most one entry per state, and one for all of them.
    by_state = counts.agg(F.map_from_entries(F.collect_list(F.struct("state", F.struct("named", "reached", "ongoing")))).alias("counts"))

    def count(state: Column | str, field: str) -> Column:
        key = F.lit(state) if isinstance(state, str) else state
        return F.coalesce(F.try_element_at("counts", key)[field], F.lit(0))

    state = F.col("state")
    return by_state.select("counts", F.explode(F.array(*map(F.lit, STATES))).alias("state")).select(
        "state",
        count(state, "named").alias("named"),
        *[(count(state, field) + count("all", field)).alias(field) for field in ("reached", "ongoing")],
    )
