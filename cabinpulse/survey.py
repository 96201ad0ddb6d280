"""Passenger survey columns, label definition and standard cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from cabinpulse.functions.sampling import in_training
from cabinpulse.functions.text import (
    all_on_scale,
    binary_label,
    parse_integer,
    parse_scale_value,
)
from cabinpulse.operators.cohorts import Cohorts

# Rating columns in model feature order, mapped to their CSV export headers.
RATING_HEADERS = {
    "time_convenience": "Departure and Arrival Time Convenience",
    "online_booking": "Ease of Online Booking",
    "checkin_service": "Check-in Service",
    "online_boarding": "Online Boarding",
    "gate_location": "Gate Location",
    "onboard_service": "On-board Service",
    "seat_comfort": "Seat Comfort",
    "leg_room": "Leg Room Service",
    "cleanliness": "Cleanliness",
    "food_drink": "Food and Drink",
    "inflight_service": "In-flight Service",
    "wifi_service": "In-flight Wifi Service",
    "entertainment": "In-flight Entertainment",
    "baggage_handling": "Baggage Handling",
}
RATINGS = tuple(RATING_HEADERS)

# All columns required from a CSV export, mapped to their headers.
EXPORT_HEADERS = {
    "id": "ID",
    "satisfaction": "Satisfaction",
    "travel_class": "Class",
    "flight_distance": "Flight Distance",
    **RATING_HEADERS,
}

# Allowed values for survey answers.
WORST_RATING, BEST_RATING = 0, 5
SATISFIED = "Satisfied"
OUTCOMES = (SATISFIED, "Neutral or Dissatisfied")
TRAVEL_CLASSES = ("Business", "Economy", "Economy Plus", "First")

TOP_SERVICES = 5
"""Number of top-ranked services reported per model."""

LONG_HAUL_ABOVE = 3000

_CABINS = {
    "business": "travel_class = 'Business'",
    "economy": "travel_class <> 'Business'",
}
_HAULS = {
    "short": f"distance <= {LONG_HAUL_ABOVE}",
    "long": f"distance > {LONG_HAUL_ABOVE}",
}

COHORTS = Cohorts(
    {
        "all": "true",
        **_CABINS,
        **_HAULS,
        **{
            f"{haul}_{cabin}": f"{_HAULS[haul]} AND {_CABINS[cabin]}"
            for haul in _HAULS
            for cabin in _CABINS
        },
    }
)
"""The overall cohort plus eight cohorts by cabin and haul.

A row with a null class or distance is excluded from every cohort that filters on that column.
"""

OVERALL_COHORT = COHORTS.only("all")


def prepare(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``label``, a numeric ``distance`` for cohort filters, and the ``is_train`` split flag.

    With ``strict``, a non-integer distance fails the query instead of becoming null.
    """
    return responses.withColumns(
        {
            "label": label(),
            "distance": parse_integer("flight_distance", strict=strict),
            "is_train": in_training("response_id"),
        }
    )


def label() -> Column:
    """Return 1 for a satisfied passenger, otherwise 0, including missing or misspelt outcomes."""
    return binary_label("satisfaction", SATISFIED)


def rating_values(data_type: str = "int") -> dict[str, Column]:
    """Parse each rating column as a number, returning null for values not on the rating scale."""
    return {
        name: parse_scale_value(name, WORST_RATING, BEST_RATING, data_type)
        for name in RATINGS
    }


def has_valid_ratings() -> Column:
    """Check that every rating is on the rating scale; null counts as invalid."""
    return all_on_scale(RATINGS, WORST_RATING, BEST_RATING)
