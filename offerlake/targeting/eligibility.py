"""Event eligibility: targeting requires a subscriber with a known age and a valid position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from offerlake.functions.text import is_non_empty
from offerlake.operators.joins import HotKeys
from offerlake.operators.spatial import with_position


def with_profile(
    events: DataFrame, profiles: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``age`` and ``gender``, dropping unknown subscribers and those without an age.

    Pass the ``hot`` subscribers if they are known; otherwise the events are sampled for them.
    """
    hot_keys = HotKeys.of(events, ["msisdn"]) if hot_keys is None else hot_keys
    profiles_with_age = profiles.filter(col("age").isNotNull()).select(
        "msisdn", "age", "gender"
    )
    return hot_keys.join(events, profiles_with_age, "inner", "event_id")


def has_valid_position() -> Column:
    """Return whether ``lat`` and ``lon`` are finite or NaN. The result is never null.

    NaN fails only the location rule, so such an event can still earn a voucher by another rule.
    """
    infinity = float("inf")
    return coalesce((F.abs("lat") != infinity) & (F.abs("lon") != infinity), lit(False))


def split_by_position(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into those with valid ``lat`` and ``lon``, and rejects with a ``reason``."""
    parsed = with_position(events)
    reason = (
        when(
            ~(is_non_empty("latitude") & is_non_empty("longitude")),
            "missing_coordinate",
        )
        .when(col("lat").isNull() | col("lon").isNull(), "unreadable_coordinate")
        .otherwise("infinite_coordinate")
    )
    is_valid = has_valid_position()
    rejected = parsed.filter(~is_valid).select(*events.columns, reason.alias("reason"))
    return parsed.filter(is_valid), rejected


def get_eligible_events(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the events eligible for targeting, with ``age``, ``gender``, ``lat`` and ``lon``."""
    return with_position(with_profile(events, profiles)).filter(has_valid_position())
