"""Near-term device error probabilities from an empirical Bayes gamma-Poisson model."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, var_pop

from tillhouse.analytics.devices import is_error_event, filter_valid_events
from tillhouse.session import materialize

ACTIVITY_DAYS = 42
# Maximum weight of the fleet-wide prior, as an equivalent number of device events.
MAX_PRIOR_STRENGTH = 1000.0


def predict_error_risk(
    events: DataFrame, as_of: date, horizon_days: int = 14
) -> DataFrame:
    """Predict each device's probability of an error in the ``horizon_days`` starting at ``as_of``.

    Each device's error rate is shrunk towards the fleet mean, more strongly for devices with fewer
    events. The expected event count is based on recent activity. Only events before ``as_of`` are
    used.
    """
    event_time = col("event_timestamp")
    cutoff, activity_start = (
        lit(day).cast("timestamp_ntz")
        for day in (as_of, as_of - timedelta(ACTIVITY_DAYS))
    )
    history = (
        filter_valid_events(events)
        .filter(event_time < cutoff)
        .groupBy("device_id")
        .agg(
            count("*").alias("past_events"),
            count_if(is_error_event()).alias("past_errors"),
            count_if(event_time >= activity_start).alias("recent_events"),
        )
    )
    devices = materialize(history, "device-history")
    prior_errors, prior_events = _estimate_fleet_prior(devices)

    expected_events = (col("recent_events") + 0.5) * horizon_days / ACTIVITY_DAYS
    prob_no_error = F.pow(
        1 + expected_events / (col("past_events") + prior_events),
        -(col("past_errors") + prior_errors),
    )
    return devices.select(
        "device_id",
        "past_events",
        "past_errors",
        (1 - prob_no_error).alias("error_probability"),
    )


def _estimate_fleet_prior(devices: DataFrame) -> tuple[float, float]:
    """Fit a gamma prior on error rates by the method of moments and return (errors, events).

    Devices are weighted equally so that a single high-volume device cannot dominate the prior.
    """
    error_rate = col("past_errors") / col("past_events")
    mean, variance, sampling_variance = devices.agg(
        avg(error_rate),
        var_pop(error_rate),
        avg(error_rate * (1 - error_rate) / col("past_events")),
    ).first()
    if not mean:
        return 0.0, MAX_PRIOR_STRENGTH
    prior_events = mean / max(variance - sampling_variance, mean / MAX_PRIOR_STRENGTH)
    return mean * prior_events, prior_events
