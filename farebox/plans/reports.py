"""Report and lookup jobs over a folder of transit tables.

Each job takes (spark, path), opens the tables under `path` with their
declared schemas and returns the lazy result of the operator of the same name,
with its default parameters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import billing, journeys, network, risk, routes, staff, subscriptions, trips
from farebox.sources.tables import Tables, load_tables


def job(operator: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The operator as a job over a folder of tables."""
    def run(spark: SparkSession, path: str) -> DataFrame:
        return operator(load_tables(spark, path))

    run.__name__, run.__doc__ = operator.__name__, operator.__doc__
    return run


types_by_capacity = job(network.types_by_capacity)
stations_in_town = job(network.stations_in_town)
station_zones = job(network.station_zones)
station_count_by_type = job(network.station_count_by_type)
line_durations = job(network.line_durations)
station_capacity_by_prefix = job(network.station_capacity_by_prefix)
line_stops = job(network.line_stops)
zone_transport_types = job(network.zone_transport_types)
trip_fares = job(network.trip_fares)
fare_revenue_by_month = job(network.fare_revenue_by_month)
network_components = job(network.network_components)
best_offers = job(network.best_offers)
travel_times = job(network.travel_times)
line_closures = job(routes.line_closures)

short_name_travelers = job(subscriptions.short_name_travelers)
shared_traveler_names = job(subscriptions.shared_traveler_names)
traveler_offers = job(subscriptions.traveler_offers)
unsold_offers = job(subscriptions.unsold_offers)
pending_subscriptions = job(subscriptions.pending_subscriptions)
stale_subscriptions = job(subscriptions.stale_subscriptions)
stations_near_travelers = job(subscriptions.stations_near_travelers)
offer_subscribers = job(subscriptions.offer_subscribers)
active_subscriptions = job(subscriptions.active_subscriptions)
active_subscribers_by_offer = job(subscriptions.active_subscribers_by_offer)
traveler_history = job(subscriptions.traveler_history)

current_staff = job(staff.current_staff)
headcount_by_service = job(staff.headcount_by_service)
staff_on_date = job(staff.staff_on_date)
non_staff_on_date = job(staff.non_staff_on_date)
staff_discounts = job(staff.staff_discounts)

compute_bills = job(billing.compute_bills)
monthly_bill_run = job(billing.monthly_bill_run)
bill_register = job(billing.bill_register)
monthly_revenue = job(billing.monthly_revenue)
unpaid_bills = job(billing.unpaid_bills)

station_daily_traffic = job(journeys.station_daily_traffic)
hourly_station_entries = job(journeys.hourly_station_entries)
journey_quality_report = job(journeys.journey_quality_report)
traveler_monthly_statement = job(journeys.traveler_monthly_statement)
overlapping_journeys = job(journeys.overlapping_journeys)
top_station_pairs = job(journeys.top_station_pairs)
approx_station_daily_travelers = job(journeys.approx_station_daily_travelers)
approx_journey_duration_quantiles = job(journeys.approx_journey_duration_quantiles)
station_entry_forecast = job(journeys.station_entry_forecast)
ticket_coverage = job(trips.ticket_coverage)

payment_risk_model = job(risk.payment_risk_model)
