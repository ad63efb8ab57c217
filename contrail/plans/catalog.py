"""Jobs that have a DuckDB statement stating their result (see contrail.plans.sql)."""

from __future__ import annotations

from contrail.plans import cleaning, delays, messages, rankings, schedules, serving, sources
from contrail.streaming import queries as streams

ORACLE_JOBS = {
    "busiest_airports": rankings.busiest_airports,
    "carrier_rank": rankings.carrier_rank,
    "carrier_rank_by_departure_delay": rankings.carrier_rank_by_departure_delay,
    "route_flight_counts": rankings.route_flight_counts,
    "busiest_routes": rankings.busiest_routes,
    "carriers_by_route": rankings.carriers_by_route,
    "route_mean_delay": rankings.route_mean_delay,
    "carriers_by_airport": rankings.carriers_by_airport,
    "destinations_by_airport": rankings.destinations_by_airport,
    "carriers_by_airport_unfiltered": rankings.carriers_by_airport_unfiltered,
    "destinations_by_airport_unfiltered": rankings.destinations_by_airport_unfiltered,
    "daily_carrier_mean_delay": delays.daily_carrier_mean_delay,
    "carrier_on_time_rate": delays.carrier_on_time_rate,
    "monthly_route_mean_delay": delays.monthly_route_mean_delay,
    "day_of_week_delays": delays.day_of_week_delays,
    "departure_hour_delays": delays.departure_hour_delays,
    "delay_histogram": delays.delay_histogram,
    "route_delay_totals": delays.route_delay_totals,
    "min_arrival_delay_per_route_day": delays.min_arrival_delay_per_route_day,
    "airport_mean_delays": delays.airport_mean_delays,
    "carrier_airport_coverage": delays.carrier_airport_coverage,
    "missing_delay_summary": delays.missing_delay_summary,
    "carrier_means_by_airport": delays.carrier_means_by_airport,
    "delay_outliers": delays.delay_outliers,
    "arr_delay_regression_by_carrier": delays.arr_delay_regression_by_carrier,
    "carrier_delay_against_rivals": delays.carrier_delay_against_rivals,
    "inherited_delays": delays.inherited_delays,
    "flight_timetable": schedules.flight_timetable,
    "missed_connections": schedules.missed_connections,
    "fastest_journeys": schedules.fastest_journeys,
    "consolidate_flight_sources": sources.consolidate_flight_sources,
    "reconcile_log_with_flights": sources.reconcile_log_with_flights,
    "refresh_rankings_from_exports": serving.refresh_rankings_from_exports,
    "clean_flights": cleaning.clean_flights,
    "clean_flights_text": cleaning.clean_flights_text,
    "raw_export_profile": cleaning.raw_export_profile,
    "parse_flight_files": cleaning.parse_flight_files,
    "flight_file_validation": cleaning.flight_file_validation,
    "export_flights_text": cleaning.export_flights_text,
    "write_flights_by_year": cleaning.write_flights_by_year,
    "decode_flight_messages": cleaning.decode_flight_messages,
    "late_message_report": messages.late_message_report,
    "airport_leaderboard_lines": messages.airport_leaderboard_lines,
    "carrier_leaderboard_lines": messages.carrier_leaderboard_lines,
    "load_carrier_rankings": serving.load_carrier_rankings,
    "load_destination_rankings": serving.load_destination_rankings,
    "carrier_rank_inserts": serving.carrier_rank_inserts,
    "destination_rank_inserts": serving.destination_rank_inserts,
    "ranking_dump_text": serving.ranking_dump_text,
    "ranking_changes": serving.ranking_changes,
    "busiest_airports_stream": streams.busiest_airports_stream,
    "airport_traffic_stream": streams.airport_traffic_stream,
    "carrier_rank_stream": streams.carrier_rank_stream,
    "carriers_by_airport_stream": streams.carriers_by_airport_stream,
    "destinations_by_airport_stream": streams.destinations_by_airport_stream,
    "route_mean_delay_stream": streams.route_mean_delay_stream,
    "route_delay_totals_stream": streams.route_delay_totals_stream,
    "daily_airport_departures_stream": streams.daily_airport_departures_stream,
    "dedup_flight_messages_stream": streams.dedup_flight_messages_stream,
    "current_flights_stream": streams.current_flights_stream,
    "ingest_flight_stream": streams.ingest_flight_stream,
}
