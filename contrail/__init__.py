"""contrail: flight on-time analytics on Spark DataFrames.

Batch and streaming jobs over airline on-time records: cleaning raw exports and
flight text files, rankings of airports, carriers and routes, route delay
statistics, best itineraries, route-network analysis and serving-table
maintenance.  Every job is a DataFrame plan; see README.md for the catalogue.
"""

__version__ = "0.1.0"
