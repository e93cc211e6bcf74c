"""Travel-expense analytics on Spark.

Turns raw public-service travel exports (trips, tickets, legs, payments) into a
validated warehouse, reports on it, and mines and clusters the free-text urgency
justifications.  Every job is a DataFrame plan; see README.md for the map.
"""

__version__ = "0.1.0"
