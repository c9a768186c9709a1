"""civicmart: a Spark-native warehouse of city service requests and neighbourhood income.

The package turns raw request records (history files and landed API pages) and stored
income web pages into a star-schema warehouse, and reports request volume and resolution
time by borough, district and ZIP code. Everything is expressed as DataFrame
transformations, so Catalyst plans the joins, shuffles and aggregations.
"""

__version__ = "0.1.0"
