"""starmart: dimensional modelling of monthly trip records on Spark DataFrames.

Reads raw monthly trip files and a zone lookup, removes repeated records,
assigns dense landing-order surrogate keys, derives calendar, code and zone
dimensions and the fact table, publishes them to any Spark sink, and runs
reports, history loads, streams, graph analyses and models over them.
"""

__version__ = "0.1.0"
