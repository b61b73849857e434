"""Crime-news analytics on Spark.

The package turns stored news feeds and article pages into tables of articles, keeps the
crime reports among them with a lexicon, tags the districts they name, attaches
coordinates to incident addresses, counts incidents by type, district and time, and trains
and scores classifiers that predict the type of crime.  Every operator takes and returns
Spark DataFrames; jobs in :mod:`cronica.plans` wire them to tables on storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
