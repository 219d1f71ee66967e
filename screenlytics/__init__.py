"""screenlytics: film and television catalog analytics on Spark.

The library loads a catalog of titles, ratings, alternative titles, crew lists,
credits, people and episodes, profiles and audits it, and answers reports about
rankings, genres, careers, collaborations and series. A second part processes a
feed of rating snapshots with Structured Streaming.

Every report is a function that takes a :class:`~screenlytics.catalog.Catalog`
(or plain DataFrames) and returns a lazy DataFrame; only the sinks in
:mod:`screenlytics.sources` trigger Spark actions.
"""

from screenlytics.catalog import Catalog, MissingTableError, load_catalog

__all__ = ["Catalog", "MissingTableError", "load_catalog"]
