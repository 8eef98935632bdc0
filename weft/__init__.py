"""weft: Spark-native jobs for web logs, forum tags, text statistics, follower
graphs, nested records, movie catalogues and page-view streams.

Every job is a plain function from DataFrames to a DataFrame, built from
Spark SQL expressions so that Catalyst plans it and Tungsten runs it. The
``plans`` package holds the end-to-end jobs; ``operators``, ``functions``,
``sources``, ``sinks`` and ``streaming`` hold the reusable pieces.
"""

__version__ = "0.1.0"
