"""Spark jobs that build rider profiles and churn scores for a ride-hailing service.

The layers build on each other:

* ``functions``: column expressions, such as local dates, elapsed days and CSV field parsing.
* ``sources``: Parquet, CSV and JDBC readers and writers, and the tables that jobs persist between runs.
* ``operators``: DataFrame transformations.
* ``models``: training, scoring and evaluation of churn classifiers.
* ``plans`` and ``streaming``: the runnable jobs. Each takes a session and the input table directory.
"""

__version__ = "0.1.0"
