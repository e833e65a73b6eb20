"""Per-client transaction features on Spark.

Main entry points:

* ``txfeatures.sources.parquet.load_transactions``: read and prepare raw transactions.
* ``txfeatures.plans.daily_features.client_daily_features``: the daily client features.
* ``txfeatures.plans.runs``: daily runs, backfills and incremental refreshes that store them.
* ``txfeatures.jobs``: configured jobs over a folder of input tables.
* ``python -m txfeatures``: command line for the scheduled runs.
"""

__version__ = "0.1.0"
