"""Retail pricing, stock and catalogue jobs on Apache Spark.

The package turns raw warehouse extracts (price rows, cost loads, stock
balances, marketplace cards, funnel exports and repricing workbooks) into the
tables and request documents a retail team publishes every day:

* ``plans.pricing``   – cost loads, cleaned price rows and the price book upsert
* ``plans.stock``     – warehouse and store stock snapshots and their history
* ``plans.catalog``   – marketplace card consolidation and card groups
* ``plans.funnel``    – sales-funnel backfill from workbook exports
* ``plans.repricing`` – batched marketplace price requests
* ``plans.responses`` – replies of the marketplace APIs
* ``streaming``       – the same jobs kept current as input files arrive

Every job is a lazy DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
