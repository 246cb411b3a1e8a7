"""payatlas: retail payout ledgers and regional customer maps on Apache Spark.

Two families of jobs share this package:

* ledger jobs (``payatlas.plans.ledger``, ``payatlas.plans.refresh``) turn
  payout exports of several sales platforms into one typed transaction ledger
  and keep it current, drop by drop, in batch or with Structured Streaming;
* map jobs (``payatlas.plans.customers``, ``payatlas.plans.gazetteer``,
  ``payatlas.plans.territories``, ``payatlas.plans.maps``) join customer
  records to suburb and local government area boundaries and export
  map-ready GeoJSON.

Every job is a composition of DataFrame operations; rows never pass through
the Spark driver.
"""

__version__ = "0.1.0"
