"""lakemart: a Spark-native warehouse for marketplace order exports.

The package turns raw order exports (customers, orders, items, payments,
reviews, products, sellers, zip geolocation and category translations) into
cleaned silver tables and a customer sales mart, and answers questions over
them, such as the top spenders of a state and each customer's preferred
product category.

Layout:

* ``functions`` - column expressions (text folding, timestamp parsing, zip
  padding, money in cents).
* ``operators`` - table operators (cleaning, deduplication, ranking, audits,
  sketches, geo).
* ``sources`` - readers and writers (raw exports, CSV landing files, versioned
  table store, JDBC).
* ``plans`` - the warehouse itself: silver recipes, the gold mart, customer
  profiles, reports and the refresh pipeline.
* ``streaming`` - Structured Streaming versions of the ingest and silver steps.
* ``models`` - MLlib models over the mart (segments, late delivery, review score).
* ``jobs`` - one entry function per report, taking a session and a folder of
  raw exports.
* ``cli`` - the command line (``python -m lakemart``) of the refresh jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
