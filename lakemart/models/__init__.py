"""Models over the warehouse, trained and applied with Spark MLlib.

* ``late_delivery`` - the chance that a delivered order arrives after its
  estimated date, from what is known at purchase.
* ``segments`` - recency, frequency and monetary segments of people by k-means.
* ``review_score`` - a review's score from its order's delivery outcome,
  prices and categories.

Feature tables are built with joins and aggregates keyed by order or person;
training and scoring run as distributed MLlib jobs, so nothing is collected
to the driver except fitted model parameters.
"""
