"""Spark jobs for cleaning building-evaluation ratings and tracking rental listings.

Two independent flows live here:

* Ratings (batch): land catalog CSV resources, scan them by header name,
  profile missing values, drop incomplete rows, repair addresses, cast the
  measures leniently and remove interquartile-range outliers column by column.
* Listings (batch and Structured Streaming): flatten search results, publish
  them as keyed JSON messages, decode the topic, fingerprint id and price,
  find first sightings per month, detect price changes and keep a
  month-scoped fingerprint state with a three-month retention.

Every operator is a function from DataFrame to DataFrame so that it composes
with ``DataFrame.transform`` and works on batch and streaming input alike
wherever the semantics allow.
"""

__version__ = "0.1.0"
