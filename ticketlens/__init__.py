"""Parking-violation analytics on Apache Spark.

Modules, from the bottom up:

* :mod:`ticketlens.schemas` - the fixed schemas of every table;
* :mod:`ticketlens.functions` - expressions that read dirty text (numbers, dates, codes);
* :mod:`ticketlens.sources` and :mod:`ticketlens.sinks` - CSV, JSON and Parquet in, sorted JSON out;
* :mod:`ticketlens.operators` - cleaning, counting, sorting and lookup joins;
* :mod:`ticketlens.plans` - the jobs (reports, the report suite, feed and data-quality jobs);
* :mod:`ticketlens.streaming` - the same jobs over files as they arrive.

Every job is a function of a ``SparkSession`` and paths that returns a lazy
DataFrame or writes files; the caller owns the session.
"""
