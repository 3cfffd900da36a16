"""Spark-native analytics for industrial pump telemetry.

Readings are wide rows of timestamped sensor values labelled with a machine
status.  The package cleans them, summarises failures per day, pump and site,
profiles the data, inspects the readings around every failure, encodes and
decodes them as JSON messages, and runs the streaming alert and archive jobs.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; I/O lives in :mod:`machine_health.sources`, composite jobs in
:mod:`machine_health.plans`, streaming queries in
:mod:`machine_health.streaming` and the table-folder entry points in
:mod:`machine_health.jobs`.
"""

__version__ = "0.1.0"
