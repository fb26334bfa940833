"""staycast: hotel-stay analytics on Spark.

Reduces the daily hotel-weather topic to the latest reading per key, enriches
bookings with the check-in day's temperature, profiles each hotel's stays by
length, and keeps those profiles current from a frozen baseline with
Structured Streaming.

Subpackages:

* ``functions`` - column expressions (lenient dates, stay types, labels).
* ``sources``   - declared-schema readers and writers (booking files,
  message logs, tables written once).
* ``operators`` - DataFrame -> DataFrame transforms, batch and streaming.
* ``plans``     - whole jobs over a folder of input tables.
* ``streaming`` - Structured Streaming queries and their sinks.
"""

__version__ = "0.1.0"
