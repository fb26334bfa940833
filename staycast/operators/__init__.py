"""DataFrame -> DataFrame operators.

* ``weather``  - decode, parse, latest reading per key, warm keys, validation
  and feed statistics.
* ``bookings`` - preparation, stay classification, validation, de-duplication.
* ``enrich``   - the booking-weather join.
* ``profile``  - bucket counts and the most popular stay type.
* ``update``   - folding new stays into saved baselines; label changes.
* ``scan``     - running sums and maxima that stay parallel on hot groups.
* ``audit``    - arrival-order checks on the booking feed.
* ``approx``   - sketches and samples.
* ``mix``      - clustering and forecasting over stay-type counts.
"""
