"""Whole jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds
``hotel_bookings``, ``weather_messages`` and ``stay_baselines`` as Parquet,
and returns a DataFrame. Streaming jobs run to the end of the available
input (``availableNow``) into a fresh folder under ``spark.checkpoint.dir``
and return their sink read back as a batch DataFrame.
"""
