"""Job and report definitions.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Those that write tables also accept
``output_dir``, which defaults to a scratch directory kept for the lifetime of the application.
"""
