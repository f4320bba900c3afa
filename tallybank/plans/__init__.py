"""Job entry points. Each reads a bank from ``input_dir``, runs operators and returns a DataFrame.

``input_dir`` is a plain folder of tables or the output folder of an earlier job. Jobs that write
take an ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. Jobs that
process commands read ``journal``, which defaults to ``bank_commands.parquet`` in ``input_dir``.
"""
