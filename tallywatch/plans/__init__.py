"""Batch jobs.

Each module exposes its logic as a DataFrame transformation and as a job entry point,
``name(spark, data_dir)``, that reads from a warehouse directory. Jobs that can be expressed in SQL
have a reference query, ``name.sql``, next to the module.
"""
