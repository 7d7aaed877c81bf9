"""Data marts: daily fact tables in the project's standard units, and the only layer that dashboards read.

A model is a pure function from DataFrames to a DataFrame. `catalog` declares each model's inputs and materialization,
and `build` runs the models against a lake.
"""
