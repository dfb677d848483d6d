"""End-to-end jobs: read the stored tables from a folder, run the operators, return a DataFrame.

Each job takes ``(spark, tables_dir)`` plus keyword parameters whose defaults
describe the standard reporting window.
"""
