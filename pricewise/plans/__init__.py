"""End-to-end jobs over the price tables: one function per report or stored table.

Every job takes a SparkSession and the folder holding the Parquet tables and returns a
DataFrame; jobs that store a table write it under the session's shared checkpoint folder
and return the stored copy.
"""
