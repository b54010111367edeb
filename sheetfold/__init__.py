"""sheetfold: turn human-formatted weekly statistical releases into consistent long tables on Spark.

Releases are spreadsheets whose layout changes from year to year. The library picks the release
files to read from a file listing, cuts blocks of rows out of their decoded grid rows using
declarative layout tables, reshapes them from wide to long, reconciles labels, bands and codes
across years without hiding missing values, and writes the results as Parquet.
"""

__version__ = "0.1.0"
