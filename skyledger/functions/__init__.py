"""Column expressions: parsing, unit conversion, text normalisation and labels.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the data path.
"""
