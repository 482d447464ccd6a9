"""Temperature bands of a day's maximum temperature."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels, coldest first, and the lower edge (in °C) of every band after the first.
BAND_LABELS = ["Very Cold (<5 C)", "Cold (5-15 C)", "Mild (15-25 C)", "Warm (25-35 C)",
               "Hot (>=35 C)"]
BAND_EDGES = [5.0, 15.0, 25.0, 35.0]
UNKNOWN_BAND = "Unknown Temp"


def temperature_band(col: Column) -> Column:
    """Label by half-open ranges; a boundary value belongs to the warmer band."""
    expr = F.when(col.isNull(), F.lit(UNKNOWN_BAND))
    for label, upper in zip(BAND_LABELS, BAND_EDGES):
        expr = expr.when(col < upper, F.lit(label))
    return expr.otherwise(F.lit(BAND_LABELS[-1]))


def band_order(col: Column) -> Column:
    """Position of the band of a temperature, 0 for the coldest."""
    expr = F.when(col.isNull(), F.lit(len(BAND_LABELS)))
    for pos, upper in enumerate(BAND_EDGES):
        expr = expr.when(col < upper, F.lit(pos))
    return expr.otherwise(F.lit(len(BAND_EDGES)))
