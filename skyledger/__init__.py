"""skyledger: a Spark-native ratings-and-weather warehouse.

The library turns raw business listings, reviews, reviewer accounts and daily
weather feeds into a star schema (a date dimension carrying the weather, a
restaurant dimension, a user dimension and a review fact table) and reports how
ratings move with precipitation, temperature and the day of the week.

Every step is a lazy DataFrame transformation; actions happen only where a job
must decide something (an empty selection, a disjoint date range, a dense key
offset) or write a table.
"""

from skyledger.params import WarehouseParams

__all__ = ["WarehouseParams"]
