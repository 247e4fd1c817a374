"""Models for pass-through rates, cost shares, forecasts, commodity similarity and price regimes.

Spark prepares, partitions and combines the data. NumPy is used only inside tasks, on blocks of bounded size.
"""
