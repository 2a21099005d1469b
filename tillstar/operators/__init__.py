"""Transformations that take DataFrames and return DataFrames or fitted models, without publishing.

Every operator is designed for skewed data in which one key may hold a third of the rows. Grouping
uses partial aggregation before the shuffle, and window functions run only over aggregated results
or ranges of bounded size. Joins use no broadcast hints: Spark broadcasts a side whose runtime size
is below the broadcast threshold, and otherwise splits skewed partitions.
"""
