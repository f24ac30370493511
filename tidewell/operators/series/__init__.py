"""Time-series operators for DataFrames containing multiple series.

Raw readings are only aggregated. Window functions and per-series model fitting run after resampling, when
series length is bounded by the time range regardless of the number of raw readings.
"""
