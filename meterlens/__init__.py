"""meterlens: finding unusual readings in keyed meter time series with Spark.

The library loads building meter readings, fills gaps and caps extremes, derives
rolling, lag and calendar features, scores rows with a distributed isolation
forest, local outlier factor and robust covariance detector, combines them by
majority vote and reports rates, peaks and excess cost.  Every step is a
``DataFrame -> DataFrame`` function; ``meterlens.plans`` holds the runnable jobs
that read a folder of tables and return result frames.
"""

from meterlens.config import Config, DEFAULT_CONFIG

__all__ = ["Config", "DEFAULT_CONFIG"]
