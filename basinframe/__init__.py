"""basinframe: flood analytics on Spark DataFrames.

Rainfall and river-gauge reports become daily district tables, satellite
scenes become scaled and regridded pixel tables, and a patch store listing is
checked for complete, valid chunks.  Every operator is a function from
DataFrames to a DataFrame so that Catalyst sees one plan per job.
"""

__version__ = "0.1.0"
