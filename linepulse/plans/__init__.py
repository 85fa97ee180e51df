"""Jobs: each reads the plant tables under a location and returns one result DataFrame.

Every job takes ``(spark, location)``; reporting parameters default to the
configured reporting period and can be passed as keywords.
"""
