"""Land-registry (cadastral) data processing on Spark.

Building and parcel layers are measured, reprojected and joined by
containment; the result is kept as daily snapshots by district, loaded into
keyed serving tables and summarised per district.
"""
