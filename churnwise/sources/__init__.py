"""Declared schemas, table readers, CSV, snapshot landing and the feature store."""
