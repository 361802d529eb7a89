"""The five monthly marts and the report tables derived from them, as lazy DataFrames."""
