"""Report and analysis definitions: pure functions from windowed pings to DataFrames."""
