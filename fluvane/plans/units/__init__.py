"""Daily health unit reports: test positivity, bed occupancy and correlations with other signals."""
