"""DataFrame operators: traffic rollups, scan detection, alert normalisation,
merges into stored state, monitoring and reports."""
