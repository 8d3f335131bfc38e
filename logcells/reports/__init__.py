"""Read-only analyses of the logs, the loads, the cell table and the ad records."""
