"""Source change detection: update feeds, the processed log and processing decisions."""
