"""Topics: named lists of datasets, each with its own mart."""
