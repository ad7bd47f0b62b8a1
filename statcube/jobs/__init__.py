"""Jobs that write to a warehouse. Every job can be safely interrupted and rerun."""
