"""The trip pipeline: JSON events to bronze, silver and gold tables, and reports built on them."""
