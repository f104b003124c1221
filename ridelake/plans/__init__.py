"""Jobs that span the whole lake: the scheduled run and table maintenance."""
