"""Structured Streaming jobs.  Each ``start_*`` function starts one query and returns it;
``run_available`` runs a started query until it has caught up with its input."""
